"""Pairing the two legs of transfers between the household's own accounts.

An outgoing and an incoming leg can pair when their amounts are equal, their accounts differ
and their dates are at most ``max_days`` apart. Nearer dates go first: legs of the same day
are paired until none is left, then those one day apart, and so on. So no two legs are ever
nearer to each other than to the partners they got. Equal legs of a day are numbered on both
sides and joined on the number, which pairs any number of them in two passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.sources.warehouse import ensure_checkpoint_dir

KEY = "canonical_dedup_key"
TRANSFER_KINDS = ("internal_transfer", "emoney_transfer")


def transfer_legs(canonical: DataFrame, specs: DataFrame, kinds=TRANSFER_KINDS) -> DataFrame:
    """Transfer rows of catalogued accounts with a direction and an amount."""
    own = specs.select(F.col("source_name").alias("_own"))
    rows = canonical.where(F.col("transaction_kind").isin(*kinds) & F.col("amount_abs").isNotNull()
                           & ~F.isnan("amount_abs") & F.lower("direction").isin("inflow", "outflow"))
    rows = rows.join(own, rows.source_name == own._own, "left_semi")
    return rows.select(KEY, "source_name", "amount_abs", "txn_date",
                       (F.lower("direction") == "outflow").alias("is_out"))


def _pair(legs: DataFrame, days: int, others_first: bool) -> DataFrame:
    """Pair outgoing legs with equal incoming ones ``days`` later, each leg at most once.

    One side is numbered by account upwards, the other downwards, so numbers meet on the same
    account for one account at most. Its legs are left for a pass with ``others_first``, which
    numbers legs of accounts that the other side lacks before the rest.
    """
    day = F.when(F.col("is_out"), F.date_add("txn_date", days)).otherwise(F.col("txn_date"))
    legs = legs.withColumn("day", day)
    cell = ["amount_abs", "day"]
    if others_first:
        accounts = legs.select(*cell, "source_name", (~F.col("is_out")).alias("is_out"), F.lit(True).alias("met")).distinct()
        legs = legs.join(accounts, [*cell, "source_name", "is_out"], "left")
    met = F.coalesce(F.col("met"), F.lit(False)) if others_first else F.lit(False)
    upwards, downwards = (Window.partitionBy(*cell).orderBy(met, order, KEY) for order in (
        F.asc("source_name"), F.desc("source_name")))
    outgoing = legs.where("is_out").select(
        *cell, F.row_number().over(upwards).alias("n"), F.col(KEY).alias("out_key"),
        F.col("source_name").alias("out_source"), F.col("txn_date").alias("out_date"))
    incoming = legs.where("NOT is_out").select(
        *cell, F.row_number().over(downwards).alias("n"), F.col(KEY).alias("in_key"),
        F.col("source_name").alias("in_source"), F.col("txn_date").alias("in_date"))
    return outgoing.join(incoming, [*cell, "n"]).where("out_source != in_source").select(
        "out_key", "in_key", "out_source", "in_source", "amount_abs", "out_date", "in_date",
        F.lit(abs(days)).alias("day_gap"))


def _without(legs: DataFrame, pairs: DataFrame) -> DataFrame:
    return legs.join(pairs.select(F.explode(F.array("out_key", "in_key")).alias(KEY)), KEY, "left_anti")


def internal_transfer_pairs(canonical: DataFrame, specs: DataFrame, max_days: int = 3) -> DataFrame:
    """One row per paired transfer: both legs' keys, accounts and dates, the amount, the gap."""
    ensure_checkpoint_dir(canonical.sparkSession)
    legs = transfer_legs(canonical, specs).checkpoint()
    pairs = None
    for days in sorted(range(-max_days, max_days + 1), key=abs):
        first = _pair(legs, days, False).checkpoint()
        rest = _without(legs, first)
        second = _pair(rest, days, True).checkpoint()
        legs = _without(rest, second).checkpoint()
        found = first.unionAll(second)
        pairs = found if pairs is None else pairs.unionAll(found)
    return pairs
