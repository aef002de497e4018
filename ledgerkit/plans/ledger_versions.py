"""Comparing two stored versions of the canonical ledger, transaction by transaction.

A version is stored by ranges of hashed keys, each with a digest of its rows. Two versions are
compared range by range: where the digests agree, the rows do too, and their files aren't opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.operators.classify import real_spend
from ledgerkit.sources.parts import PART, read_parts, show_parts, write_parts
from ledgerkit.sources.warehouse import write_table

KEY = "canonical_dedup_key"
LEDGER, LABEL = "ledger", "stored"
# Aim at some hundred MB a range.
RANGES = 32
# A mere reload changes these, which is no change of the transaction.
RELOADED = ("run_id", "txn_id")
COMPARED = sorted(c for c in schema.CANONICAL_COLUMNS if c not in (KEY, *RELOADED))


def store_ledger(canonical: DataFrame, root: str, ranges: int = RANGES) -> DataFrame:
    """Store a canonical ledger in the new folder ``root``; returns the digests of its ranges."""
    ranged = canonical.select(*schema.CANONICAL_COLUMNS, F.concat_ws(
        "-", F.pmod(F.xxhash64(KEY), F.lit(ranges)), F.lit(str(ranges))).alias(PART))
    rows = write_parts(ranged, root, LABEL, LEDGER)
    show_parts(canonical.sparkSession, root, LABEL, {LEDGER: set()})
    # The hash skips NULLs, so where they stand is hashed as well.
    values = (KEY, *COMPARED, F.array(*(F.col(c).isNull() for c in COMPARED)))
    first, second = F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)
    return write_table(rows.groupBy(PART).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(first.cast("decimal(38,0)")).alias("first"), F.bit_xor(second).alias("second")),
        f"{root}/digests")


def differing_ranges(spark: SparkSession, old_root: str, new_root: str) -> set[str]:
    """Ranges whose rows differ, or that only one version has."""
    old, new = (spark.read.parquet(f"{root}/digests") for root in (old_root, new_root))
    either = old.exceptAll(new).select(PART).union(new.exceptAll(old).select(PART)).distinct()
    return {r[PART] for r in either.collect()}


def ledger_version_changes(spark: SparkSession, old_root: str, new_root: str) -> DataFrame:
    """Transactions that were added, removed or changed between two stored ledgers.

    Returns the key, ``change``, the names of the changed columns, the month in each version, and by
    how much real spend and income moved. Text is compared exactly; NULL equals NULL, NaN equals NaN.
    """
    ranges = differing_ranges(spark, old_root, new_root)
    amount = lambda counts: F.when(counts, F.coalesce("amount_abs", F.lit(0.0))).otherwise(F.lit(0.0))

    def side(root: str, name: str) -> DataFrame:
        return read_parts(spark, root, LEDGER, schema.CANONICAL, ranges).select(KEY, F.struct(
            *COMPARED, amount(real_spend()).alias("spend"), amount(F.col("transaction_kind") == "income").alias("income")).alias(name))

    both = side(old_root, "old").join(side(new_root, "new"), KEY, "full_outer")
    differs = lambda c: ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    columns = F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in COMPARED)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(columns) > 0, "changed")

    def moved(value: str) -> Column:
        return F.coalesce(f"new.{value}", F.lit(0.0)) - F.coalesce(f"old.{value}", F.lit(0.0))

    return both.select(KEY, change.alias("change"), F.when(change == "changed", columns).alias("changed_columns"),
                       F.col("old.year_month").alias("old_month"), F.col("new.year_month").alias("new_month"),
                       moved("spend").alias("spend_change"), moved("income").alias("income_change")).where("change IS NOT NULL")
