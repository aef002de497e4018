"""Deduplication of repeated loads, and profiles of the duplication itself.

A transaction is identified by its trimmed source id, else by a hash of its business key.
Among the copies of a key the survivor is the greatest ``run_id`` (as text, NULL lowest),
then the latest ``txn_date``, then the other input columns in table order, each descending
with NULL lowest, which makes the choice total and independent of row order.

The survivor is chosen with ``max(struct(order columns..., payload...))`` grouped by key. Spark
sorts rows for such a maximum. So they are dealt by key first: a task then sorts its share of the
keys, while a task that reads files would have to hold all that its part of a file unpacks to.
The same associative ``max`` lets a stream merge loads in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.functions.keys import DEDUP_KEY_SQL
from ledgerkit.functions.text import strip_ascii_spaces

KEY = "canonical_dedup_key"

# Ranking columns after run_id and txn_date: the other input columns in table order.
TIE_BREAK_COLUMNS = [
    c for c in schema.TYPED_COLUMNS
    if c not in ("run_id", "txn_date", "year_month", "amount_abs", "amount_signed")
]
RANK_COLUMNS = ["run_id", "txn_date"] + TIE_BREAK_COLUMNS


def add_dedup_key(typed: DataFrame) -> DataFrame:
    """Add ``canonical_dedup_key`` as the first column."""
    return typed.selectExpr(f"{DEDUP_KEY_SQL} AS {KEY}", *[f"`{c}`" for c in typed.columns])


def survivor_struct_sql(columns: list[str]) -> str:
    """Struct whose ordering is the survivor order; payload columns follow the rank columns."""
    payload = [c for c in columns if c not in RANK_COLUMNS and c != KEY]
    return "struct(" + ", ".join(f"`{c}`" for c in RANK_COLUMNS + payload) + ")"


def keep_latest(keyed: DataFrame, key: str = KEY, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the copy that ranks highest (see module docstring).

    ``dealt_by`` names columns that follow from the key. Rows equal in these stay together in one task.
    """
    cols = [c for c in keyed.columns if c != key and c not in dealt_by]
    best = (keyed.repartition(*(dealt_by or (key,))).groupBy(*dealt_by, key)
            .agg(F.expr(f"max({survivor_struct_sql(cols)})").alias("_best")))
    return best.selectExpr(f"`{key}`", *[f"_best.`{c}` AS `{c}`" for c in cols], *dealt_by)


def deduped_ledger(typed: DataFrame) -> DataFrame:
    """The typed ledger with one surviving row per ``canonical_dedup_key``."""
    return keep_latest(add_dedup_key(typed)).select(schema.DEDUPED_COLUMNS)


def key_copies(keyed: DataFrame) -> DataFrame:
    """Rows per dedup key before survivors are chosen (exact repeats count separately)."""
    return keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_profile(typed: DataFrame) -> DataFrame:
    """How many keys occur once, twice, four times...; and how many rows each group holds."""
    copies = key_copies(add_dedup_key(typed))
    return (copies.groupBy("copies")
                  .agg(F.count(F.lit(1)).alias("key_count"))
                  .select("copies", "key_count", (F.col("copies") * F.col("key_count")).alias("row_count")))


def duplicate_key_count(typed: DataFrame, deduped: DataFrame) -> DataFrame:
    """Keys repeated before and after deduplication, with the row counts on both sides."""
    before = key_copies(add_dedup_key(typed)).withColumn("after", F.lit(False))
    after = key_copies(deduped).withColumn("after", F.lit(True))
    both = before.unionByName(after)
    is_after, repeated = F.col("after"), F.col("copies") > 1
    return both.agg(
        F.count_if(~is_after & repeated).alias("keys_repeated_before"),
        F.coalesce(F.sum(F.when(~is_after, F.col("copies"))), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.when(is_after, F.col("copies"))), F.lit(0)).cast("bigint").alias("rows_after"),
        F.count_if(is_after & repeated).alias("duplicate_key_count"))


def run_lineage_summary(typed: DataFrame) -> DataFrame:
    """Per load run: rows it brought into the window, and how many survived dedup.

    Survivors come from a key's greatest run (NULL lowest), so counts per key and run are enough.
    """
    per_run = add_dedup_key(typed).groupBy(KEY, "run_id").agg(F.count(F.lit(1)).alias("n"))
    last = F.max("run_id").over(Window.partitionBy(KEY))
    marked = per_run.withColumn("survives", F.col("run_id").eqNullSafe(last))
    surviving, brought = F.count_if("survives"), F.sum("n")
    return marked.groupBy("run_id").agg(brought.alias("typed_rows"), surviving.alias("surviving_rows"),
                                        (brought - surviving).alias("superseded_rows"))


def shared_id_collisions(typed: DataFrame) -> DataFrame:
    """Source ids carried by more than one account or card (id dedup merges them)."""
    trimmed = strip_ascii_spaces(F.col("txn_id"))
    rows = typed.select(trimmed.alias("txn_id"), "source_name").where(F.col("txn_id") != "")
    # Two-level aggregation: distinct (id, source) pairs first, so a hot id is
    # pre-aggregated per partition instead of collected into one set.
    per_source = rows.groupBy("txn_id", "source_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_source.groupBy("txn_id")
                      .agg(F.count("source_name").alias("source_count"),
                           F.sum("n").cast("bigint").alias("row_count"))
                      .where(F.col("source_count") > 1)
                      .select("txn_id", "source_count", "row_count", F.lit(True).alias("merged_to_one")))
