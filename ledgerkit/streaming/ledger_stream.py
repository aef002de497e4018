"""Keeping the canonical ledger, the cashflow report and the review queue current from a
stream of ledger loads.

A Structured Streaming query reads appended ledger rows. Each micro-batch is typed, keyed and
upserted into a stored table with one row per ``canonical_dedup_key``: the copies in the batch are
compared with the stored one, by the same ``max(struct)`` that the batch build uses. So the result doesn't depend on the order of arrival, and no Python runs on rows.

The table is divided into ranges of hashed keys, and a batch rewrites only the ranges it touches
(see ``sources.parts``). Beside its rows each range stores its part of the review queue and its
sums per month, from which the monthly cashflow is added up. The three become visible together.
A batch that is replayed after a restart finds its own result stored and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.config import DEFAULT_CONFIG, LedgerConfig
from ledgerkit.operators import classify, dedup, reports, typed
from ledgerkit.sources.parts import PART, parts, read_parts, show_parts, write_parts, written_parts
from ledgerkit.sources.tables import table_path
from ledgerkit.sources.warehouse import is_directory, storage_root

KEY = "canonical_dedup_key"
# Key ranges of a new stored ledger: aim at some hundred MB each. An existing one keeps its number.
RANGES = 32
# Each range is merged in so many slices, by tasks of their own.
SLICE, SLICES = "slice", 16

LEDGER_ROWS = schema.struct((KEY, schema.S), *((f.name, f.dataType) for f in schema.TYPED.fields))
QUEUE = schema.struct((KEY, schema.S), ("year_month", schema.S), ("review_reason", schema.S))
CASHFLOW = schema.REPORTS["monthly_cashflow"]


def _range_count(spark: SparkSession, target: str, wanted: int) -> int:
    """Parts are named ``<number>-<count>``, so a stored ledger tells its own number of ranges."""
    return next((int(part.split("-")[1]) for _, part in parts(spark, target)), wanted)


def _key_range(count: int) -> Column:
    return F.concat_ws("-", F.pmod(F.xxhash64(KEY), F.lit(count)), F.lit(str(count)))


def merge_ranges(new: DataFrame, stored: DataFrame, count: int) -> DataFrame:
    """The best copy of each key among new and stored rows, with its range; rows move once and then lie by range."""
    dealt = {PART: _key_range(count), SLICE: F.pmod(F.shiftright(F.xxhash64(KEY), 32), F.lit(SLICES))}
    best = dedup.keep_latest(new.unionByName(stored).withColumns(dealt), dealt_by=(PART, SLICE))
    return best.select(*schema.DEDUPED_COLUMNS, PART)


def upsert_loads(loads: DataFrame, batch_id: int, target: str, config: LedgerConfig = DEFAULT_CONFIG,
                 ranges: int = RANGES) -> None:
    """Bring the stored ledger, review queue and cashflow up to date with one batch of ledger rows."""
    spark, label = loads.sparkSession, f"{batch_id:012d}"
    shown = parts(spark, target)
    if label in shown.values():
        return
    count = _range_count(spark, target, ranges)
    new = dedup.add_dedup_key(typed.typed_ledger(loads, config.window_start))
    # At most ``count`` names reach the driver. A first batch has no stored ranges to look for.
    touched = {r[PART] for r in new.select(_key_range(count).alias(PART)).distinct().collect()} if shown else set()
    if shown and not touched:
        return
    best = merge_ranges(new, read_parts(spark, target, "ledger", LEDGER_ROWS, touched), count)
    merged = write_parts(best, target, label, "ledger", rebalance=False)
    touched = touched or written_parts(spark, target, label, "ledger")
    if not touched:
        return
    canonical = classify.reclassify(merged, config.rules)
    write_parts(reports.review_queue(canonical).select(
        KEY, "year_month", F.coalesce("review_reason", F.lit("unspecified")).alias("review_reason"), PART), target, label, "review_queue")
    write_parts(reports.monthly_cashflow(canonical, PART), target, label, "cashflow")
    show_parts(spark, target, label, dict.fromkeys(("ledger", "review_queue", "cashflow"), touched))


def run_ledger_stream(spark: SparkSession, source: str, target: str, config: LedgerConfig = DEFAULT_CONFIG,
                      max_files_per_trigger: int | None = 1000, file_pattern: str | None = None,
                      ranges: int = RANGES) -> None:
    """Process every ledger load available under the folder ``source`` and stop.

    Restartable: the checkpoint under ``target`` records which files were processed. A backfill
    of many files is split into micro-batches of at most ``max_files_per_trigger`` files.
    ``file_pattern`` restricts the files read from the folder (a glob on file names).
    """
    reader = spark.readStream.schema(schema.LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    query = (reader.parquet(source).writeStream
             .option("checkpointLocation", f"{target}/_checkpoint")
             .foreachBatch(lambda df, batch_id: upsert_loads(df, batch_id, target, config, ranges))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stored_ledger(spark: SparkSession, target: str, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """The canonical ledger as stored by the stream."""
    return classify.canonical_ledger(read_parts(spark, target, "ledger", LEDGER_ROWS), config.rules)


def stored_cashflow(spark: SparkSession, target: str) -> DataFrame:
    """``monthly_cashflow`` as maintained by the stream."""
    sums = read_parts(spark, target, "cashflow", CASHFLOW).groupBy("year_month").agg(
        F.sum("income_amount").alias("income_amount"), F.sum("real_spend_amount").alias("real_spend_amount"))
    return sums.withColumn("net_cashflow", F.col("income_amount") - F.col("real_spend_amount"))


def stored_review_queue(spark: SparkSession, target: str) -> DataFrame:
    """The review queue as maintained by the stream."""
    return read_parts(spark, target, "review_queue", QUEUE)


def _run_for_dir(spark: SparkSession, data_dir: str) -> str:
    from ledgerkit.plans.jobs import build_version
    target = f"{storage_root(spark)}/streams/{build_version(data_dir)}"
    table = table_path(data_dir, "ledger_txns")
    if is_directory(spark, table):
        run_ledger_stream(spark, table, target)
    else:
        run_ledger_stream(spark, data_dir, target, file_pattern=table.rsplit("/", 1)[1])
    return target


def incremental_ledger_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's ledger loads into the stored canonical ledger and return it."""
    return stored_ledger(spark, _run_for_dir(spark, data_dir))


def streaming_monthly_cashflow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's ledger loads and return the continuously maintained cashflow."""
    return stored_cashflow(spark, _run_for_dir(spark, data_dir))


def streaming_review_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's ledger loads and return the continuously maintained review queue."""
    return stored_review_queue(spark, _run_for_dir(spark, data_dir))
