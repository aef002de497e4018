"""Monthly reports that new loads refresh only where they change something.

The deduplicated ledger and the seven reports are stored by month. New loads are compared with the
stored copies of their own keys; the differences tell which months rows leave, enter or change in.
Only these months are rebuilt, from their stored rows and the changed ones, and shown together
(see ``sources.parts``). Other months' files are neither read in full nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.config import DEFAULT_CONFIG, LedgerConfig
from ledgerkit.operators import classify, dedup, reports, typed
from ledgerkit.sources.parts import PART, read_parts, show_parts, write_parts
from ledgerkit.sources.warehouse import new_build, write_table

KEY = "canonical_dedup_key"
LEDGER = "ledger"
LEDGER_ROWS = schema.struct((KEY, schema.S), *((f.name, f.dataType) for f in schema.TYPED.fields))


def _months(rows: DataFrame, *columns: str) -> set[str]:
    """The months in some columns: a few names, whatever the number of rows."""
    found = rows.select(F.explode(F.array(*columns)).alias("month")).where("month IS NOT NULL").distinct()
    return {r["month"] for r in found.collect()}


def _store(rows: DataFrame, root: str, label: str, months: set[str] | None, refreshed: set[str] | None, config: LedgerConfig) -> None:
    """Replace the ledger rows of ``months``, and of these the reports of ``refreshed`` (None: all)."""
    ledger = write_parts(rows.withColumn(PART, F.col("year_month")), root, label, LEDGER)
    canonical = classify.canonical_ledger(ledger, config.rules)
    if refreshed is not None:
        canonical = canonical.where(F.col("year_month").isin(*refreshed))
    for name, report in reports.build_reports(canonical).items():
        write_parts(report.withColumn(PART, F.col("year_month")), root, label, name)
    show_parts(rows.sparkSession, root, label, {LEDGER: months or set(), **dict.fromkeys(schema.REPORT_NAMES, refreshed or set())})


def store_monthly_reports(ledger: DataFrame, root: str, config: LedgerConfig = DEFAULT_CONFIG) -> None:
    """Build the seven reports from all loads and store them, with the ledger, by month in a new ``root``."""
    _store(dedup.deduped_ledger(typed.typed_ledger(ledger, config.window_start)), root, new_build("m"), None, None, config)


def read_monthly_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_parts(spark, root, name, schema.REPORTS[name])


def _changes(loads: DataFrame, root: str, config: LedgerConfig) -> DataFrame:
    """Keys for which the loads bring a better copy: ``new``, ``old`` and whether the canonical rows are equal."""
    best = dedup.deduped_ledger(typed.typed_ledger(loads, config.window_start))
    stored = lambda only=None: read_parts(loads.sparkSession, root, LEDGER, LEDGER_ROWS, only)
    # Keys and months alone tell which months to read in full.
    months = _months(stored().select(KEY, "year_month").join(best.select(KEY), KEY, "left_semi"), "year_month")
    sides = best.withColumn("was", F.lit(False)).unionByName(
        stored(months).join(best.select(KEY), KEY, "left_semi").withColumn("was", F.lit(True)))
    row = F.expr(dedup.survivor_struct_sql(schema.TYPED_COLUMNS))
    pairs = sides.groupBy(KEY).agg(F.max(row).alias("new"), F.max(F.when(F.col("was"), row)).alias("old")).where("NOT new <=> old")
    both = pairs.select(KEY, F.explode(F.array(*(F.struct(F.lit(side == "old").alias("was"), F.col(side).alias("row"))
                                                 for side in ("new", "old")))).alias("side")).where("side.row IS NOT NULL")
    both = classify.reclassify(both.select(KEY, "side.was", "side.row", "side.row.*"), config.rules)
    canonical = F.struct(*[c for c in schema.CANONICAL_COLUMNS if c != KEY])
    of = lambda was, value: F.max(F.when(F.col("was") == was, value))
    return both.groupBy(KEY).agg(of(False, F.col("row")).alias("new"), of(True, F.col("row")).alias("old"),
                                 of(False, canonical).eqNullSafe(of(True, canonical)).alias("equal"))


def refresh_affected_months(loads: DataFrame, root: str, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the reports stored under ``root`` up to date with new loads; the result equals a full rebuild.

    Returns one row per month whose canonical rows changed: keys that came in, left, or changed within
    it, and its refreshed cashflow. Loads that are stored already change nothing.
    """
    spark, label = loads.sparkSession, new_build("m")
    changes = write_table(_changes(loads, root, config), f"{root}/changes/{label}")
    moved = changes.where(~F.col("equal")).select(F.col("old.year_month").alias("o"), F.col("new.year_month").alias("n"))
    event = lambda month, kind: F.struct(F.col(month).alias("year_month"), F.lit(kind).alias("kind"))
    counts = moved.select(F.explode(F.when(F.col("o") == F.col("n"), F.array(event("n", "changed"))).otherwise(
        F.array(event("o", "out"), event("n", "in")))).alias("e")).where("e.year_month IS NOT NULL").groupBy("e.year_month").agg(
        *(F.count_if(F.col("e.kind") == kind).alias(f"rows_{kind}") for kind in ("in", "out", "changed")))
    months = _months(changes, "old.year_month", "new.year_month")
    if months:
        kept = read_parts(spark, root, LEDGER, LEDGER_ROWS, months).join(changes.select(KEY), KEY, "left_anti")
        _store(kept.unionByName(changes.select(KEY, "new.*")), root, label, months, _months(moved, "o", "n"), config)
    return counts.join(read_monthly_report(spark, root, "monthly_cashflow"), "year_month", "left")
