"""The batch: rebuild, gate, and publish report versions.

``run_batch`` writes every output of a build to a new folder, ``versions/<version>@<time>``,
the gate last. A version means its last build whose gate was written, so a rerun replaces it
as a whole, and a run that stops halfway changes nothing. Only then do the stable report names
move. A failed gate leaves readers on the rows they had, also when the same version was rerun.

Each publication adds a seven-row pointer table under ``published``; the last complete one
counts, so all names move together and earlier publications can be returned to. Catalog views
mirror it, so that ``spark.table("monthly_cashflow")`` reads the published rows. They move one by
one; a call that was stopped in between is made good by the next. A name that an ordinary table
holds is taken over only on request, and the table stays readable under the name with ``_old``.
Stored tables are never dropped or changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit import schema
from ledgerkit.config import DEFAULT_CONFIG, LedgerConfig
from ledgerkit.operators import classify as classify_ops
from ledgerkit.operators import dedup as dedup_ops
from ledgerkit.operators import gate as gate_ops
from ledgerkit.operators import reports as report_ops
from ledgerkit.plans.build import LedgerBuild
from ledgerkit.sources.warehouse import (complete_folders, latest_build, new_build, read_version_table,
                                          version_path, write_table)

GATE_TABLE = "acceptance_gate"
CANONICAL_TABLE = "canonical_ledger"
QUARANTINE_TABLE = "rejected_ledger_rows"
AGGREGATES_TABLE = "report_aggregates"
# Added to the name of a table whose place a published report takes.
OLD_SUFFIX = "_old"

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("report_name", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("published", T.BooleanType()),
])
# ``build`` is the stored build that the name shows, ``followed`` the publication before this one.
POINTER_SCHEMA = "report_name string, version string, build string, followed string"


def run_batch(ledger: DataFrame, root: str, version: str, config: LedgerConfig = DEFAULT_CONFIG,
              enforce: bool = True, checked_at: dt.datetime | None = None, register_views: bool = True) -> DataFrame:
    """Rebuild stages and reports, gate them, publish when no check fails.

    Returns this run's ten gate rows, stamped with the run's start time.
    """
    gate = store_version(ledger, root, version, config, checked_at)
    publish_report_versions(ledger.sparkSession, root, version, enforce=enforce, register_views=register_views)
    return gate


def store_version(ledger: DataFrame, root: str, version: str, config: LedgerConfig = DEFAULT_CONFIG,
                  checked_at: dt.datetime | None = None) -> DataFrame:
    """Write a version's stages, reports and gate without publishing it; returns the gate rows."""
    started = checked_at or dt.datetime.now().replace(microsecond=0)
    build = LedgerBuild(ledger, config)          # checks the 21 columns by name and type
    spark, label = build.spark, new_build(version)

    # Quarantine unreadable dates instead of failing or silently dropping them.
    write_table(build.rejected, version_path(root, label, QUARANTINE_TABLE))

    # Store the canonical ledger once; the reports and the gate read it back. The five
    # grouped reports come from one grouping-sets pass, stored as a small table and then cut
    # into reports, so the ledger is read twice (aggregates and review detail), not six times.
    canonical = write_table(build.canonical, version_path(root, label, CANONICAL_TABLE))
    aggregates = write_table(report_ops.report_aggregates(canonical), version_path(root, label, AGGREGATES_TABLE))
    stored_reports = {
        name: write_table(df, version_path(root, label, name))
        for name, df in report_ops.reports_from_aggregates(aggregates, canonical).items()
    }
    checks = gate_ops.gate_checks(canonical, canonical, stored_reports, config.limits)
    return write_table(gate_ops.acceptance_gate(checks, started), version_path(root, label, GATE_TABLE))


def _publication(spark: SparkSession, root: str, name: str | None = None) -> tuple[str | None, dict]:
    """A publication, by default the current one: its name and its row for each stable report name."""
    parent = f"{root.rstrip('/')}/published"
    if name is None:
        done = complete_folders(spark, parent)
        if not done:
            return None, {}
        name = done[-1]
    # Seven rows: one per stable report name.
    return name, {r["report_name"]: r for r in spark.read.schema(POINTER_SCHEMA).parquet(f"{parent}/{name}").collect()}


def _publish(spark: SparkSession, root: str, version: str, build: str, followed: str | None) -> None:
    rows = [(name, version, build, followed) for name in schema.REPORT_NAMES]
    write_table(spark.createDataFrame(rows, POINTER_SCHEMA), f"{root.rstrip('/')}/published/{new_build('p')}")


def catalog_name(name: str, database: str | None = None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def _held_by_table(spark: SparkSession, name: str) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    table = spark.catalog.getTable(name)
    return (table.tableType or "").upper() != "VIEW" and not table.isTemporary


def _show_in_catalog(spark: SparkSession, root: str, shown: dict, database: str | None, replace: bool) -> set[str]:
    """Make the catalog's names show the current publication; returns those that a table keeps.

    With ``replace`` a table that holds a name is renamed, never dropped. It keeps the name all the
    same if an earlier table has the ``_old`` name already.
    """
    kept = set()
    for name in shown:
        full = catalog_name(name, database)
        if _held_by_table(spark, full):
            old = catalog_name(name + OLD_SUFFIX, database)
            if not replace or spark.catalog.tableExists(old):
                kept.add(name)
                continue
            spark.sql(f"ALTER TABLE {full} RENAME TO {old}")
        # A call that stopped after the rename finds the name free and goes on here.
        path = version_path(root, shown[name]["build"], name)
        spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM parquet.`{path}`")
    return kept


def publish_report_versions(spark: SparkSession, root: str, version: str, enforce: bool = True,
                            register_views: bool = True, database: str | None = None, replace: bool = False) -> DataFrame:
    """Point the seven stable names at ``version`` unless its gate has a FAIL (and enforce).

    Returns one row per stable name: the version it now shows, and whether it shows ``version`` by
    this call. A name that an ordinary table of ``database`` (default: the current one) holds keeps
    showing that table, as version NULL, unless ``replace`` is set.
    """
    build = latest_build(spark, root, version, GATE_TABLE)
    if build is None:
        raise LookupError(f"version {version} has no stored gate")
    gate = spark.read.parquet(version_path(root, build, GATE_TABLE))
    failed = gate.agg(F.count_if(F.col("status") == "FAIL").alias("n")).first().n > 0
    publish = not (enforce and failed)
    current, shown = _publication(spark, root)
    if publish and any(r["build"] != build for r in shown.values()) or publish and not shown:
        _publish(spark, root, version, build, current)
        _, shown = _publication(spark, root)
    kept = _show_in_catalog(spark, root, shown, database, replace and publish) if register_views else set()
    rows = [(name, shown[name]["version"] if name in shown and name not in kept else None, publish and name not in kept)
            for name in schema.REPORT_NAMES]
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows a stable report name shows now."""
    _, shown = _publication(spark, root)
    if name not in shown:
        raise LookupError(f"{name} has not been published")
    return spark.read.parquet(version_path(root, shown[name]["build"], name))


def take_over_report_names(spark: SparkSession, root: str, version: str, database: str | None = None,
                           replace: bool = True, enforce: bool = False) -> DataFrame:
    """Cut over from old report tables: make the stable names that they hold show ``version``.

    The old tables stay readable, unchanged, under their names with ``_old``. Without ``replace``
    they keep their names. The call can be repeated, also after it was stopped halfway. Returns one
    row per name: the version it shows (NULL while a table holds it), whether that is by this call,
    the rows that a reader of the name gets and those under the ``_old`` name (NULL if there is none).
    """
    def rows_of(name: str) -> int | None:
        full = catalog_name(name, database)
        return spark.table(full).count() if spark.catalog.tableExists(full) else None

    rows = [(r["report_name"], r["version"], r["published"], rows_of(r["report_name"]), rows_of(r["report_name"] + OLD_SUFFIX))
            for r in publish_report_versions(spark, root, version, enforce, database=database, replace=replace).collect()]
    return spark.createDataFrame(
        rows, "report_name string, version string, published boolean, shown_rows long, old_rows long")


def roll_back_reports(spark: SparkSession, root: str, register_views: bool = True, database: str | None = None) -> DataFrame:
    """Make all stable names show again what was published before the current version.

    Nothing is rebuilt, and the version left behind can be published again. Without an earlier
    publication nothing changes. Returns each name's versions and rows before and after.
    """
    _, shown = _publication(spark, root)
    if not shown:
        raise LookupError("nothing has been published")
    before = {name: read_published(spark, root, name).count() for name in schema.REPORT_NAMES}
    followed = next(iter(shown.values()))["followed"]
    after = shown
    if followed:
        _, after = _publication(spark, root, followed)
        row = next(iter(after.values()))
        _publish(spark, root, row["version"], row["build"], row["followed"])
        _, after = _publication(spark, root)
    if register_views:
        _show_in_catalog(spark, root, after, database, False)
    rows = [(name, shown[name]["version"], after[name]["version"], before[name],
             read_published(spark, root, name).count()) for name in schema.REPORT_NAMES]
    return spark.createDataFrame(
        rows, "report_name string, from_version string, to_version string, rows_before long, rows_after long")


def stored_build(spark: SparkSession, root: str, version: str, config: LedgerConfig = DEFAULT_CONFIG) -> LedgerBuild:
    """A build whose canonical ledger is the one a batch stored under ``version``.

    Analytic operators can then read the stored stage instead of deduplicating the loads
    again; only stages before the canonical ledger (typed, deduped) still need the raw loads.
    """
    canonical = read_version_table(spark, root, version, CANONICAL_TABLE)
    build = LedgerBuild(spark.createDataFrame([], schema.LEDGER), config)
    build.use_canonical(canonical)
    return build


def compare_report_versions(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows added, removed or changed between two versions of a report, key by key.

    Keys match NULL-safely. Output: the key columns, ``change`` and ``changed_columns``
    (the value columns whose values differ; NULL equals NULL).
    """
    values = [c for c in new.columns if c not in keys]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in old.columns], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in new.columns], F.lit(True).alias("_in_new"))
    cond = None
    for k in keys:
        c = F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}"))
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "full_outer")
    numbers = {f.name for f in new.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}

    def same(c: str):
        x, y = F.col(f"o_{c}"), F.col(f"n_{c}")
        if c not in numbers:
            return x.eqNullSafe(y)
        # Sums depend on the order of their rows in the last digits.
        return x.eqNullSafe(y) | F.coalesce(F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y)), F.lit(False))

    diff_cols = F.array_compact(F.array(*[F.when(~same(c), F.lit(c)) for c in values]))
    change = (F.when(F.col("_in_old").isNull(), "added")
               .when(F.col("_in_new").isNull(), "removed")
               .when(F.size(diff_cols) > 0, "changed"))
    out = joined.select(*[F.coalesce(F.col(f"n_{k}"), F.col(f"o_{k}")).alias(k) for k in keys],
                        change.alias("change"),
                        F.when(change == "changed", diff_cols).alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def canonical_before_and_after(ledger: DataFrame, run: str, config: LedgerConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """The canonical ledger of the loads up to ``run`` (non-NULL, text order), and that of all loads.

    Both survivors of every key come from one aggregation (the best copy overall and the best copy
    loaded by then), so the ledger is read and shuffled once for both builds.
    """
    keyed = dedup_ops.add_dedup_key(LedgerBuild(ledger, config).typed)
    cols = [c for c in keyed.columns if c != dedup_ops.KEY]
    rank = F.expr(dedup_ops.survivor_struct_sql(cols))
    loaded_by_then = F.col("run_id").isNotNull() & (F.col("run_id") <= F.lit(run))
    both = keyed.repartition(dedup_ops.KEY).groupBy(dedup_ops.KEY).agg(
        F.max(rank).alias("_new"), F.max(F.when(loaded_by_then, rank)).alias("_old"))

    # Both sides stay in one relation, so they share the aggregation's shuffle and scan.
    sides = both.select(dedup_ops.KEY, F.explode(F.array(*(
        F.struct(F.lit(name).alias("side"), F.col(name).alias("row")) for name in ("_old", "_new")))).alias("s"))

    def side(name: str) -> DataFrame:
        survivors = sides.where((F.col("s.side") == name) & F.col("s.row").isNotNull()).select(
            dedup_ops.KEY, *[F.col(f"s.row.{c}").alias(c) for c in cols])
        return classify_ops.canonical_ledger(survivors, config.rules)

    return side("_old"), side("_new")


def cashflow_change_since_run(ledger: DataFrame, run: str, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each month's cashflow moves when the loads after run ``run`` are added.

    Months that agree within relative 1e-9 (NULL equals NULL) are omitted.
    """
    old, new = map(report_ops.monthly_cashflow, canonical_before_and_after(ledger, run, config))
    o = old.select(F.col("year_month").alias("o_month"), F.col("income_amount").alias("old_income"),
                   F.col("real_spend_amount").alias("old_real_spend"), F.col("net_cashflow").alias("old_net"))
    n = new.select(F.col("year_month").alias("n_month"), F.col("income_amount").alias("new_income"),
                   F.col("real_spend_amount").alias("new_real_spend"), F.col("net_cashflow").alias("new_net"))
    joined = o.join(n, F.col("o_month") == F.col("n_month"), "full_outer")

    def same(a: str, b: str):
        x, y = F.col(a), F.col(b)
        close = F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y))
        return (x.isNull() & y.isNull()) | F.coalesce(close, F.lit(False))

    unchanged = same("old_income", "new_income") & same("old_real_spend", "new_real_spend") & same("old_net", "new_net")
    change = (F.when(F.col("o_month").isNull(), "added").when(F.col("n_month").isNull(), "removed")
               .otherwise("changed"))
    return (joined.where(F.col("o_month").isNull() | F.col("n_month").isNull() | ~unchanged)
                  .select(F.coalesce("n_month", "o_month").alias("year_month"),
                          "old_income", "new_income", "old_real_spend", "new_real_spend", "old_net", "new_net",
                          change.alias("change")))
