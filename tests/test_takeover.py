"""Published names that old tables hold. The rows are made up."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.plans import batch
from tests.test_scale_and_storage import ledger


@pytest.fixture
def household(spark):
    """A database whose report names are held by old tables, and a folder with the stored version v2."""
    root, database = tempfile.mkdtemp(prefix="ledgerkit-takeover-"), f"household_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/{database}'")
    for name in schema.REPORT_NAMES:
        spark.range(3).write.saveAsTable(f"{database}.{name}")
    batch.store_version(ledger(spark, [100.0, 200.0]), root, "v2")
    return root, database


def test_old_tables_step_aside_and_stay_readable(spark, household):
    root, database = household
    first = batch.take_over_report_names(spark, root, "v2", database).collect()
    assert {(r.version, r.published, r.old_rows) for r in first} == {("v2", True, 3)}
    for r in first:
        shown = spark.table(f"{database}.{r.report_name}")
        assert shown.count() == r.shown_rows == batch.read_published(spark, root, r.report_name).count()
        assert sorted(x.id for x in spark.table(f"{database}.{r.report_name}_old").collect()) == [0, 1, 2]
    assert batch.take_over_report_names(spark, root, "v2", database).collect() == first


def test_names_stay_with_their_tables_without_replace(spark, household):
    root, database = household
    for _ in range(2):
        rows = batch.take_over_report_names(spark, root, "v2", database, replace=False).collect()
        assert {tuple(r)[1:] for r in rows} == {(None, False, 3, None)}
    plain = batch.publish_report_versions(spark, root, "v2", enforce=False, database=database).collect()
    assert {(r.version, r.published) for r in plain} == {(None, False)}


def test_a_stopped_cutover_goes_on(spark, household, monkeypatch):
    root, database = household
    run, left = spark.sql, [4]

    def stops(text, *more):
        # Stops after two names and the third one's rename.
        if text.startswith("CREATE OR REPLACE VIEW"):
            left[0] -= 1
            if left[0] == 1:
                raise KeyboardInterrupt
        return run(text, *more)

    monkeypatch.setattr(spark, "sql", stops)
    with pytest.raises(KeyboardInterrupt):
        batch.take_over_report_names(spark, root, "v2", database)
    monkeypatch.undo()
    held = [n for n in schema.REPORT_NAMES if not spark.catalog.tableExists(f"{database}.{n}")]
    assert len(held) == 1
    rows = batch.take_over_report_names(spark, root, "v2", database).collect()
    assert {(r.version, r.published, r.old_rows) for r in rows} == {("v2", True, 3)}


def test_failed_gate_takes_nothing_over(spark, household):
    root, database = household
    # An empty review queue fails the gate.
    batch.store_version(ledger(spark, [1.0]).withColumn("needs_review_flag", F.lit(False)).withColumn(
        "review_reason", F.lit(None).cast("string")), root, "v3")
    rows = batch.take_over_report_names(spark, root, "v3", database, enforce=True).collect()
    assert {tuple(r)[1:] for r in rows} == {(None, False, 3, None)}


def test_a_second_table_keeps_its_name(spark, household):
    """A name whose _old table exists can't be taken over again; no table is ever dropped."""
    root, database = household
    batch.take_over_report_names(spark, root, "v2", database)
    spark.sql(f"DROP VIEW {database}.monthly_cashflow")
    spark.range(5).write.saveAsTable(f"{database}.monthly_cashflow")
    rows = {r.report_name: tuple(r)[1:] for r in batch.take_over_report_names(spark, root, "v2", database).collect()}
    assert rows.pop("monthly_cashflow") == (None, False, 5, 3)
    assert {r[:2] for r in rows.values()} == {("v2", True)}
