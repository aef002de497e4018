"""Batch refresh, publishing and the streaming jobs: reruns, failed gates, arrival order."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.config import GateLimits, LedgerConfig
from ledgerkit.operators import reports
from ledgerkit.plans import batch
from ledgerkit.plans.build import LedgerBuild
from ledgerkit.sources.parts import parts
from ledgerkit.sources.tables import read_table
from ledgerkit.sources.warehouse import read_version_table
from ledgerkit.streaming import ledger_stream
from tests.conftest import data_dir

STAMP = dt.datetime(2026, 6, 1, 12, 0, 0)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def ledger(spark):
    return read_table(spark, data_dir("sf0.001"), "ledger_txns")


def test_failed_gate_keeps_readers_on_previous_version(spark, ledger):
    root = tempfile.mkdtemp(prefix="run-wh-")
    lenient = LedgerConfig(limits=GateLimits(review_volume=10_000))
    gate_ok = batch.run_batch(ledger, root, "v1", config=lenient, checked_at=STAMP)
    assert {r.status for r in gate_ok.collect()} <= {"PASS", "WARN"}
    published = {r.report_name: (r.version, r.published) for r in
                 batch.publish_report_versions(spark, root, "v1").collect()}
    assert published == {name: ("v1", True) for name in schema.REPORT_NAMES}

    # A review limit of one row per month fails F1, so v2 is stored but not published.
    later = ledger.where(F.col("run_id") <= "run_20260301")
    strict = LedgerConfig(limits=GateLimits(review_volume=1))
    gate_bad = batch.run_batch(later, root, "v2", config=strict, checked_at=STAMP)
    assert "FAIL" in {r.status for r in gate_bad.collect()}
    for name in schema.REPORT_NAMES:
        shown = batch.read_published(spark, root, name)
        stored_v1 = read_version_table(spark, root, "v1", name)
        assert sorted_rows(shown) == sorted_rows(stored_v1)
    assert read_version_table(spark, root, "v2", "monthly_cashflow").count() > 0
    result = {r.report_name: (r.version, r.published) for r in
              batch.publish_report_versions(spark, root, "v2").collect()}
    assert result == {name: ("v1", False) for name in schema.REPORT_NAMES}
    # Without enforcement the names move.
    forced = batch.publish_report_versions(spark, root, "v2", enforce=False).collect()
    assert {(r.version, r.published) for r in forced} == {("v2", True)}
    assert sorted_rows(spark.table("monthly_cashflow")) == sorted_rows(
        read_version_table(spark, root, "v2", "monthly_cashflow"))


def test_rerun_leaves_identical_tables(spark, ledger):
    root = tempfile.mkdtemp(prefix="run-wh-")
    first = sorted_rows(batch.run_batch(ledger, root, "v1", checked_at=STAMP))
    snapshot = {n: sorted_rows(read_version_table(spark, root, "v1", n)) for n in schema.REPORT_NAMES}
    second = sorted_rows(batch.run_batch(ledger, root, "v1", checked_at=STAMP))
    assert first == second and len(first) == 10
    for n in schema.REPORT_NAMES:
        assert sorted_rows(read_version_table(spark, root, "v1", n)) == snapshot[n]


def test_batch_rejects_a_ledger_with_wrong_types(spark, ledger):
    from ledgerkit.sources.tables import SchemaMismatch
    broken = ledger.withColumn("amount", F.col("amount").cast("string"))
    with pytest.raises(SchemaMismatch):
        batch.run_batch(broken, tempfile.mkdtemp(prefix="run-wh-"), "v1")


def test_compare_report_versions_lists_changes(spark):
    old = spark.createDataFrame([("2025-09", 1.0), ("2025-10", 2.0), (None, 3.0)], "m string, v double")
    new = spark.createDataFrame([("2025-10", 2.5), ("2025-11", 4.0), (None, 3.0)], "m string, v double")
    got = {(r.m, r.change) for r in batch.compare_report_versions(old, new, ["m"]).collect()}
    assert got == {("2025-09", "removed"), ("2025-10", "changed"), ("2025-11", "added")}


def test_cashflow_change_since_run_matches_two_builds(spark, ledger):
    cut = "run_20260101"
    got = {r.year_month: r for r in batch.cashflow_change_since_run(ledger, cut).collect()}
    old = {r.year_month: r for r in reports.monthly_cashflow(
        LedgerBuild(ledger.where(F.col("run_id") <= cut)).canonical).collect()}
    new = {r.year_month: r for r in reports.monthly_cashflow(LedgerBuild(ledger).canonical).collect()}
    for month in set(old) | set(new):
        o, n = old.get(month), new.get(month)
        same = o is not None and n is not None and tuple(o) == tuple(n)
        assert (month in got) == (not same), month
        if month in got:
            assert got[month].change == ("added" if o is None else "removed" if n is None else "changed")


def _split_into_files(spark, ledger, folder, parts, seed):
    tagged = ledger.withColumn("_part", F.abs(F.xxhash64("txn_id", "run_id", "amount", F.lit(seed))) % parts)
    order = list(range(parts))
    order = order[seed % parts:] + order[:seed % parts]
    for i, p in enumerate(order):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/load_{i:02d}")
    # Flatten into one folder, oldest name first, so each file is one micro-batch.
    flat = f"{folder}/flat"
    os.makedirs(flat)
    for i in range(parts):
        for name in os.listdir(f"{folder}/load_{i:02d}"):
            if name.endswith(".parquet"):
                os.link(f"{folder}/load_{i:02d}/{name}", f"{flat}/load_{i:02d}.parquet")
    return flat


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_matches_batch_for_any_arrival_order(spark, ledger, seed):
    scratch = tempfile.mkdtemp(prefix="run-stream-")
    flat = _split_into_files(spark, ledger, scratch, 4, seed)
    target = f"{scratch}/target"
    # With many key ranges a batch leaves some of them as they are.
    ledger_stream.run_ledger_stream(spark, flat, target, max_files_per_trigger=1, ranges=seed * 7)
    build = LedgerBuild(ledger)
    canon = build.canonical
    stored = ledger_stream.stored_ledger(spark, target)
    assert stored.count() == canon.count()
    assert stored.exceptAll(canon).count() == 0 and canon.exceptAll(stored).count() == 0
    want = {r.year_month: r for r in reports.monthly_cashflow(canon).collect()}
    got = {r.year_month: r for r in ledger_stream.stored_cashflow(spark, target).collect()}
    assert set(got) == set(want)
    for m, w in want.items():
        for field in ("income_amount", "real_spend_amount", "net_cashflow"):
            a, b = getattr(got[m], field), getattr(w, field)
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9)
    queue = ledger_stream.stored_review_queue(spark, target)
    counts = {(r.year_month, r.review_reason): r.n for r in queue.groupBy("year_month", "review_reason")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = {(r.year_month, r.review_reason): r.review_count for r in build.reports["review_queue_count"].collect()}
    assert counts == expected

    # Restarting from the checkpoint processes nothing new and changes nothing.
    before = sorted_rows(stored)
    ledger_stream.run_ledger_stream(spark, flat, target, max_files_per_trigger=1)
    assert sorted_rows(ledger_stream.stored_ledger(spark, target)) == before


def test_upsert_rewrites_only_touched_ranges_and_is_repeatable(spark, ledger):
    target = f"{tempfile.mkdtemp(prefix='run-stream-')}/target"
    ledger_stream.upsert_loads(ledger, 0, target, ranges=20)
    some = ledger.where("txn_id IS NOT NULL").limit(2).withColumn("run_id", F.lit("run_9")).withColumn("amount", F.lit(float("nan")))
    ledger_stream.upsert_loads(some, 1, target)
    labels = Counter(parts(spark, target).values())
    assert labels["000000000001"] <= 6 < labels["000000000000"]
    build = LedgerBuild(ledger.unionByName(some))
    before = sorted_rows(ledger_stream.stored_ledger(spark, target))
    assert before == sorted_rows(build.canonical)
    cashflow = lambda df: {r.year_month: str([None if x is None else round(x, 3) for x in r[1:]]) for r in df.collect()}
    assert cashflow(ledger_stream.stored_cashflow(spark, target)) == cashflow(build.reports["monthly_cashflow"])
    # A replayed batch, or one without usable rows, changes nothing.
    ledger_stream.upsert_loads(some, 1, target)
    ledger_stream.upsert_loads(some.withColumn("txn_date", F.lit("?")), 2, target)
    assert Counter(parts(spark, target).values()) == labels
    plan = ledger_stream.stored_ledger(spark, target)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_stored_build_serves_reports_from_the_stored_ledger(spark, ledger):
    root = tempfile.mkdtemp(prefix="run-wh-")
    batch.run_batch(ledger, root, "v1", checked_at=STAMP)
    stored = batch.stored_build(spark, root, "v1")
    assert sorted_rows(stored.reports["monthly_cashflow"]) == sorted_rows(
        read_version_table(spark, root, "v1", "monthly_cashflow"))
    files = stored.reports["monthly_cashflow"].inputFiles()
    assert files and all("/canonical_ledger/" in f for f in files)
