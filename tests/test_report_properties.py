"""Consistency properties of the reports on the sf0.01 ledger."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.plans.build import LedgerBuild
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def build(spark):
    b = LedgerBuild.from_dir(spark, data_dir("sf0.01"))
    b.materialize_canonical()
    return b


def _by_month(df, value):
    return {r.year_month: r.v for r in df.groupBy("year_month").agg(F.sum(value).alias("v")).collect()}


def test_category_and_owner_totals_equal_real_spend(build):
    spend = {r.year_month: r.real_spend_amount for r in build.reports["monthly_cashflow"].collect()}
    by_category = _by_month(build.reports["monthly_spend_by_category"], "spend_amount")
    by_owner = _by_month(build.reports["monthly_spend_by_owner"], "spend_amount")
    for month, total in by_category.items():
        assert total == pytest.approx(spend[month], rel=1e-9)
        assert by_owner[month] == pytest.approx(spend[month], rel=1e-9)


def test_review_counts_equal_detail_rows(build):
    counts = _by_month(build.reports["review_queue_count"], "review_count")
    detail = {r.year_month: r.n for r in build.reports["review_queue_detail"].groupBy("year_month")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == detail


def test_completeness_counts_equal_canonical_rows(build):
    total = build.reports["data_completeness"].agg(F.sum("row_count")).first()[0]
    assert total == build.canonical.count()


def test_reloading_survivors_under_a_later_run_changes_no_report(spark, build):
    # Every survivor loaded once more by a later run, as a reload of unchanged files would.
    reload = build.deduped.select(*[
        F.lit("run_zz_reload").alias("run_id") if c == "run_id"
        else F.date_format("txn_date", "yyyy-MM-dd").alias("txn_date") if c == "txn_date"
        else F.col("amount_raw").alias("amount") if c == "amount" else F.col(c)
        for c in schema.LEDGER_COLUMNS])
    again = LedgerBuild(build.ledger.unionByName(reload))
    for name in ("monthly_cashflow", "monthly_spend_by_category", "monthly_spend_by_owner", "data_completeness",
                 "review_queue_count"):
        order = lambda t: tuple((x is None, str(x)) for x in t)
        before = sorted((tuple(r) for r in build.reports[name].collect()), key=order)
        after = sorted((tuple(r) for r in again.reports[name].collect()), key=order)
        assert len(before) == len(after), name
        for b, a in zip(before, after):
            for x, y in zip(b, a):
                assert (x == pytest.approx(y, rel=1e-9)) if isinstance(x, float) else x == y, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_reports_equal_separate_reports(spark, folder):
    from ledgerkit.operators import reports
    b = LedgerBuild.from_dir(spark, data_dir(folder))
    canonical = b.materialize_canonical()
    one = reports.reports_from_aggregates(reports.report_aggregates(canonical), canonical)
    for name, ref in reports.build_reports(canonical).items():
        got = one[name]
        assert got.columns == ref.columns, name
        assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0, name
