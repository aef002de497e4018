"""Physical plans keep the properties the library relies on at scale."""

from __future__ import annotations

import pytest

from ledgerkit import schema
from ledgerkit.config import CUTOFF_RUN
from ledgerkit.operators import dedup, review
from ledgerkit.plans import batch, jobs
from ledgerkit.plans.build import LedgerBuild
from ledgerkit.streaming import ledger_stream
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark):
    return LedgerBuild.from_dir(spark, data_dir("sf0.01"))


def test_window_filter_reaches_the_parquet_scan(build):
    plan = plan_of(build.typed)
    assert "PushedFilters: [IsNotNull(txn_date), GreaterThanOrEqual(txn_date,2025-09-01)]" in plan


def test_dedup_aggregates_partially_before_its_shuffle(build):
    plan = plan_of(build.deduped)
    assert "partial_max" in plan
    assert plan.count("Exchange hashpartitioning(canonical_dedup_key") == 1


def test_ledger_rows_are_dealt_by_key_before_they_are_sorted(build):
    for ledger in (build.deduped, *batch.canonical_before_and_after(build.ledger, CUTOFF_RUN)):
        after, before = plan_of(ledger).split("Exchange hashpartitioning(canonical_dedup_key")
        assert "Sort" in after and "Sort" not in before


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """All tables of the ledger: two purchases with a rule for each, and nothing else. Made up for the test."""
    folder = str(tmp_path_factory.mktemp("tables"))
    purchase = {"run_id": "run_1", "txn_date": "2025-10-01", "amount": 500.0, "direction": "outflow",
                "transaction_kind": "expense"}
    shops = {"cafe": "food", "taxi": "travel"}
    rows = {"ledger_txns": [tuple((purchase | {"txn_id": shop, "merchant_raw": shop}).get(c) for c in schema.LEDGER_COLUMNS)
                            for shop in shops],
            "category_rules": [(k, k, "merchant_raw", shop, category, None, True)
                               for k, (shop, category) in enumerate(shops.items())]}
    for name, columns in schema.TABLES.items():
        spark.createDataFrame(rows.get(name, []), columns).write.parquet(f"{folder}/{name}.parquet")
    return folder


def depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def steps_of_reading_tasks(plan: str, table: str) -> list[str]:
    """What the tasks that read a table do up to the next exchange, for each scan of the table."""
    lines, found = plan.splitlines(), []
    for k, line in enumerate(lines):
        if "FileScan" in line and f"{table}.parquet" in line:
            steps, at = [], depth(line)
            for above in reversed(lines[:k]):
                if depth(above) < at:
                    at = depth(above)
                    steps.append(above.lstrip(" :+-"))
                    if "Exchange" in steps[-1].split("(")[0]:
                        break
            found.append(" < ".join(steps))
    return found


@pytest.mark.parametrize("name", [
    "apply_review_decisions",
    "approx_distinct_merchants",
    "approx_spend_quantiles",
    "assign_categories",
    "canonical_ledger",
    "card_settlement_reconciliation",
    "cashflow_change_since_run",
    "cashflow_reconciliation",
    "category_suggestion_model",
    "check_cashflow_formula",
    "check_completeness_presence",
    "check_excluded_spend",
    "check_inflow_expense",
    "check_owner_coverage",
    "check_review_volume",
    "check_scope_min_month",
    "check_spend_scale",
    "check_unclassified_share",
])
def test_tasks_that_read_the_ledger_do_not_sort(spark, small_tables, monkeypatch, name):
    monkeypatch.setattr(jobs, "write_table", lambda df, path: df)
    found = steps_of_reading_tasks(plan_of(getattr(jobs, name)(spark, small_tables)), "ledger_txns")
    assert found and not [steps for steps in found if "Sort" in steps]


def test_streamed_rows_move_once(spark, build):
    new = dedup.add_dedup_key(build.typed)
    stored = spark.createDataFrame([], ledger_stream.LEDGER_ROWS)
    merged = ledger_stream.merge_ranges(new, stored, 4)
    assert plan_of(merged).count("Exchange") == 1
    assert merged.groupBy("canonical_dedup_key").count().where("count > 1").isEmpty()
    assert merged.drop("part").exceptAll(build.deduped).isEmpty() and merged.count() == build.deduped.count()


def test_canonical_chain_runs_without_python(build):
    plan = plan_of(build.canonical)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_projection_is_pruned_at_the_scan(spark):
    plan = plan_of(jobs.late_corrections(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<txn_id:string,run_id:string,txn_date:string,amount:double>" in scan


def test_rankings_limit_each_partition_before_the_shuffle(build):
    plan = plan_of(review.review_sample(build.canonical))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["kind_distribution", "inflow_expense_count", "cashflow_change_since_run"])
def test_two_stage_views_scan_and_shuffle_the_ledger_once(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("ledger_txns.parquet") == 1
    assert plan.count("ReusedExchange") >= 1
