"""Canonical chain and reports against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from ledgerkit.operators import ledger_sql
from ledgerkit.plans import jobs
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "typed_ledger": ledger_sql.TYPED_LEDGER_SQL,
    "deduped_ledger": ledger_sql.DEDUPED_LEDGER_SQL,
    "canonical_ledger": ledger_sql.CANONICAL_LEDGER_SQL,
    "qa_issues": ledger_sql.QA_ISSUES_SQL,
    "rejected_ledger_rows": ledger_sql.REJECTED_LEDGER_ROWS_SQL,
    "monthly_cashflow": ledger_sql.MONTHLY_CASHFLOW_SQL,
    "monthly_spend_by_category": ledger_sql.MONTHLY_SPEND_BY_CATEGORY_SQL,
    "monthly_spend_by_owner": ledger_sql.MONTHLY_SPEND_BY_OWNER_SQL,
    "monthly_savings_estimate": ledger_sql.MONTHLY_SAVINGS_ESTIMATE_SQL,
    "data_completeness": ledger_sql.DATA_COMPLETENESS_SQL,
    "review_queue_count": ledger_sql.REVIEW_QUEUE_COUNT_SQL,
    "review_queue_detail": ledger_sql.REVIEW_QUEUE_DETAIL_SQL,
    "month_range": ledger_sql.MONTH_RANGE_SQL,
    "duplicate_key_count": ledger_sql.DUPLICATE_KEY_COUNT_SQL,
    "duplicate_profile": ledger_sql.DUPLICATE_PROFILE_SQL,
    "income_by_type": ledger_sql.INCOME_BY_TYPE_SQL,
    "monthly_flow_by_kind": ledger_sql.MONTHLY_FLOW_BY_KIND_SQL,
    "monthly_income_sources_by_owner": ledger_sql.MONTHLY_INCOME_SOURCES_BY_OWNER_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    path = data_dir(folder)
    got = getattr(jobs, name)(spark, path)
    want = duck(path).execute(CASES[name]).df()
    assert_same_rows(got, want)
