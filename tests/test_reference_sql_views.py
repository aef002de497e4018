"""Analytic, review, rule-table, profile and statement queries against DuckDB SQL."""

from __future__ import annotations

import pytest

from ledgerkit.operators import analytics_sql as A
from ledgerkit.operators import household_sql, profile_sql, review_sql
from ledgerkit.plans import jobs
from ledgerkit.sources import statements_sql as S
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "top_spend_categories": A.TOP_SPEND_CATEGORIES_SQL,
    "merchant_spend_ranking": A.MERCHANT_SPEND_RANKING_SQL,
    "spend_pivot_by_category": A.SPEND_PIVOT_BY_CATEGORY_SQL,
    "spend_rollup": A.SPEND_ROLLUP_SQL,
    "cumulative_savings": A.CUMULATIVE_SAVINGS_SQL,
    "daily_spend": A.DAILY_SPEND_SQL,
    "large_spend_outliers": A.LARGE_SPEND_OUTLIERS_SQL,
    "recurring_payments": A.RECURRING_PAYMENTS_SQL,
    "missing_source_months": A.MISSING_SOURCE_MONTHS_SQL,
    "card_settlement_reconciliation": A.CARD_SETTLEMENT_RECONCILIATION_SQL,
    "near_duplicate_suspects": A.NEAR_DUPLICATE_SUSPECTS_SQL,
    "source_freshness": A.SOURCE_FRESHNESS_SQL,
    "source_attribute_conflicts": A.SOURCE_ATTRIBUTE_CONFLICTS_SQL,
    "late_corrections": A.LATE_CORRECTIONS_SQL,
    "cashflow_reconciliation": A.CASHFLOW_RECONCILIATION_SQL,
    "other_category_share": A.OTHER_CATEGORY_SHARE_SQL,
    "inflow_expense_count": A.INFLOW_EXPENSE_COUNT_SQL,
    "excluded_spend_by_kind": A.EXCLUDED_SPEND_BY_KIND_SQL,
    "review_reason_distribution": A.REVIEW_REASON_DISTRIBUTION_SQL,
    "kind_distribution": A.KIND_DISTRIBUTION_SQL,
    "run_lineage_summary": A.RUN_LINEAGE_SUMMARY_SQL,
    "shared_id_collisions": A.SHARED_ID_COLLISIONS_SQL,
    "fallback_category_share": A.FALLBACK_CATEGORY_SHARE_SQL,
    "assign_categories": A.ASSIGN_CATEGORIES_SQL,
    "repair_transaction_kind": A.REPAIR_TRANSACTION_KIND_SQL,
    "derive_spend_review_flags": A.DERIVE_SPEND_REVIEW_FLAGS_SQL,
    "spend_rolling_average": A.SPEND_ROLLING_AVERAGE_SQL,
    "month_over_month_change": A.MONTH_OVER_MONTH_CHANGE_SQL,
    "monthly_savings_rate": A.MONTHLY_SAVINGS_RATE_SQL,
    "cashflow_change_since_run": A.CASHFLOW_CHANGE_SINCE_RUN_SQL,
    "check_scope_min_month": A.CHECK_SCOPE_MIN_MONTH_SQL,
    "check_duplicate_keys": A.CHECK_DUPLICATE_KEYS_SQL,
    "check_inflow_expense": A.CHECK_INFLOW_EXPENSE_SQL,
    "check_excluded_spend": A.CHECK_EXCLUDED_SPEND_SQL,
    "check_cashflow_formula": A.CHECK_CASHFLOW_FORMULA_SQL,
    "check_review_volume": A.CHECK_REVIEW_VOLUME_SQL,
    "check_owner_coverage": A.CHECK_OWNER_COVERAGE_SQL,
    "check_completeness_presence": A.CHECK_COMPLETENESS_PRESENCE_SQL,
    "check_spend_scale": A.CHECK_SPEND_SCALE_SQL,
    "apply_review_decisions": review_sql.APPLY_REVIEW_DECISIONS_SQL,
    "review_queue_backlog": review_sql.REVIEW_QUEUE_BACKLOG_SQL,
    "review_sample": review_sql.REVIEW_SAMPLE_SQL,
    "reviewer_workload": review_sql.REVIEWER_WORKLOAD_SQL,
    "classify_with_rule_table": review_sql.CLASSIFY_WITH_RULE_TABLE_SQL,
    "rule_hit_counts": review_sql.RULE_HIT_COUNTS_SQL,
    "ledger_profile": profile_sql.LEDGER_PROFILE_SQL,
    "household_month_summary": household_sql.HOUSEHOLD_MONTH_SUMMARY_SQL,
    "reviewed_monthly_reports": household_sql.REVIEWED_MONTHLY_REPORTS_SQL,
    "category_rule_accuracy": household_sql.CATEGORY_RULE_ACCURACY_SQL,
    "rule_keyword_candidates": household_sql.RULE_KEYWORD_CANDIDATES_SQL,
    "mislabelled_outflows": household_sql.MISLABELLED_OUTFLOWS_SQL,
    "merge_overlapping_statements": household_sql.MERGE_OVERLAPPING_STATEMENTS_SQL,
    "ingest_bank_statements": S.INGEST_BANK_STATEMENTS_SQL,
    "ingest_card_statements": S.INGEST_CARD_STATEMENTS_SQL,
    "statement_parse_errors": S.STATEMENT_PARSE_ERRORS_SQL,
    "statement_file_summary": S.STATEMENT_FILE_SUMMARY_SQL,
    "bank_balance_gaps": S.BANK_BALANCE_GAPS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    path = data_dir(folder)
    got = getattr(jobs, name)(spark, path)
    want = duck(path).execute(CASES[name]).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gate_matches_reference_sql(spark, folder):
    path = data_dir(folder)
    got = {r.check_id: (r.status, r.detail) for r in jobs.acceptance_gate(spark, path).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck(path).execute(A.GATE_CHECKS_SQL).fetchall()}
    assert set(got) == set(want)
    for check, (status, detail) in want.items():
        assert got[check][0] == status, check
        if check.startswith("E1"):
            g, w = float(got[check][1].split("=")[1]), float(detail.split("=")[1])
            assert g == pytest.approx(w, rel=1e-9)
        else:
            assert got[check][1] == detail, check
