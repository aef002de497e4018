"""Thirty-one hand-built ledger rows covering every branch of the reclassification rules.

All rows are made up for this test. Each row's expected kind, categories and flags were
derived by hand from the rules, as were the monthly totals of the whole set.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.operators import gate, reports
from ledgerkit.plans.build import LedgerBuild

RNC, P2P, UM = "rule_not_confident", "person_to_person_transfer", "unclear_merchant"
T, Fa, N = True, False, None

# s, source_name, source_type, owner_scope, direction, transaction_kind, merchant_raw,
# description_raw, category_lv1, category_lv2, is_spend_target, needs_review_flag, review_reason
INPUTS = [
    (0, "card_f", "card", "family", "outflow", "expense", "イオン", N, "その他", N, T, T, RNC),
    (1, "card_a", "card", "personal", "outflow", "expense", N, "コンビニ", N, "", N, N, N),
    (2, "card_a", "card", "personal", "outflow", "expense", "NEXCO", "通行料", "その他", N, T, Fa, N),
    (3, "card_b", "card", "personal", "outflow", "expense", "電車", N, "その他", N, T, Fa, N),
    (4, "bank_p", "bank", "personal", "outflow", "expense", N, "家賃", "", N, T, Fa, N),
    (5, "card_f", "CARD", "family", "OUTFLOW", "expense", "KDDI", N, "その他", N, T, Fa, N),
    (6, "card_f", "card", "family", "outflow", "expense", "中央歯科", N, "その他", N, T, Fa, N),
    (7, "card_f", "card", "family", "outflow", "expense", "書店", N, "その他", N, T, T, RNC),
    (8, "bank_f", "bank", "family", "outflow", "expense", N, "引落", "その他", N, T, Fa, N),
    (9, "wallet", "cash", N, "outflow", "expense", N, N, N, N, T, Fa, N),
    (10, "card_a", "card", "personal", "outflow", "expense", "イオン", N, "娯楽", "映画", T, Fa, N),
    (11, "card_b", "card", "personal", "outflow", "expense", "JR", "コンビニ", "その他", N, T, Fa, N),
    (12, "card_b", "card", "personal", "outflow", "expense", "雑貨店", N, "未分類", N, T, Fa, N),
    (13, "card_a", "card", "personal", "outflow", "expense", "雑貨店", N, "その他", N, Fa, T, UM),
    (14, "bank_p", "bank", "personal", "inflow", "expense", N, "給料振込", "その他", N, T, T, RNC),
    (15, "bank_p", "bank", "personal", "inflow", "unknown", N, "普通預金利息", N, N, T, T, RNC),
    (16, "bank_p", "bank", "personal", "inflow", "expense", N, "ﾗｸﾃﾝｼﾖｳｹﾝ", "その他", N, T, Fa, N),
    (17, "bank_f", "bank", "family", "inflow", "expense", N, "CT 送金", "その他", N, T, Fa, N),
    (18, "bank_f", "bank", "family", "inflow", "income", N, "ことら 利子", N, N, Fa, Fa, N),
    (19, "card_f", "card", "family", "inflow", "expense", "イオン", "返品", "その他", N, T, T, UM),
    (20, "bank_p", "bank", "personal", "inflow", "income", N, "ACT 入金", "", N, Fa, Fa, N),
    (21, "bank_p", "bank", "personal", "outflow", "card_payment", N, "カード引落", N, N, T, Fa, N),
    (22, "bank_p", "bank", "personal", "outflow", "internal_transfer", N, "CT 送金", N, N, Fa, Fa, N),
    (23, "bank_p", "bank", "personal", "outflow", "investment", N, "楽天証券", "投資", "積立", T, Fa, N),
    (24, "bank_p", "bank", "personal", "outflow", "emoney_transfer", N, "チャージ", N, N, Fa, T, N),
    (25, "card_a", "card", "personal", "inflow", "refund", N, "返金", N, N, Fa, Fa, N),
    (26, "bank_f", "bank", "family", "outflow", "fee", N, "手数料", N, N, T, Fa, N),
    (27, "bank_p", "bank", "personal", "outflow", "unknown", N, "不明", N, N, N, T, RNC),
    (28, "card_b", "card", "personal", N, "expense", N, "ガスト", "その他", N, T, Fa, N),
    (29, "bank_p", "bank", "personal", "outflow", "Expense", N, "スーパー", N, N, T, Fa, N),
    (30, "bank_p", "bank", "personal", "outflow", N, N, N, N, N, T, N, N),
]

# s: transaction_kind, category_lv1, category_lv2, is_spend_target, needs_review_flag, review_reason
EXPECTED = {
    0: ("expense", "食費", "カード利用", T, Fa, RNC),
    1: ("expense", "食費", "カード利用", T, Fa, N),
    2: ("expense", "交通", "カード利用", T, Fa, N),
    3: ("expense", "生活", "カード利用", T, Fa, N),
    4: ("expense", "固定費", "口座支出", T, Fa, N),
    5: ("expense", "固定費", "カード利用", T, Fa, N),
    6: ("expense", "健康", "カード利用", T, Fa, N),
    7: ("expense", "家族", "カード利用", T, Fa, RNC),
    8: ("expense", "生活", "口座支出", T, Fa, N),
    9: ("expense", "生活", "一般支出", T, Fa, N),
    10: ("expense", "娯楽", "映画", T, Fa, N),
    11: ("expense", "食費", "カード利用", T, Fa, N),
    12: ("expense", "未分類", "カード利用", T, Fa, N),
    13: ("expense", "生活", "カード利用", Fa, T, UM),
    14: ("income", "生活", "口座支出", Fa, Fa, RNC),
    15: ("income", "その他", N, Fa, T, RNC),
    16: ("investment", "生活", "口座支出", Fa, Fa, N),
    17: ("internal_transfer", "生活", "口座支出", Fa, T, P2P),
    18: ("income", "その他", N, Fa, T, P2P),
    19: ("income", "食費", "カード利用", Fa, Fa, UM),
    20: ("income", "", N, Fa, Fa, N),
    21: ("card_payment", "その他", N, Fa, Fa, N),
    22: ("internal_transfer", "その他", N, Fa, Fa, N),
    23: ("investment", "投資", "積立", Fa, Fa, N),
    24: ("emoney_transfer", "その他", N, Fa, T, N),
    25: ("refund", "その他", N, Fa, Fa, N),
    26: ("fee", "その他", N, Fa, Fa, N),
    27: ("unknown", "その他", N, Fa, T, RNC),
    28: ("expense", "固定費", "カード利用", T, Fa, N),
    29: ("Expense", "その他", N, Fa, Fa, N),
    30: (N, "その他", N, Fa, Fa, N),
}


def scenario_ledger(spark):
    rows = []
    for (s, src, stype, owner, direction, kind, merch, desc, cat1, cat2, spend, review, reason) in INPUTS:
        amount = float((s + 1) * 1000) * (-1 if s % 2 else 1)
        rows.append((f"S{s}", "run_1", src, stype, owner, "2025-09-15", amount, direction, kind, merch, desc,
                     cat1, cat2, spend, review, reason, "complete", None, None, None, None))
    return spark.createDataFrame(rows, schema.LEDGER)


@pytest.fixture(scope="module")
def build(spark):
    return LedgerBuild(scenario_ledger(spark))


def test_every_scenario(build):
    got = {int(r.txn_id[1:]): (r.transaction_kind, r.category_lv1, r.category_lv2, r.is_spend_target,
                               r.needs_review_flag, r.review_reason)
           for r in build.canonical.collect()}
    assert got == EXPECTED


def test_monthly_reports(build):
    cashflow = build.reports["monthly_cashflow"].collect()
    assert [(r.year_month, r.income_amount, r.real_spend_amount, r.net_cashflow) for r in cashflow] == [
        ("2025-09", 91000.0, 120000.0, -29000.0)]
    owners = {r.owner_scope: r.spend_amount for r in build.reports["monthly_spend_by_owner"].collect()}
    assert owners == {"family": 31000.0, "personal": 79000.0, "unknown": 10000.0}
    cats = {(r.category_lv1, r.category_lv2): r.spend_amount
            for r in build.reports["monthly_spend_by_category"].collect()}
    assert cats == {
        ("食費", "カード利用"): 15000.0, ("交通", "カード利用"): 3000.0, ("生活", "カード利用"): 4000.0,
        ("固定費", "カード利用"): 35000.0, ("健康", "カード利用"): 7000.0, ("家族", "カード利用"): 8000.0,
        ("未分類", "カード利用"): 13000.0, ("固定費", "口座支出"): 5000.0, ("生活", "口座支出"): 9000.0,
        ("生活", "一般支出"): 10000.0, ("娯楽", "映画"): 11000.0}
    reasons = {r.review_reason: r.review_count for r in build.reports["review_queue_count"].collect()}
    assert reasons == {RNC: 2, P2P: 2, UM: 1, "unspecified": 1}
    assert build.reports["review_queue_detail"].count() == 6
    assert [(r.data_completeness_status, r.row_count) for r in build.reports["data_completeness"].collect()] == [
        ("complete", 31)]


def test_gate_passes_with_expected_share(build):
    checks = gate.gate_checks(build.canonical, build.deduped, build.reports)
    rows = {r.check_id: (r.status, r.detail) for r in gate.acceptance_gate(checks).collect()}
    assert len(rows) == 10 and all(status == "PASS" for status, _ in rows.values())
    share = float(rows["E1_unclassified_ratio_le_20pct"][1].split("=")[1])
    assert share == pytest.approx(13 / 120, rel=1e-9)


def test_unrepaired_input_fails_quality_checks(build):
    # The raw rows, not reclassified, carry four inflows labelled expense and three excluded
    # kinds flagged as spend.
    raw = build.deduped
    c1 = gate.check_inflow_expense(raw).first()
    c2 = gate.check_excluded_spend(raw).first()
    assert (c1.status, c1.detail) == ("FAIL", "rows=4")
    assert (c2.status, c2.detail) == ("FAIL", "rows=3")


def test_reclassification_ignores_row_order_and_partitioning(spark, build):
    shuffled = LedgerBuild(scenario_ledger(spark).repartition(7).orderBy(F.rand(3)))
    cols = build.canonical.columns
    assert build.canonical.select(cols).exceptAll(shuffled.canonical.select(cols)).count() == 0


def test_cashflow_report_has_two_exchanges_and_no_python(build):
    plan = reports.monthly_cashflow(build.canonical)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 2
    assert "Python" not in plan and "ArrowEval" not in plan
