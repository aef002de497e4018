"""Date, dedup and gate edge cases on small hand-built ledgers (all rows made up here)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.operators import gate, typed
from ledgerkit.plans.build import LedgerBuild

BASE = dict(txn_id="A", run_id="run_1", source_name="card_f", source_type="card", owner_scope="family",
            txn_date="2025-09-15", amount=1000.0, direction="outflow", transaction_kind="expense",
            merchant_raw="イオン", description_raw=None, category_lv1="その他", category_lv2=None,
            is_spend_target=True, needs_review_flag=True, review_reason="rule_not_confident",
            data_completeness_status="complete", statement_month=None, funding_account=None,
            payment_due_date=None, matched_group_id=None)


def ledger(spark, *changes):
    rows = [tuple({**BASE, **c}[n] for n in schema.LEDGER_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, schema.LEDGER)


def survivors(spark, *changes):
    return LedgerBuild(ledger(spark, *changes)).deduped.collect()


def test_window_edge_and_null_dates(spark):
    b = LedgerBuild(ledger(spark, {"txn_date": "2025-08-31", "txn_id": "a"}, {"txn_date": "2025-09-01", "txn_id": "b"},
                           {"txn_date": None, "txn_id": "c"}))
    assert [r.txn_id for r in b.typed.collect()] == ["b"]


def test_malformed_dates_are_quarantined_with_reasons(spark):
    df = ledger(spark, {"txn_date": "2025/09/01", "txn_id": "a"}, {"txn_date": "", "txn_id": "b"},
                {"txn_date": "  ", "txn_id": "c"}, {"txn_date": None, "txn_id": "d"},
                {"txn_date": "2025-02-30", "txn_id": "e"}, {"txn_date": " 2025-09-01", "txn_id": "f"},
                {"txn_date": "2025-09-01", "txn_id": "g"})
    got = {r.txn_id: r.reason for r in typed.rejected_ledger_rows(df).collect()}
    assert got == {"a": "bad_date_format", "b": "empty_date", "c": "empty_date", "d": "null_date",
                   "e": "bad_date_format", "f": "bad_date_format"}
    assert [r.txn_id for r in LedgerBuild(df).typed.collect()] == ["g"]


def test_latest_run_wins(spark):
    rows = survivors(spark, {"run_id": "run_1", "amount": 1100.0}, {"run_id": "run_2"})
    assert [(r.run_id, r.amount_raw) for r in rows] == [("run_2", 1000.0)]


def test_padded_id_merges_and_keeps_its_text(spark):
    rows = survivors(spark, {"txn_id": "A"}, {"txn_id": "  A ", "run_id": "run_2"})
    assert [(r.canonical_dedup_key, r.txn_id) for r in rows] == [("A", "  A ")]


def test_run_ids_compare_as_text_with_null_lowest(spark):
    rows = survivors(spark, {"run_id": "r9"}, {"run_id": "r10"}, {"run_id": None})
    assert [r.run_id for r in rows] == ["r9"]


def test_later_date_breaks_a_run_tie(spark):
    rows = survivors(spark, {"txn_date": "2025-09-15"}, {"txn_date": "2025-09-16"})
    assert [str(r.txn_date) for r in rows] == ["2025-09-16"]


def test_correction_leaving_the_window_is_ignored(spark):
    rows = survivors(spark, {"run_id": "run_1", "txn_date": "2025-09-02"},
                     {"run_id": "run_2", "txn_date": "2025-08-30"})
    assert [r.run_id for r in rows] == ["run_1"]


def test_rows_without_id_merge_by_business_key(spark):
    rows = survivors(spark, {"txn_id": None}, {"txn_id": " "})
    assert len(rows) == 1 and len(rows[0].canonical_dedup_key) == 64


def test_null_and_empty_text_are_one_key(spark):
    assert len(survivors(spark, {"txn_id": None, "description_raw": None},
                         {"txn_id": None, "description_raw": ""})) == 1


def test_direction_is_not_part_of_the_key_but_sign_is(spark):
    assert len(survivors(spark, {"txn_id": None, "direction": "inflow"}, {"txn_id": None})) == 1
    assert len(survivors(spark, {"txn_id": None, "amount": -1000.0}, {"txn_id": None})) == 2


def test_id_and_no_id_stay_apart_and_ids_span_sources(spark):
    assert len(survivors(spark, {"txn_id": "A"}, {"txn_id": None})) == 2
    assert len(survivors(spark, {"source_name": "x"}, {"source_name": "y"})) == 1


def test_dedup_is_idempotent_and_reloads_do_not_move_totals(spark):
    b = LedgerBuild(ledger(spark, {"txn_id": "a"}, {"txn_id": "b", "amount": 2000.0},
                           {"txn_id": "b", "run_id": "run_0", "amount": 2100.0}))
    once = b.canonical
    reloaded = b.ledger.unionByName(b.ledger.withColumn("run_id", F.lit("run_0")))
    again = LedgerBuild(reloaded).reports["monthly_cashflow"].collect()
    assert again == b.reports["monthly_cashflow"].collect()
    twice = LedgerBuild(b.ledger.unionByName(b.ledger)).canonical
    assert once.exceptAll(twice).count() == 0 and twice.count() == once.count()


def empty_build(spark):
    return LedgerBuild(spark.createDataFrame([], schema.LEDGER))


def test_empty_ledger_gate(spark):
    b = empty_build(spark)
    rows = {r.check_id: (r.status, r.detail) for r in
            gate.acceptance_gate(gate.gate_checks(b.canonical, b.deduped, b.reports)).collect()}
    assert rows["A1_scope_min_month"] == ("FAIL", None)
    assert rows["E1_unclassified_ratio_le_20pct"] == ("FAIL", None)
    assert rows["F1_review_queue_le_20"] == ("FAIL", None)
    assert rows["F2_owner_coverage_check"] == ("FAIL", None)
    assert rows["X1_data_completeness_presence"] == ("FAIL", "distinct_status=0")
    for check in ("B1_duplicate_keys", "C1_inflow_expense_anomaly", "C2_excluded_kind_spend",
                  "D2_cashflow_formula", "X2_spend_scale_sanity"):
        assert rows[check][0] == "PASS"


def test_spend_without_flagged_rows_fails_review_volume(spark):
    b = LedgerBuild(ledger(spark, {"needs_review_flag": False, "review_reason": None}))
    assert gate.check_review_volume(b.reports["review_queue_count"]).first().status == "FAIL"


def test_month_before_window_fails_scope(spark):
    df = spark.createDataFrame([("2025-08",)], "year_month string")
    assert gate.check_scope(df).first().status == "FAIL"


def test_key_four_times_fails_duplicates(spark):
    df = spark.createDataFrame([("k",)] * 4 + [("j",)], "canonical_dedup_key string")
    r = gate.check_duplicates(df).first()
    assert (r.status, r.detail) == ("FAIL", "duplicate_keys=1")


def test_net_off_by_one_fails_formula(spark):
    df = spark.createDataFrame([("2025-09", 10.0, 5.0, 5.0), ("2025-10", 10.0, 5.0, 6.0)],
                               "year_month string, income_amount double, real_spend_amount double, net_cashflow double")
    r = gate.check_cashflow_formula(df).first()
    assert (r.status, r.detail) == ("FAIL", "mismatch_months=1")


@pytest.mark.parametrize("unclassified,status", [(20.0, "PASS"), (21.0, "FAIL")])
def test_unclassified_share_limit(spark, unclassified, status):
    df = spark.createDataFrame([("2025-09", "未分類", "x", unclassified), ("2025-09", "食費", "x", 100.0 - unclassified)],
                               "year_month string, category_lv1 string, category_lv2 string, spend_amount double")
    assert gate.check_unclassified_share(df).first().status == status


@pytest.mark.parametrize("count,status", [(20, "PASS"), (21, "FAIL")])
def test_review_volume_limit(spark, count, status):
    df = spark.createDataFrame([("2025-09", "a", count - 1), ("2025-09", "b", 1)],
                               "year_month string, review_reason string, review_count bigint")
    assert gate.check_review_volume(df).first().status == status


def test_null_statuses_count_as_one(spark):
    df = spark.createDataFrame([("2025-09", None, 3), ("2025-10", None, 2)],
                               "year_month string, data_completeness_status string, row_count bigint")
    r = gate.check_completeness_presence(df).first()
    assert (r.status, r.detail) == ("PASS", "distinct_status=1")


@pytest.mark.parametrize("spend,status", [(5_000_000.0, "PASS"), (5_000_001.0, "WARN")])
def test_spend_scale_warns(spark, spend, status):
    df = spark.createDataFrame([("2025-09", 0.0, spend, -spend)],
                               "year_month string, income_amount double, real_spend_amount double, net_cashflow double")
    assert gate.check_spend_scale(df).first().status == status


def test_gate_summary_counts(spark):
    b = empty_build(spark)
    g = gate.acceptance_gate(gate.gate_checks(b.canonical, b.deduped, b.reports))
    r = gate.gate_summary(g).first()
    assert (r.fail_count, r.warn_count, r.pass_count) == (5, 0, 5)


def test_typing_steps_compose_and_stages_register(spark):
    from ledgerkit.plans.build import register_stages
    df = ledger(spark, {"direction": "inflow", "amount": -5.0}, {"txn_id": "b", "direction": " outflow", "amount": 7.0},
                {"txn_id": "c", "direction": "OUTFLOW", "amount": 3.0, "txn_date": "2025-08-31"})
    steps = typed.normalize_amounts(typed.add_month_key(typed.filter_window(typed.cast_types(df))))
    assert sorted((r.txn_id, r.year_month, r.amount_abs, r.amount_signed) for r in steps.collect()) == [
        ("A", "2025-09", 5.0, 5.0), ("b", "2025-09", 7.0, 7.0)]
    assert steps.columns == schema.TYPED_COLUMNS
    names = register_stages(LedgerBuild(df), prefix="t_")
    assert spark.table(names["qa"]).count() == 2 and "qa_issue" in spark.table(names["qa"]).columns


def test_empty_review_queue_can_be_allowed(spark):
    empty = spark.createDataFrame([], "year_month string, review_reason string, review_count bigint")
    assert gate.check_review_volume(empty).first().status == "FAIL"
    assert gate.check_review_volume(empty, empty_ok=True).first().status == "PASS"
