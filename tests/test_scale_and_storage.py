"""Operators without caps, and stored builds that later runs never change. All rows are made up."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.operators import analytics, profile, rule_table, statement_reports, transfers, validate
from ledgerkit.operators.components import connected_components
from ledgerkit.operators.reports import monthly_cashflow
from ledgerkit.plans import batch, jobs
from ledgerkit.plans.build import LedgerBuild

DAY = dt.date(2025, 9, 1)


def canonical(spark, rows):
    empty = dict.fromkeys(schema.CANONICAL_COLUMNS)
    return spark.createDataFrame([tuple((empty | r)[c] for c in schema.CANONICAL_COLUMNS) for r in rows], schema.CANONICAL)


def test_components_of_long_chains(spark):
    names = list(range(600))
    random.Random(1).shuffle(names)
    links = list(zip(names, names[1:])) + [(1000, 1001), (1001, 1002), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in names} | {n: 1000 for n in (1000, 1001, 1002)}


def test_many_equal_transfers_pair_in_one_go(spark):
    choice = random.Random(2)
    legs = [(f"{kind}{i}", choice.choice("abc"), kind, choice.choice([100.0, 200.0]), DAY + dt.timedelta(choice.randint(0, 6)))
            for kind in ("outflow", "inflow") for i in range(150)]
    specs = spark.createDataFrame([(f"bank{i}",) for i in range(1001)] + [("a",), ("b",), ("c",)], "source_name string")
    rows = canonical(spark, [dict(canonical_dedup_key=k, source_name=s, direction=d, amount_abs=a, txn_date=t,
                                  transaction_kind="internal_transfer") for k, s, d, a, t in legs])
    pairs = transfers.internal_transfer_pairs(rows, specs).collect()
    gap = {}
    for p in pairs:
        assert p.out_source != p.in_source and p.day_gap == abs((p.out_date - p.in_date).days) <= 3
        assert p.out_key not in gap and p.in_key not in gap
        gap[p.out_key] = gap[p.in_key] = p.day_gap
    for ko, so, d, a, to in legs[:150]:
        for ki, si, _, b, ti in legs[150:]:
            near = abs((to - ti).days)
            if a == b and so != si and near <= 3:
                assert gap.get(ko, 9) <= near or gap.get(ki, 9) <= near


def test_thousands_of_rules(spark):
    rules = spark.createDataFrame([(i, 7000 - i, "either", f"shop{i:04d}", f"c{i}", None, i != 5) for i in range(6000)],
                                  schema.CATEGORY_RULES)
    rows = canonical(spark, [dict(canonical_dedup_key=str(i), transaction_kind="expense", merchant_raw=m, description_raw=d)
                             for i, (m, d) in enumerate([("at shop0010", "shop5999"), ("shop0005", None), (None, None)])])
    got = {r[0]: r.rule_id for r in rule_table.classify_with_rule_table(rows, rules).collect()}
    assert got == {"0": 5999, "1": None, "2": None}


def test_source_that_starts_after_the_range_misses_nothing(spark):
    specs = spark.createDataFrame([("late", dt.date(2026, 6, 1)), ("old", dt.date(2026, 3, 9))], "source_name string, active_from date")
    got = {tuple(r) for r in analytics.missing_source_months(canonical(spark, []), specs).collect()}
    assert got == {("2026-03", "old"), ("2026-04", "old")}


def test_profile_of_an_empty_ledger(spark):
    rows = profile.ledger_profile(spark.createDataFrame([], schema.LEDGER)).collect()
    assert len(rows) == 21 and all(r[1:] == (0, 0, 0, 0) for r in rows)


def test_last_digits_of_sums_are_no_change(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k string, v double")
    old, new = table(("a", 0.1 + 0.2), ("b", 1.0), ("c", None)), table(("a", 0.3), ("b", 1.1), ("c", None))
    assert [(r.k, r.change) for r in batch.compare_report_versions(old, new, ["k"]).collect()] == [("b", "changed")]


def ledger(spark, amounts, category="食費"):
    empty = dict.fromkeys(schema.LEDGER_COLUMNS)
    rows = [empty | dict(txn_id=f"t{i}", run_id="run_1", source_name="s", source_type="card", owner_scope="family",
                         txn_date="2025-10-05", amount=a, direction="outflow", transaction_kind="expense", category_lv1=category,
                         merchant_raw="スーパー", is_spend_target=True, data_completeness_status="complete",
                         needs_review_flag=True, review_reason="unclear_merchant")
            for i, a in enumerate(amounts)]
    return spark.createDataFrame([tuple(r[c] for c in schema.LEDGER_COLUMNS) for r in rows], schema.LEDGER)


def test_failed_rerun_leaves_published_rows_and_rollback_returns_them(spark):
    root = tempfile.mkdtemp(prefix="run-wh-")
    shown = lambda: batch.read_published(spark, root, "monthly_cashflow").first().real_spend_amount
    batch.run_batch(ledger(spark, [100.0]), root, "v", register_views=False)
    assert shown() == 100.0
    held = batch.read_published(spark, root, "monthly_cashflow")
    # An empty review queue fails the gate.
    failing = ledger(spark, [700.0]).withColumn("needs_review_flag", F.lit(False)).withColumn("review_reason", F.lit(None).cast("string"))
    gate = batch.run_batch(failing, root, "v", register_views=False)
    assert "FAIL" in {r.status for r in gate.collect()}
    assert shown() == 100.0 and held.first().real_spend_amount == 100.0
    batch.run_batch(ledger(spark, [300.0]), root, "w", register_views=False)
    assert shown() == 300.0
    rows = batch.roll_back_reports(spark, root, register_views=False).collect()
    assert {(r.from_version, r.to_version) for r in rows} == {("w", "v")} and shown() == 100.0
    batch.roll_back_reports(spark, root, register_views=False)
    assert shown() == 100.0
    batch.publish_report_versions(spark, root, "w", register_views=False)
    assert shown() == 300.0


def test_report_contract_finds_broken_reports(spark):
    reports = {name: spark.createDataFrame([], declared) for name, declared in schema.REPORTS.items()}
    good = reports["monthly_cashflow"]
    reports["monthly_cashflow"] = good.withColumn("income_amount", F.col("income_amount").cast("string"))
    declared = schema.REPORTS["monthly_spend_by_category"]
    values = {"spend_amount": -5.0}
    reports["monthly_spend_by_category"] = spark.createDataFrame([tuple(values.get(f.name) for f in declared.fields)], declared)
    got = {r.report_name: r for r in validate.report_contract_check(reports).collect()}
    assert not got["monthly_cashflow"].schema_ok and got["monthly_spend_by_owner"].schema_ok
    broken = got["monthly_spend_by_category"]
    assert (broken.null_month_rows, broken.negative_spend_rows) == (1, 1)


def bank_lines(spark, *rows):
    """Made-up bank lines: (run, date, withdrawal)."""
    return spark.createDataFrame([("f", 1, run, dt.datetime(2025, 10, 1), "bank", date, "x", out, "", "", None)
                                  for run, date, out in rows], schema.BANK_LINES)


def test_reloading_a_run_replaces_all_its_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-data-")
    spark.createDataFrame([], schema.SOURCE_SPECS).write.parquet(f"{folder}/source_specs.parquet")
    load = lambda *rows: bank_lines(spark, *rows).write.mode("overwrite").parquet(f"{folder}/bank_statement_lines.parquet")
    load(("0042", "2025/10/01", "1,000"))
    assert [(r.run_id, r.amount) for r in jobs.ingest_bank_statements(spark, folder).collect()] == [("0042", -1000.0)]
    load(("0042", "no date", "1,000"))
    assert jobs.ingest_bank_statements(spark, folder).collect() == []
    load(("0042", "2025/10/02", "7"))
    assert [r.amount for r in jobs.ingest_bank_statements(spark, folder).collect()] == [-7.0]


def test_months_from_statements(spark):
    card = spark.createDataFrame([("c", i, run, dt.datetime(2025, 11, 1), "card", day, "shop", amount, "2025/11", None, None, None)
                                  for i, run, day, amount in [(1, "r1", "2025/10/03", "999"), (1, "r2", "2025/10/03", "300"),
                                                              (2, "r2", "2025/10/03", "300"), (3, "r2", "bad", "5")]], schema.CARD_LINES)
    specs = spark.createDataFrame([], schema.SOURCE_SPECS)
    rows = LedgerBuild(statement_reports.statement_ledger(bank_lines(spark, ("r1", "2025/10/01", "1,000")), card, specs)).canonical
    month = statement_reports.statement_months(rows, monthly_cashflow(rows)).collect()
    assert [(r.year_month, r.transactions, r.real_spend_amount, r.unresolved_outflow) for r in month] == [("2025-10", 3, 600.0, 1000.0)]
    empty = canonical(spark, [])
    got = statement_reports.card_statement_vs_ledger(card, specs, empty).collect()
    assert [tuple(r) for r in got] == [("card", "2025-11", 2, 0, 2, 600.0, 0.0, 600.0, 1)]
