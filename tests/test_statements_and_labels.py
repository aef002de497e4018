"""Overlapping statements, repeated ingestion and label checks. All rows are made up."""

import datetime as dt
import json
import random
from collections import Counter

from ledgerkit import schema
from ledgerkit.operators import mislabelled, overlaps, review, rule_keywords
from ledgerkit.operators.reports import monthly_cashflow
from ledgerkit.plans import jobs
from tests.test_scale_and_storage import canonical

ROWS = "statement_kind string, file_name string, line_no int, source_name string, txn_date string, amount double, merchant_raw string, description_raw string"


def purchases(count, seed, first_day=1):
    """Lines of one card in order of date; some purchases occur twice on a day."""
    choice = random.Random(seed)
    lines = [("card", f"2025-10-{first_day + i * 27 // count:02d}", float(choice.randrange(5)), choice.choice(["shop", "cafe", None]), None)
             for i in range(count)]
    return lines


def statement(spark, files):
    return spark.createDataFrame([("card", name, i + 1, *line) for name, lines in files.items() for i, line in enumerate(lines)], ROWS)


def transactions(rows):
    return {str(tuple(r)[:6]): r.transactions for r in overlaps.merged_transactions(rows).collect()}


def test_copies_and_cuts_of_files_change_no_transactions(spark):
    lines = purchases(80, 1)
    want = {str(("card", *line)): n for line, n in Counter(lines).items()}
    assert max(want.values()) > 1
    cut = next(i for i in range(40, 80) if lines[i][1] != lines[i - 1][1])
    for files in ({"a": lines}, {"a": lines, "b": lines}, {"a": lines[:cut], "b": lines[cut:]},
                  {"a": lines, "b": lines[cut:], "c": lines[10:]}):
        rows = statement(spark, files)
        merged = overlaps.merged_transactions(rows)
        assert transactions(rows) == want
        once = overlaps.once_each(rows, merged)
        assert Counter(str((r.statement_kind, r.source_name, r.txn_date, r.amount, r.merchant_raw, r.description_raw)) for r in once.collect()) == want


def test_overlaps_are_found_with_their_lines(spark):
    line = lambda i, amount=None: ("card", f"2025-10-{i % 28 + 1:02d}", amount or float(i), f"shop{i}", None)
    a = [line(i) for i in range(40)]
    files = {"a": a, "b": [line(100 + i) for i in range(5)] + a[10:30] + [line(200)], "c": [line(300), line(301), a[5], line(302)],
             "d": a[12:20], "e": [line(400)] * 6, "f": [line(400, 7.0)] * 6}
    found = {tuple(r)[1:] for r in overlaps.overlapping_files(statement(spark, files)).collect()}
    assert found == {("b", "a", 6, 25, 11, 30, 20), ("d", "a", 1, 8, 13, 20, 8)}


def test_ingested_results_stay_readable_and_rejects_keep_their_text(spark, tmp_path):
    day = dt.datetime(2026, 1, 5)
    bank = [("f", 1, "run:1/a", day, "bank", "2025/10/05", "rent", "1,000", "", "9", None), ("f", 2, "run:1/a", day, "bank", "x", "?", "1", "", "", "memo")]
    card = [("g", 1, "run:1/a", day, "card", "2025/10/05", "shop", "1,280", "2025/10", "1", None, None), ("g", 2, "run:1/a", day, "card", None, "?", "1", "", "", None, None)]
    folder = str(tmp_path)
    spark.createDataFrame([], schema.SOURCE_SPECS).write.parquet(f"{folder}/source_specs.parquet")
    for kind, lines, declared, run in (("bank", bank, schema.BANK_LINES, jobs.ingest_bank_statements), ("card", card, schema.CARD_LINES, jobs.ingest_card_statements)):
        spark.createDataFrame(lines, declared).write.parquet(f"{folder}/{kind}_statement_lines.parquet")
        first, second = run(spark, folder), run(spark, folder)
        assert first.collect() == second.collect() and [r.txn_id for r in first.collect()] == [f"{lines[0][0]}:1"]
    parse = jobs.statements.bank_line_rows(spark.createDataFrame(bank, schema.BANK_LINES), spark.createDataFrame([], schema.SOURCE_SPECS))
    raw = {r.line_no: r.raw_line for r in parse.collect()}
    assert raw[1] is None and json.loads(raw[2])["memo_text"] == "memo" and json.loads(raw[2])["date_text"] == "x"


def outflow(i, text, kind, **more):
    return dict(canonical_dedup_key=f"k{i}", direction="outflow", description_raw=text, transaction_kind=kind, is_spend_target=kind == "expense",
                amount_abs=1.0, year_month="2025-10") | more


def test_mislabelled_outflows(spark):
    rows = [outflow(0, "CARD 01", "card_payment"), outflow(1, "CARD 22", "card_payment"), outflow(2, "CARD 3", "expense"),
            outflow(3, "card 3", "expense"), outflow(4, "HALF1", "investment"), outflow(5, "HALF2", "expense"),
            outflow(6, "NULLS", None), outflow(7, "NULLS", "investment"), outflow(8, "NULLS", "expense"), outflow(9, None, "expense"),
            outflow(10, "CARD 4", "expense", direction="Outflow", is_spend_target=False), outflow(11, "CARD 4", "card_payment", direction=" outflow")]
    rows += [outflow(12, "CARD ", "card_payment")]
    got = [tuple(r) for r in mislabelled.mislabelled_outflows(canonical(spark, rows)).collect()]
    assert got == [("k2", "2025-10", None, "CARD 3", 1.0, "card_payment", 5, 0.6)]


def decision(n, key, category=None, hour=0, kind=None, spend=None):
    return (n, f" {key} ", kind, category, None, spend, "r", dt.datetime(2026, 1, 1, hour), None)


def test_rule_accuracy(spark):
    rules = spark.createDataFrame([(1, 1, "either", "shop", "food", None, True), (2, 2, "either", "s", "fun", None, True),
                                   (3, 3, "either", "zzz", "home", None, True), (4, 0, "either", "shop", "x", None, False)], schema.CATEGORY_RULES)
    rows = canonical(spark, [outflow(i, t, "expense") for i, t in enumerate(["shop"] * 5 + ["sun", "none", "shop"])])
    decisions = spark.createDataFrame(
        [decision(1, "k0", "food"), decision(2, "k1", "toys"), decision(3, "k2", "home"), decision(4, "k3", "food"), decision(5, "k3", None, 5),
         decision(6, "k4", "home"), decision(7, "k4", "food", 2), decision(8, "k5", "fun"), decision(9, "gone", "fun")], schema.REVIEW_DECISIONS)
    got = {r.rule_id: tuple(r)[1:] for r in rule_keywords.category_rule_accuracy(rows, rules, decisions).collect()}
    assert got == {1: ("shop", "food", 4, 2, 0.5, "home"), 2: ("s", "fun", 1, 1, 1.0, None), 3: ("zzz", "home", 0, 0, None, None)}


def test_reviewed_months(spark):
    rows = canonical(spark, [outflow(0, "a", "expense", needs_review_flag=True), outflow(1, "b", "expense", amount_abs=5.0, needs_review_flag=True),
                             outflow(2, "c", "income", amount_abs=9.0), outflow(3, "d", "expense", year_month="2025-11")])
    decided = review.overlay_decisions(rows, spark.createDataFrame(
        [decision(1, "k0", kind="refund", spend=True), decision(2, "k2", kind="expense", spend=True, hour=3), decision(3, "k2", kind="refund")], schema.REVIEW_DECISIONS))
    got = sorted(map(tuple, review.reviewed_months(monthly_cashflow(rows), decided, monthly_cashflow(decided)).collect()))
    assert got == [("2025-10", 9.0, 0.0, 6.0, 14.0, -14.0, 2, 1), ("2025-11", 0.0, 0.0, 1.0, 1.0, -1.0, 0, 0)]
