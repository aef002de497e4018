"""Refund matching, rule keywords and the household summary against plain Python. All rows are made up."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerkit import schema
from ledgerkit.operators import household, refunds, rule_keywords, rule_table
from ledgerkit.operators.reports import build_reports
from tests.test_scale_and_storage import DAY, canonical


def card_row(i, day, direction, amount=500.0, merchant="shop", source="card", kind="expense", spend=True):
    return dict(canonical_dedup_key=f"k{i:04d}", source_type="Card", source_name=source, merchant_raw=merchant, amount_abs=amount,
                txn_date=day and DAY + dt.timedelta(day), direction=direction, transaction_kind=kind, is_spend_target=spend)


def matched_by_stack(rows) -> dict:
    """Refunds in order of date and key, each taking the latest free purchase."""
    key = lambda r: (r["txn_date"], r["canonical_dedup_key"])
    usable = [r for r in rows if r["source_name"] and r["merchant_raw"] and r["amount_abs"] is not None and r["amount_abs"] == r["amount_abs"]]
    free = defaultdict(list)
    for r in usable:
        if r["direction"].lower() == "outflow" and r["transaction_kind"] == "expense" and r["is_spend_target"]:
            free[r["source_name"], r["merchant_raw"], r["amount_abs"]].append(r)
    found = {}
    for r in sorted((r for r in usable if r["direction"].lower() == "inflow"), key=key):
        group = free[r["source_name"], r["merchant_raw"], r["amount_abs"]]
        earlier = sorted((p for p in group if p["txn_date"] <= r["txn_date"]), key=key)
        if earlier:
            group.remove(earlier[-1])
        found[r["canonical_dedup_key"]] = earlier[-1]["canonical_dedup_key"] if earlier else None
    return found


@pytest.mark.parametrize("seed", range(3))
def test_refunds_match_like_a_stack(spark, seed):
    choice = random.Random(seed)
    rows = [card_row(i, choice.randrange(1, 25), choice.choice(["inflow", "Inflow", "outflow", "outflow", "OUTFLOW"]),
                     # One merchant and amount hold most rows.
                     choice.choice([500.0] * 8 + [7.0, None, float("nan")]), choice.choice(["shop"] * 8 + ["Shop", "shop ", None]),
                     choice.choice(["card"] * 8 + ["other", None]), choice.choice(["expense", "expense", "refund", "income", None]),
                     choice.choice([True, True, True, False, None])) for i in range(600)]
    choice.shuffle(rows)
    got = refunds.refund_purchase_matches(canonical(spark, rows)).collect()
    want = matched_by_stack(rows)
    assert {r.refund_key: r.purchase_key for r in got} == want and len(got) == len(want)
    assert len({p for p in want.values() if p}) > 30
    kinds = {r["canonical_dedup_key"]: r["transaction_kind"] for r in rows}
    assert all(r.counted_as_income == (kinds[r.refund_key] == "income") for r in got)


def test_refund_cases(spark):
    rows = [card_row(1, 3, "inflow"), card_row(2, 4, "outflow"), card_row(3, 4, "inflow"), card_row(4, 5, "inflow"),
            card_row(5, 1, "outflow", 9.0), card_row(6, 1, "outflow", 9.0), card_row(7, 2, "inflow", 9.0),
            card_row(8, 2, "inflow", 8.0) | {"source_type": "bank"}]
    got = {r.refund_key: r.purchase_key for r in refunds.refund_purchase_matches(canonical(spark, rows)).collect()}
    assert got == {"k0001": None, "k0003": "k0002", "k0004": None, "k0007": "k0006"}
    assert refunds.refund_purchase_matches(canonical(spark, [])).count() == 0


def made_rules(spark, keywords):
    return spark.createDataFrame([(i, (i * 7) % 50, ("merchant_raw", "description_raw", "either")[i % 3], k, f"c{i}", None, i % 11 != 5)
                                  for i, k in enumerate(keywords)], schema.CATEGORY_RULES)


def test_rules_of_all_lengths_match_as_substrings(spark):
    choice = random.Random(9)
    text = lambda most: "".join(choice.choice("aab.)　東京😀 ") for _ in range(choice.randrange(most)))
    keywords = [text(5) for _ in range(250)] + ["", "a", "東京", "😀", ")."]
    rules = made_rules(spark, keywords)
    rows = [dict(canonical_dedup_key=str(i), transaction_kind="expense", merchant_raw=choice.choice([None, text(9)]),
                 description_raw=choice.choice([None, text(9), text(40)])) for i in range(300)]
    got = {r[0]: r.rule_id for r in rule_table.classify_with_rule_table(canonical(spark, rows), rules).collect()}
    for r in rows:
        hits = [(x.priority, x.rule_id) for x in rules.collect() if x.enabled and any(
            x.match_column in (c, "either") and r[c] is not None and x.keyword in r[c] for c in rule_table.TEXTS)]
        assert got[r["canonical_dedup_key"]] == (min(hits)[1] if hits else None), r


def test_cost_of_a_text_does_not_grow_with_the_rules(spark):
    choice = random.Random(3)
    word = lambda: "".join(choice.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9))
    texts = canonical(spark, [dict(canonical_dedup_key=str(i), transaction_kind="expense", merchant_raw=word()) for i in range(500)])
    compared = {}
    for count in (60, 6000):
        listed = rule_table._listed(made_rules(spark, [word() for _ in range(count)]))
        compared[count] = listed.groupBy("under").count().agg({"count": "max"}).first()[0]
        assert rule_table.classify_with_rule_table(texts, made_rules(spark, [word() for _ in range(count)])).count() == 500
    # Under one pair stand fewer of 6,000 keywords than a text would meet if it were compared with all of 60.
    assert compared[60] <= compared[6000] < 60


def test_keyword_candidates(spark):
    choice = random.Random(4)
    word = lambda: choice.choice(["cafe", "Cafe", "rent", "東京", "店", "a.b", "shop1"])
    text = lambda: choice.choice([None, "", "　 "] + [choice.choice([" ", "　", "  "]).join(word() for _ in range(choice.randrange(1, 4)))] * 6)
    rows = [dict(canonical_dedup_key=f"t{i}", transaction_kind="expense", is_spend_target=choice.random() < 0.9,
                 merchant_raw=text(), description_raw=text(), amount_abs=choice.choice([None, 1.0, 5.0])) for i in range(150)]
    rules = made_rules(spark, ["rent", "zzz", "shop"])
    decisions = [(n, f" t{choice.randrange(160)} ", None, choice.choice([None, "food", "home", "fun"]), None, None, "r",
                  dt.datetime(2026, 1, 1) + dt.timedelta(hours=choice.randrange(50)), None) for n in range(200)]
    decided = {}
    for d in sorted(decisions, key=lambda d: (d[7], d[0])):
        decided[d[1].strip()] = d[3]
    want = {}
    chosen = {r[0]: r.rule_id for r in rule_table.classify_with_rule_table(canonical(spark, rows), rules).collect()}
    index = defaultdict(list)
    for r in rows:
        if r["is_spend_target"]:
            for w in {w for t in (r["merchant_raw"], r["description_raw"]) for w in re.split("[ 　]+", t or "") if w}:
                index[w].append(r)
    for w, found in index.items():
        free = [r for r in found if chosen[r["canonical_dedup_key"]] is None]
        votes = Counter(c for c in (decided.get(r["canonical_dedup_key"]) for r in found) if c)
        best = min(votes, key=lambda c: (-votes[c], c)) if votes else None
        if len(free) >= 3:
            want[w] = (len(free), sum(r["amount_abs"] or 0.0 for r in free), votes.total(), best, votes[best] / votes.total() if best else None)
    got = rule_keywords.rule_keyword_candidates(canonical(spark, rows), rules, spark.createDataFrame(decisions, schema.REVIEW_DECISIONS))
    assert {r.keyword: tuple(r)[1:] for r in got.collect()} == want and len(want) >= 4


def test_household_summary_has_every_month(spark):
    spend = lambda month, owner, amount, category, **more: dict(
        canonical_dedup_key=f"{month}{owner}{amount}{category}", year_month=month, owner_scope=owner, amount_abs=amount, category_lv1=category,
        transaction_kind="expense", is_spend_target=True, source_name="bank") | more
    rows = canonical(spark, [
        spend("2025-09", "family", 10.0, "food"), spend("2025-09", "personal", 30.0, "fun"), spend("2025-09", None, 5.0, "fun"),
        spend("2025-09", "family", 100.0, None, transaction_kind="income", needs_review_flag=True),
        spend("2025-11", "personal", 1.0, "food", source_name="card", needs_review_flag=True),
        spend("2026-07", "family", 1.0, "food")])
    specs = spark.createDataFrame([("bank", dt.date(2025, 1, 1)), ("card", dt.date(2025, 11, 3))], "source_name string, active_from date")
    got = household.household_month_summary(build_reports(rows), rows, specs, "2025-09", "2025-12").collect()
    assert sorted(map(tuple, got)) == [
        ("2025-09", 45.0, "fun", 35.0, 10.0, 30.0, 55.0, 0, 1), ("2025-10", None, None, None, None, None, None, 1, 0),
        ("2025-11", 1.0, "food", 1.0, None, 1.0, -1.0, 1, 1), ("2025-12", None, None, None, None, None, None, 2, 0)]
