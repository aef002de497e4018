"""Queries without reference SQL, checked against brute force, exact counts or held-out data.

Ledger rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.operators import anomaly, forecast, merchants, suggest, transfers
from ledgerkit.plans import jobs
from ledgerkit.plans.build import LedgerBuild
from ledgerkit.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def build(spark):
    return LedgerBuild.from_dir(spark, data_dir("sf0.01"))


def _levenshtein_one(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_merchant_clusters_match_brute_force(spark):
    keys = ["ABCD", "ABCE", "ABCEF", "XBCEF", "ZZZZ", "ZZZZZZ", "コンビニA", "コンビニB", "コンビ二A", "QQQQ"]
    df = spark.createDataFrame([(k,) for k in keys], "merchant_key string")
    got = {r.merchant_key: (r.cluster_id, r.cluster_size) for r in merchants.merchant_variant_clusters(df).collect()}
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for a, b in itertools.combinations(keys, 2):
        if _levenshtein_one(a, b):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for k in keys:
        comps.setdefault(find(k), []).append(k)
    want = {k: (min(c), len(c)) for c in comps.values() for k in c}
    assert got == want


def test_merchant_clusters_on_data_match_brute_force(spark, build):
    normalized = merchants.merchant_name_normalization(build.canonical)
    got = {r.merchant_key: r.cluster_id for r in merchants.merchant_variant_clusters(normalized).collect()}
    keys = sorted(k for k in got)
    assert all(len(k) >= 4 for k in keys)
    for a, b in itertools.combinations(keys, 2):
        if _levenshtein_one(a, b):
            assert got[a] == got[b]


def test_merchant_normalization_law_and_totals(spark):
    rows = [("ＡＢＣ　Ｍａｒｔ", 100.0), ("abc mart", 50.0), ("  ABC   MART ", None), ("ｺﾝﾋﾞﾆ", 10.0), ("コンビニ", 5.0),
            ("   ", 7.0)]
    df = spark.createDataFrame([
        (f"k{i}", m, a, "expense", True) for i, (m, a) in enumerate(rows)],
        "canonical_dedup_key string, merchant_raw string, amount_abs double, transaction_kind string, "
        "is_spend_target boolean")
    got = {r.merchant_key: (r.variants, r.spend_amount, r.txn_count)
           for r in merchants.merchant_name_normalization(df).collect()}
    assert got == {"ABC MART": (3, 150.0, 3), "コンビニ": (2, 15.0, 2)}
    for text, _ in rows:
        assert merchants.normalize_merchant_text(text) == " ".join(unicodedata.normalize("NFKC", text).upper().split())


def test_approx_distinct_merchants_within_error(spark, build):
    got = {r.year_month: r.approx_merchants for r in merchants.approx_distinct_merchants(build.canonical).collect()}
    exact = {r.year_month: r.n for r in build.canonical.where(
        "transaction_kind = 'expense' AND is_spend_target AND merchant_raw IS NOT NULL").groupBy("year_month")
        .agg(F.count_distinct("merchant_raw").alias("n")).collect()}
    assert set(got) == set(exact)
    within = [abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact]
    assert sum(within) >= 0.95 * len(within)


def test_approx_quantiles_within_rank_error(spark, build):
    rows = build.canonical.where("transaction_kind = 'expense' AND is_spend_target AND amount_abs IS NOT NULL")
    values = {}
    for r in rows.select(F.coalesce("category_lv1", F.lit("その他")).alias("c"), "amount_abs").collect():
        values.setdefault(r.c, []).append(r.amount_abs)
    for r in merchants.approx_spend_quantiles(build.canonical).collect():
        v = sorted(values[r.category_lv1])
        n = len(v)
        assert r.txn_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(x < got for x in v)
            hi = sum(x <= got for x in v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_merchants_exact_bounds(spark):
    ledger = read_table(spark, data_dir("sf0.01"), "ledger_txns")
    got = {r.merchant_raw: r.est_count for r in merchants.approx_heavy_merchants(ledger).collect()}
    counts = {r.merchant_raw: r.n for r in ledger.where("merchant_raw IS NOT NULL").groupBy("merchant_raw")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for m, c in counts.items():
        if c > 0.01 * total:
            assert m in got and abs(got[m] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert m not in got


def _canonical_rows(spark, rows):
    base = {c: None for c in schema.CANONICAL_COLUMNS}
    data = []
    for r in rows:
        row = {**base, **r}
        data.append(tuple(row[c] for c in schema.CANONICAL_COLUMNS))
    return spark.createDataFrame(data, schema.CANONICAL)


def test_transfer_pairs_match_brute_force(spark):
    d = dt.date
    legs = [  # key, source, direction, amount, date
        ("o1", "bank_a", "outflow", 1000.0, d(2025, 9, 1)), ("i1", "bank_b", "inflow", 1000.0, d(2025, 9, 2)),
        ("o2", "bank_a", "outflow", 1000.0, d(2025, 9, 10)), ("i2", "bank_a", "inflow", 1000.0, d(2025, 9, 10)),
        ("i3", "bank_c", "inflow", 1000.0, d(2025, 9, 12)),
        ("o3", "bank_b", "outflow", 500.0, d(2025, 9, 1)), ("i4", "bank_a", "inflow", 500.0, d(2025, 9, 9)),
        ("o4", "bank_c", "outflow", 700.0, d(2025, 9, 3)), ("i5", "wallet", "inflow", 700.0, d(2025, 9, 3)),
        ("o5", "bank_c", "outflow", 700.0, d(2025, 9, 3)), ("i6", "unknown", "inflow", 700.0, d(2025, 9, 3)),
    ]
    canon = _canonical_rows(spark, [
        dict(canonical_dedup_key=k, source_name=s, direction=dr, amount_abs=a, txn_date=t,
             transaction_kind="internal_transfer" if s != "wallet" else "emoney_transfer")
        for k, s, dr, a, t in legs])
    specs = spark.createDataFrame([(s,) for s in ("bank_a", "bank_b", "bank_c", "wallet")], "source_name string")
    got = {(r.out_key, r.in_key, r.day_gap) for r in transfers.internal_transfer_pairs(canon, specs).collect()}
    assert got == {("o1", "i1", 1), ("o2", "i3", 2), ("o4", "i5", 0)}


def test_transfer_pairs_run_on_the_ledger(spark):
    out = jobs.internal_transfer_pairs(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert len({r.out_key for r in rows}) == len(rows) == len({r.in_key for r in rows})


def test_forecast_extrapolates_a_straight_line(spark):
    rows = [(f"2025-{m:02d}", "食費", "x", 100.0 * m) for m in range(9, 13)] + [("2025-10", "交通", "x", 50.0)]
    df = spark.createDataFrame(rows, "year_month string, category_lv1 string, category_lv2 string, spend_amount double")
    got = {r.category_lv1: r for r in forecast.monthly_spend_forecast(df).collect()}
    assert got["食費"].forecast_month == "2026-01"
    assert got["食費"].forecast_spend == pytest.approx(1300.0)
    assert got["食費"].monthly_trend == pytest.approx(100.0)
    # 交通 history is 0, 50, 0, 0: a falling line, floored at zero.
    assert got["交通"].forecast_spend == pytest.approx(0.0)


def test_anomaly_ranks_an_injected_outlier_first(spark, build):
    canon = build.canonical
    victim = (canon.where("transaction_kind = 'expense' AND is_spend_target AND merchant_raw IS NOT NULL")
              .groupBy("merchant_raw").count().orderBy(F.desc("count")).first().merchant_raw)
    sample = canon.where(F.col("merchant_raw") == victim).limit(1)
    # A made-up transaction: the busiest merchant charging a thousand times its usual amount.
    outlier = sample.withColumn("canonical_dedup_key", F.lit("injected")).withColumn(
        "amount_abs", F.col("amount_abs") * 1000).withColumn("is_spend_target", F.lit(True)).withColumn(
        "transaction_kind", F.lit("expense"))
    scored = anomaly.spend_anomaly_scores(canon.unionByName(outlier))
    top = scored.orderBy(F.desc("anomaly_score")).first()
    assert top.canonical_dedup_key == "injected"
    assert scored.count() == canon.where("transaction_kind = 'expense' AND is_spend_target").count() + 1


def test_anomaly_scores_every_real_spend_row_and_needs_earlier_history(spark):
    columns = ("canonical_dedup_key string, year_month string, txn_date date, source_name string, amount_abs double, "
               "merchant_raw string, category_lv1 string, transaction_kind string, is_spend_target boolean")
    # Made-up transactions: missing, zero and NaN amounts, missing merchant, source and category.
    rows = [("a", "2026-01", "card", 100.0, "shop", "food"), ("b", "2026-01", "card", None, "shop", "food"),
            ("c", "2026-02", "card", 0.0, "cafe", None), ("d", "2026-02", None, float("nan"), None, None),
            ("e", "2026-02", "card", 120.0, "shop", "food"), ("f", "2026-03", "card", 90.0, "cafe", "food")]
    canon = spark.createDataFrame([(k, m, dt.date.fromisoformat(f"{m}-05"), s, a, shop, c, "expense", True)
                                   for k, m, s, a, shop, c in rows], columns)
    scored = {r.canonical_dedup_key: r for r in anomaly.spend_anomaly_scores(canon).collect()}
    assert sorted(scored) == list("abcdef")
    assert all(r.anomaly_score is not None and r.anomaly_score >= 0 for r in scored.values())
    assert [k for k, r in sorted(scored.items()) if r.first_at_source] == ["c"]
    assert scored["b"].amount_z is None and scored["d"].amount_z is None


def test_category_model_beats_majority_on_held_out_rows(spark, build):
    examples = suggest.labelled_examples(build.canonical, read_table(spark, data_dir("sf0.01"), "review_decisions"),
                                         read_table(spark, data_dir("sf0.01"), "category_rules"))
    accuracy, baseline = suggest.held_out_accuracy(examples)
    assert accuracy > baseline and accuracy > 0.6


def test_category_suggestions_cover_fallback_expenses(spark):
    out = jobs.category_suggestion_model(spark, data_dir("sf0.001"))
    rows = out.collect()
    assert rows and all(r.current_category_lv1 in ("生活", "家族") for r in rows)
    assert all(0.0 <= r.confidence <= 1.0 and not math.isnan(r.confidence) for r in rows)
