"""Monthly refresh and ledger comparison against full rebuilds. Corrections are made up."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.operators.classify import real_spend
from ledgerkit.plans import ledger_versions, refresh
from ledgerkit.plans.build import LedgerBuild
from ledgerkit.sources.parts import parts, read_parts
from ledgerkit.sources.tables import read_table
from tests.conftest import data_dir

KEY = "canonical_dedup_key"


def text_rows(df) -> list[str]:
    """Rows as text, so that NaN equals NaN; sums may differ in their last digits."""
    return sorted(str([round(x, 3) if isinstance(x, float) else x for x in r]) for r in df.collect())


@pytest.fixture(scope="module")
def ledger(spark):
    return read_table(spark, data_dir("sf0.001"), "ledger_txns")


@pytest.fixture(scope="module")
def corrections(ledger):
    """Later copies of some rows with another amount, month, kind or text, and a few new rows."""
    some = ledger.where("txn_id IS NOT NULL AND trim(txn_id) <> '' AND abs(xxhash64(txn_id)) % 8 = 0 AND txn_date < '2026-01-01'")
    pick = F.abs(F.xxhash64("txn_id", F.lit(1))) % 5
    return some.withColumn("run_id", F.lit("run_99999999")).withColumn(
        "amount", F.when(pick == 0, F.col("amount") + 7).when(pick == 1, F.lit(float("nan"))).otherwise(F.col("amount"))).withColumn(
        "txn_date", F.when(pick == 2, "2025-12-24").when(pick == 3, "2025-03-03").otherwise(F.col("txn_date"))).withColumn(
        "txn_id", F.when(pick == 4, F.concat("txn_id", F.lit("-new"))).otherwise(F.col("txn_id")))


def test_refresh_equals_a_full_rebuild(spark, ledger, corrections):
    root = tempfile.mkdtemp(prefix="ledgerkit-refresh-")
    refresh.store_monthly_reports(ledger, root)
    before, labels = LedgerBuild(ledger).canonical, parts(spark, root)
    got = {r.year_month: r for r in refresh.refresh_affected_months(corrections, root).collect()}
    whole = LedgerBuild(ledger.unionByName(corrections))
    for name, report in whole.reports.items():
        assert text_rows(refresh.read_monthly_report(spark, root, name)) == text_rows(report), name

    old, new = ({r[KEY]: (r.year_month, str(r)) for r in df.collect()} for df in (before, whole.canonical))
    want = {}
    for key in old.keys() | new.keys():
        (o, x), (n, y) = old.get(key, (None, None)), new.get(key, (None, None))
        for month, place in ((n, 0), (o, 1)) if o != n else ((n, 2),) if x != y else ():
            if month:
                want.setdefault(month, [0, 0, 0])[place] += 1
    assert {m: [r.rows_in, r.rows_out, r.rows_changed] for m, r in got.items()} == want
    assert sum(w[1] for w in want.values()) and 0 < len(want) < 8
    moved = {part for (table, part), label in parts(spark, root).items() if labels.get((table, part)) != label}
    assert moved == set(want)

    labels = parts(spark, root)
    assert refresh.refresh_affected_months(corrections, root).count() == 0 and parts(spark, root) == labels


def test_refresh_can_empty_and_open_months(spark, ledger):
    root, row = tempfile.mkdtemp(prefix="ledgerkit-refresh-"), ledger.where("txn_date = '2025-10-05' AND trim(txn_id) <> ''").limit(1)
    row = spark.createDataFrame(row.collect(), schema.LEDGER)
    refresh.store_monthly_reports(row.limit(0), root)
    assert [tuple(r)[:4] for r in refresh.refresh_affected_months(row, root).collect()] == [("2025-10", 1, 0, 0)]
    later = row.withColumn("txn_date", F.lit("2025-11-05")).withColumn("run_id", F.lit("run_99999999"))
    got = {r.year_month: tuple(r)[1:4] for r in refresh.refresh_affected_months(later, root).collect()}
    assert got == {"2025-10": (0, 1, 0), "2025-11": (1, 0, 0)}
    assert {r.year_month for r in refresh.read_monthly_report(spark, root, "monthly_cashflow").collect()} == {"2025-11"}


def test_version_changes_equal_a_full_comparison(spark, ledger, corrections):
    root = tempfile.mkdtemp(prefix="ledgerkit-versions-")
    old, new = LedgerBuild(ledger).canonical, LedgerBuild(ledger.unionByName(corrections)).canonical
    for name, version in (("old", old), ("new", new)):
        ledger_versions.store_ledger(version, f"{root}/{name}", 500)
    amounts = lambda df: {r[KEY]: r for r in df.withColumn("spend", real_spend()).collect()}
    a, b, want = amounts(old), amounts(new), {}
    for key in a.keys() | b.keys():
        o, n = a.get(key), b.get(key)
        differ = [c for c in ledger_versions.COMPARED if o and n and str(o[c]) != str(n[c])]
        if not o or not n or differ:
            value = lambda r, counts: (r.amount_abs or 0.0) if r and counts(r) else 0.0
            want[key] = str(("changed" if differ else "added" if n else "removed", differ or None, o and o.year_month, n and n.year_month,
                             *(value(n, f) - value(o, f) for f in (lambda r: r.spend, lambda r: r.transaction_kind == "income"))))
    got = ledger_versions.ledger_version_changes(spark, f"{root}/old", f"{root}/new").collect()
    assert {r[KEY]: str(tuple(r)[1:]) for r in got} == want and len(want) > 5
    # Ranges whose rows agree aren't read.
    differing = ledger_versions.differing_ranges(spark, f"{root}/old", f"{root}/new")
    assert 0 < len(differing) <= len(want)
    assert read_parts(spark, f"{root}/old", "ledger", schema.CANONICAL, differing).count() < old.count() / 2


def test_reload_without_change_is_no_change(spark, ledger):
    root = tempfile.mkdtemp(prefix="ledgerkit-versions-")
    canonical = LedgerBuild(ledger).canonical
    ledger_versions.store_ledger(canonical, f"{root}/a")
    ledger_versions.store_ledger(canonical.withColumn("run_id", F.lit("later")), f"{root}/b")
    assert not ledger_versions.differing_ranges(spark, f"{root}/a", f"{root}/b")
    assert ledger_versions.ledger_version_changes(spark, f"{root}/a", f"{root}/b").count() == 0
