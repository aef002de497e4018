"""Dedup against a brute-force Python model on random small ledgers (generated here)."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerkit import schema
from ledgerkit.plans.build import LedgerBuild

TIE_ORDER = ["txn_id", "source_name", "source_type", "owner_scope", "amount", "direction", "transaction_kind",
             "merchant_raw", "description_raw", "category_lv1", "category_lv2", "is_spend_target",
             "needs_review_flag", "review_reason", "data_completeness_status", "statement_month", "funding_account",
             "payment_due_date", "matched_group_id"]

small_text = st.one_of(st.none(), st.sampled_from(["", " ", "a", "b", "ｺﾝﾋﾞﾆ", "a "]))
row = st.fixed_dictionaries({
    "txn_id": st.one_of(st.none(), st.sampled_from(["", " ", "A", " A", "A ", "B", "0042"])),
    "run_id": st.one_of(st.none(), st.sampled_from(["run_1", "run_2", "run_10", "run_9", "run_20260101_0000"])),
    "source_name": st.one_of(st.none(), st.sampled_from(["card_x", "bank_a"])),
    "txn_date": st.one_of(st.none(), st.sampled_from(["2025-08-31", "2025-09-01", "2025-09-02", "2025/09/03", ""])),
    "amount": st.one_of(st.none(), st.sampled_from([1000.0, -1000.0, 1280.5, 99.0])),
    "direction": st.one_of(st.none(), st.sampled_from(["inflow", "outflow", " outflow"])),
    "transaction_kind": st.one_of(st.none(), st.sampled_from(["expense", "income"])),
    "merchant_raw": small_text,
    "description_raw": small_text,
    "is_spend_target": st.one_of(st.none(), st.booleans()),
    "data_completeness_status": st.one_of(st.none(), st.sampled_from(["complete", "stale"])),
})


def as_ledger_row(r: dict) -> dict:
    return {c: r.get(c) for c in schema.LEDGER_COLUMNS}


def iso(text):
    try:
        if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
            return None
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def brute_force_survivors(rows: list[dict], start=dt.date(2025, 9, 1)) -> dict[str, dict]:
    """Survivor per key, written directly from the rules (independent of the Spark code)."""
    best = {}
    for r in rows:
        d = iso(r["txn_date"])
        if d is None or d < start:
            continue
        tid = (r["txn_id"] or "").strip(" ")
        if tid:
            key = tid
        else:
            parts = [r["source_name"], d.isoformat(), None if r["amount"] is None else repr(r["amount"]),
                     r["merchant_raw"], r["description_raw"], r["transaction_kind"]]
            key = hashlib.sha256("||".join("" if p is None else p for p in parts).encode()).hexdigest()
        order = tuple((0,) if v is None else (1, v) for v in [r["run_id"], d] + [r[c] for c in TIE_ORDER])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    return {k: v[1] for k, v in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_dedup_matches_brute_force(spark, rows):
    full = [as_ledger_row(r) for r in rows]
    ledger = spark.createDataFrame([tuple(r[c] for c in schema.LEDGER_COLUMNS) for r in full], schema.LEDGER)
    got = {r.canonical_dedup_key: r for r in LedgerBuild(ledger).deduped.collect()}
    want = brute_force_survivors(full)
    assert set(got) == set(want)
    for key, r in want.items():
        g = got[key]
        assert (g.txn_id, g.run_id, g.amount_raw, g.direction, g.merchant_raw, g.description_raw,
                g.is_spend_target, g.data_completeness_status) == (
            r["txn_id"], r["run_id"], r["amount"], r["direction"], r["merchant_raw"], r["description_raw"],
            r["is_spend_target"], r["data_completeness_status"])
