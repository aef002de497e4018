"""Declared schemas of the ledger, its stages and the published reports.

Every relation the library writes or checks has a ``StructType`` here, so that report
contracts can be verified mechanically (see ``operators.validate.report_contract_check``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
B = T.BooleanType()
L = T.LongType()
I = T.IntegerType()
DT = T.DateType()
TS = T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 21 columns of the normalised ledger, in load order.
LEDGER = struct(
    ("txn_id", S), ("run_id", S), ("source_name", S), ("source_type", S), ("owner_scope", S),
    ("txn_date", S), ("amount", D), ("direction", S), ("transaction_kind", S),
    ("merchant_raw", S), ("description_raw", S), ("category_lv1", S), ("category_lv2", S),
    ("is_spend_target", B), ("needs_review_flag", B), ("review_reason", S),
    ("data_completeness_status", S), ("statement_month", S), ("funding_account", S),
    ("payment_due_date", S), ("matched_group_id", S),
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

# Typed stage: the input with txn_date as a date, amount renamed, plus derived amounts.
TYPED = struct(
    ("txn_id", S), ("run_id", S), ("source_name", S), ("source_type", S), ("owner_scope", S),
    ("txn_date", DT), ("amount_raw", D), ("direction", S), ("transaction_kind", S),
    ("merchant_raw", S), ("description_raw", S), ("category_lv1", S), ("category_lv2", S),
    ("is_spend_target", B), ("needs_review_flag", B), ("review_reason", S),
    ("data_completeness_status", S), ("statement_month", S), ("funding_account", S),
    ("payment_due_date", S), ("matched_group_id", S), ("year_month", S), ("amount_abs", D),
    ("amount_signed", D),
)
TYPED_COLUMNS = [f.name for f in TYPED.fields]

DEDUPED_COLUMNS = ["canonical_dedup_key"] + TYPED_COLUMNS

CANONICAL = struct(
    ("canonical_dedup_key", S), ("txn_id", S), ("run_id", S), ("source_name", S),
    ("source_type", S), ("owner_scope", S), ("txn_date", DT), ("year_month", S),
    ("amount_raw", D), ("amount_abs", D), ("amount_signed", D), ("direction", S),
    ("transaction_kind", S), ("merchant_raw", S), ("description_raw", S), ("category_lv1", S),
    ("category_lv2", S), ("is_spend_target", B), ("needs_review_flag", B), ("review_reason", S),
    ("data_completeness_status", S), ("statement_month", S), ("funding_account", S),
    ("payment_due_date", S), ("matched_group_id", S),
)
CANONICAL_COLUMNS = [f.name for f in CANONICAL.fields]

# The seven published reports.
REPORTS: dict[str, T.StructType] = {
    "monthly_cashflow": struct(
        ("year_month", S), ("income_amount", D), ("real_spend_amount", D), ("net_cashflow", D)),
    "monthly_spend_by_category": struct(
        ("year_month", S), ("category_lv1", S), ("category_lv2", S), ("spend_amount", D)),
    "monthly_spend_by_owner": struct(
        ("year_month", S), ("owner_scope", S), ("spend_amount", D)),
    "monthly_savings_estimate": struct(
        ("year_month", S), ("income_amount", D), ("real_spend_amount", D),
        ("estimated_savings", D)),
    "data_completeness": struct(
        ("year_month", S), ("data_completeness_status", S), ("row_count", L)),
    "review_queue_count": struct(
        ("year_month", S), ("review_reason", S), ("review_count", L)),
    "review_queue_detail": struct(
        ("year_month", S), ("txn_date", DT), ("source_name", S), ("source_type", S),
        ("owner_scope", S), ("direction", S), ("transaction_kind", S), ("amount_abs", D),
        ("merchant_raw", S), ("description_raw", S), ("review_reason", S), ("run_id", S)),
}
REPORT_NAMES = list(REPORTS)

GATE = struct(("checked_at", TS), ("check_id", S), ("status", S), ("detail", S))
CHECK = struct(("check_id", S), ("status", S), ("detail", S))

REJECTED = struct(
    ("txn_id", S), ("run_id", S), ("source_name", S), ("txn_date", S), ("reason", S))

BANK_LINES = struct(
    ("file_name", S), ("line_no", I), ("run_id", S), ("loaded_at", T.TimestampNTZType()),
    ("account_label", S), ("date_text", S), ("description_text", S), ("withdrawal_text", S),
    ("deposit_text", S), ("balance_text", S), ("memo_text", S),
)
CARD_LINES = struct(
    ("file_name", S), ("line_no", I), ("run_id", S), ("loaded_at", T.TimestampNTZType()),
    ("card_label", S), ("use_date_text", S), ("merchant_text", S), ("amount_text", S),
    ("payment_month_text", S), ("installment_text", S), ("user_text", S), ("note_text", S),
)
SOURCE_SPECS = struct(
    ("source_name", S), ("source_type", S), ("owner_scope", S), ("funding_account", S),
    ("closing_day", I), ("payment_day", I), ("active_from", DT),
)
CATEGORY_RULES = struct(
    ("rule_id", L), ("priority", I), ("match_column", S), ("keyword", S),
    ("category_lv1", S), ("category_lv2", S), ("enabled", B),
)
REVIEW_DECISIONS = struct(
    ("decision_id", L), ("txn_id", S), ("decided_kind", S), ("decided_category_lv1", S),
    ("decided_category_lv2", S), ("decided_spend", B), ("reviewer", S),
    ("decided_at", T.TimestampNTZType()), ("note", S),
)

# Input tables by name, for reading with a declared schema.
TABLES: dict[str, T.StructType] = {
    "ledger_txns": LEDGER,
    "linked_ledger_txns": LEDGER,
    "bank_statement_lines": BANK_LINES,
    "card_statement_lines": CARD_LINES,
    "source_specs": SOURCE_SPECS,
    "category_rules": CATEGORY_RULES,
    "review_decisions": REVIEW_DECISIONS,
}
