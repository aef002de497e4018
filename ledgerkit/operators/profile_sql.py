"""Reference SQL (DuckDB dialect) for the ledger column profile."""

_COLUMNS = [
    ("txn_id", True), ("run_id", True), ("source_name", True), ("source_type", True), ("owner_scope", True),
    ("txn_date", True), ("amount", False), ("direction", True), ("transaction_kind", True),
    ("merchant_raw", True), ("description_raw", True), ("category_lv1", True), ("category_lv2", True),
    ("is_spend_target", False), ("needs_review_flag", False), ("review_reason", True),
    ("data_completeness_status", True), ("statement_month", True), ("funding_account", True),
    ("payment_due_date", True), ("matched_group_id", True),
]

LEDGER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, "
    + (f"CAST(COUNT(*) FILTER (WHERE trim({c}, ' ') = '') AS BIGINT)" if text else "CAST(0 AS BIGINT)")
    + f" AS empty_count, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_count FROM ledger_txns"
    for c, text in _COLUMNS)
