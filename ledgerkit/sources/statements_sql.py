"""Reference SQL (DuckDB dialect) for statement ingestion and the statement checks."""

_AMOUNT = "'^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$'"
_SIGNED = "'^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$'"

_BANK = rf"""
WITH lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no, run_id) AS rn
                              FROM bank_statement_lines) WHERE rn = 1),
status AS (
  SELECT *, COALESCE(trim(withdrawal_text), '') AS w, COALESCE(trim(deposit_text), '') AS dep,
    CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date_text, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN CAST(try_strptime(date_text, '%Y/%m/%d') AS DATE)
    END AS d
  FROM lines),
bank AS (
  SELECT *, CASE WHEN d IS NULL THEN 'bad_date'
                 WHEN (w <> '') = (dep <> '') THEN 'bad_amount'
                 WHEN NOT regexp_matches(CASE WHEN w <> '' THEN w ELSE dep END, {_AMOUNT}) THEN 'bad_amount' END AS reason,
         TRY_CAST(replace(CASE WHEN w <> '' THEN w ELSE dep END, ',', '') AS DOUBLE) * CASE WHEN w <> '' THEN -1 ELSE 1 END AS amt
  FROM status)
"""

_CARD = rf"""
, clines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no, run_id) AS rn
                            FROM card_statement_lines) WHERE rn = 1),
card AS (
  SELECT *, CASE WHEN d IS NULL THEN 'bad_date' WHEN NOT regexp_matches(a, {_SIGNED}) THEN 'bad_amount' END AS reason,
         TRY_CAST(replace(a, ',', '') AS DOUBLE) AS amt
  FROM (SELECT *, COALESCE(trim(amount_text), '') AS a,
               CASE WHEN regexp_full_match(use_date_text, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
                    THEN CAST(try_strptime(use_date_text, '%Y/%m/%d') AS DATE) END AS d
        FROM clines))
"""

INGEST_BANK_STATEMENTS_SQL = _BANK + """
SELECT file_name || ':' || CAST(line_no AS VARCHAR) AS txn_id, run_id, account_label AS source_name,
       s.source_type, s.owner_scope, strftime(d, '%Y-%m-%d') AS txn_date, amt AS amount,
       CASE WHEN w <> '' THEN 'outflow' ELSE 'inflow' END AS direction, 'unknown' AS transaction_kind,
       CAST(NULL AS VARCHAR) AS merchant_raw, description_text AS description_raw,
       CAST(NULL AS VARCHAR) AS category_lv1, CAST(NULL AS VARCHAR) AS category_lv2,
       CAST(NULL AS BOOLEAN) AS is_spend_target, CAST(NULL AS BOOLEAN) AS needs_review_flag,
       CAST(NULL AS VARCHAR) AS review_reason, 'complete' AS data_completeness_status,
       CAST(NULL AS VARCHAR) AS statement_month, CAST(NULL AS VARCHAR) AS funding_account,
       CAST(NULL AS VARCHAR) AS payment_due_date, CAST(NULL AS VARCHAR) AS matched_group_id
FROM bank b LEFT JOIN source_specs s ON s.source_name = b.account_label
WHERE reason IS NULL
"""

INGEST_CARD_STATEMENTS_SQL = "WITH unused AS (SELECT 1)" + _CARD + r"""
SELECT file_name || ':' || CAST(line_no AS VARCHAR) AS txn_id, run_id, card_label AS source_name,
       s.source_type, s.owner_scope, strftime(d, '%Y-%m-%d') AS txn_date, amt AS amount,
       CASE WHEN amt < 0 THEN 'inflow' ELSE 'outflow' END AS direction,
       CASE WHEN amt < 0 THEN 'refund' ELSE 'expense' END AS transaction_kind,
       merchant_text AS merchant_raw, note_text AS description_raw,
       CAST(NULL AS VARCHAR) AS category_lv1, CAST(NULL AS VARCHAR) AS category_lv2,
       CAST(NULL AS BOOLEAN) AS is_spend_target, CAST(NULL AS BOOLEAN) AS needs_review_flag,
       CAST(NULL AS VARCHAR) AS review_reason, 'complete' AS data_completeness_status,
       CASE WHEN regexp_full_match(payment_month_text, '[0-9]{4}年[0-9]{1,2}月')
                 AND CAST(regexp_extract(payment_month_text, '年([0-9]{1,2})月', 1) AS INTEGER) BETWEEN 1 AND 12
            THEN substr(payment_month_text, 1, 4) || '-' || lpad(regexp_extract(payment_month_text, '年([0-9]{1,2})月', 1), 2, '0')
            WHEN regexp_full_match(payment_month_text, '[0-9]{4}/[0-9]{1,2}')
                 AND CAST(regexp_extract(payment_month_text, '/([0-9]{1,2})$', 1) AS INTEGER) BETWEEN 1 AND 12
            THEN substr(payment_month_text, 1, 4) || '-' || lpad(regexp_extract(payment_month_text, '/([0-9]{1,2})$', 1), 2, '0')
       END AS statement_month,
       s.funding_account, CAST(NULL AS VARCHAR) AS payment_due_date, CAST(NULL AS VARCHAR) AS matched_group_id
FROM card c LEFT JOIN source_specs s ON s.source_name = c.card_label
WHERE reason IS NULL
"""

STATEMENT_PARSE_ERRORS_SQL = _BANK + _CARD + """
SELECT 'bank' AS kind, file_name, line_no, run_id, reason FROM bank WHERE reason IS NOT NULL
UNION ALL SELECT 'card', file_name, line_no, run_id, reason FROM card WHERE reason IS NOT NULL
"""

STATEMENT_FILE_SUMMARY_SQL = _BANK + _CARD + """
SELECT 'bank' AS kind, file_name, run_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS parsed_lines,
       COALESCE(SUM(abs(amt)) FILTER (WHERE reason IS NULL AND w = ''), 0) AS inflow_total,
       COALESCE(SUM(abs(amt)) FILTER (WHERE reason IS NULL AND w <> ''), 0) AS outflow_total,
       MIN(d) FILTER (WHERE reason IS NULL) AS first_date, MAX(d) FILTER (WHERE reason IS NULL) AS last_date
FROM bank GROUP BY 2, 3
UNION ALL
SELECT 'card', file_name, run_id, CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT),
       COALESCE(SUM(abs(amt)) FILTER (WHERE reason IS NULL AND amt < 0), 0),
       COALESCE(SUM(abs(amt)) FILTER (WHERE reason IS NULL AND amt >= 0), 0),
       MIN(d) FILTER (WHERE reason IS NULL), MAX(d) FILTER (WHERE reason IS NULL)
FROM card GROUP BY 2, 3
"""

BANK_BALANCE_GAPS_SQL = _BANK + """
, parsed AS (
  SELECT file_name, run_id, line_no,
         CASE WHEN w = '' THEN 0 ELSE CAST(replace(w, ',', '') AS BIGINT) END AS wd,
         CASE WHEN dep = '' THEN 0 ELSE CAST(replace(dep, ',', '') AS BIGINT) END AS dp,
         CASE WHEN COALESCE(trim(balance_text), '') = '' THEN 0
              ELSE TRY_CAST(replace(trim(balance_text), ',', '') AS BIGINT) END AS bal
  FROM bank WHERE reason IS NULL),
seq AS (SELECT *, lag(bal) OVER (PARTITION BY file_name, run_id ORDER BY line_no) - wd + dp AS expected_balance FROM parsed)
SELECT file_name, run_id, line_no, CAST(expected_balance AS BIGINT) AS expected_balance, CAST(bal AS BIGINT) AS actual_balance
FROM seq WHERE expected_balance IS NOT NULL AND expected_balance <> bal
"""
