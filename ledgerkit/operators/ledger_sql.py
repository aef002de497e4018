"""Reference SQL (DuckDB dialect) for the canonical chain and the reports built on it.

These statements restate what the DataFrame operators compute, written independently over
the raw tables (registered as views under their table names). The tests run both and
compare. Dialect notes: DuckDB's ``trim`` strips more than spaces, so ASCII-space trimming
is spelled ``trim(x, ' ')``; its double-to-text cast matches Spark's for amounts below 10^7
with at least 0.001, which covers ledger amounts in yen.
"""

# Valid ISO date text, typed rows in the window, dedup key, survivor, reclassification.
CANONICAL_CTE = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) END AS d
  FROM ledger_txns
),
typed AS (
  SELECT txn_id, run_id, source_name, source_type, owner_scope, d AS txn_date,
         amount AS amount_raw, direction, transaction_kind, merchant_raw, description_raw,
         category_lv1, category_lv2, is_spend_target, needs_review_flag, review_reason,
         data_completeness_status, statement_month, funding_account, payment_due_date,
         matched_group_id, strftime(d, '%Y-%m') AS year_month, abs(amount) AS amount_abs,
         CASE WHEN lower(direction) = 'inflow' THEN abs(amount)
              WHEN lower(direction) = 'outflow' THEN -abs(amount)
              ELSE amount END AS amount_signed
  FROM parsed
  WHERE d IS NOT NULL AND d >= DATE '2025-09-01'
),
keyed AS (
  SELECT COALESCE(NULLIF(trim(txn_id, ' '), ''),
           sha256(COALESCE(source_name, '') || '||' || COALESCE(CAST(txn_date AS VARCHAR), '') || '||'
                  || COALESCE(CAST(amount_raw AS VARCHAR), '') || '||' || COALESCE(merchant_raw, '') || '||'
                  || COALESCE(description_raw, '') || '||' || COALESCE(transaction_kind, ''))) AS canonical_dedup_key,
         *
  FROM typed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY canonical_dedup_key ORDER BY
      run_id DESC NULLS LAST, txn_date DESC NULLS LAST, txn_id DESC NULLS LAST,
      source_name DESC NULLS LAST, source_type DESC NULLS LAST, owner_scope DESC NULLS LAST,
      amount_raw DESC NULLS LAST, direction DESC NULLS LAST, transaction_kind DESC NULLS LAST,
      merchant_raw DESC NULLS LAST, description_raw DESC NULLS LAST, category_lv1 DESC NULLS LAST,
      category_lv2 DESC NULLS LAST, is_spend_target DESC NULLS LAST, needs_review_flag DESC NULLS LAST,
      review_reason DESC NULLS LAST, data_completeness_status DESC NULLS LAST,
      statement_month DESC NULLS LAST, funding_account DESC NULLS LAST,
      payment_due_date DESC NULLS LAST, matched_group_id DESC NULLS LAST) AS rn
  FROM keyed
),
deduped AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
flags AS (
  SELECT *,
    transaction_kind = 'expense' AS e,
    lower(source_type) = 'bank' AND lower(direction) = 'inflow' AS b,
    (contains(description_raw, '給料振込') OR contains(description_raw, '賞与振込')
      OR contains(description_raw, '普通預金利息') OR contains(description_raw, '受取利子')
      OR contains(description_raw, '利子')) AS inc,
    (contains(description_raw, '楽天証券') OR contains(description_raw, 'ﾗｸﾃﾝｼﾖｳｹﾝ')) AS inv,
    (starts_with(description_raw, 'CT ') OR contains(description_raw, 'ことら')) AS p2p,
    lower(direction) = 'inflow' AND transaction_kind = 'expense' AS ie,
    (contains(description_raw, 'スーパー') OR contains(description_raw, 'コンビニ') OR contains(description_raw, 'AEON')
      OR contains(description_raw, 'イオン') OR contains(description_raw, '西友') OR contains(description_raw, 'イトーヨーカドー')
      OR contains(description_raw, 'まいばす') OR contains(description_raw, 'マルエツ')
      OR contains(merchant_raw, 'スーパー') OR contains(merchant_raw, 'コンビニ') OR contains(merchant_raw, 'AEON')
      OR contains(merchant_raw, 'イオン') OR contains(merchant_raw, '西友') OR contains(merchant_raw, 'イトーヨーカドー')
      OR contains(merchant_raw, 'まいばす') OR contains(merchant_raw, 'マルエツ')) AS food,
    (contains(description_raw, '電車') OR contains(description_raw, 'JR') OR contains(description_raw, 'メトロ')
      OR contains(description_raw, 'バス') OR contains(description_raw, 'タクシー') OR contains(description_raw, 'ETC')
      OR contains(description_raw, '高速')
      OR contains(merchant_raw, 'JR') OR contains(merchant_raw, 'メトロ') OR contains(merchant_raw, 'バス')
      OR contains(merchant_raw, 'タクシー') OR contains(merchant_raw, 'ETC') OR contains(merchant_raw, 'NEXCO')) AS transport,
    (contains(description_raw, '電気') OR contains(description_raw, 'ガス') OR contains(description_raw, '水道')
      OR contains(description_raw, '通信') OR contains(description_raw, '携帯') OR contains(description_raw, '家賃')
      OR contains(description_raw, '保険') OR contains(description_raw, 'NHK') OR contains(description_raw, 'サブスク')
      OR contains(merchant_raw, '東京電力') OR contains(merchant_raw, '東京ガス') OR contains(merchant_raw, 'NTT')
      OR contains(merchant_raw, 'KDDI') OR contains(merchant_raw, 'SoftBank') OR contains(merchant_raw, '楽天モバイル')) AS fixed,
    (contains(description_raw, '病院') OR contains(description_raw, '薬局') OR contains(description_raw, 'クリニック')
      OR contains(description_raw, '歯科')
      OR contains(merchant_raw, '病院') OR contains(merchant_raw, '薬局') OR contains(merchant_raw, 'クリニック')
      OR contains(merchant_raw, '歯科')) AS health
  FROM deduped
),
canonical AS (
  SELECT canonical_dedup_key, txn_id, run_id, source_name, source_type, owner_scope, txn_date,
    year_month, amount_raw, amount_abs, amount_signed, direction,
    CASE WHEN b AND inc THEN 'income' WHEN b AND inv THEN 'investment'
         WHEN b AND p2p THEN 'internal_transfer' WHEN ie THEN 'income'
         ELSE transaction_kind END AS transaction_kind,
    merchant_raw, description_raw,
    CASE WHEN e AND category_lv1 IS NOT NULL AND category_lv1 <> '' AND category_lv1 <> 'その他' THEN category_lv1
         WHEN e AND food THEN '食費' WHEN e AND transport THEN '交通'
         WHEN e AND fixed THEN '固定費' WHEN e AND health THEN '健康'
         WHEN e AND lower(source_type) = 'card' AND owner_scope = 'family' THEN '家族'
         WHEN e THEN '生活'
         ELSE COALESCE(category_lv1, 'その他') END AS category_lv1,
    CASE WHEN e AND category_lv2 IS NOT NULL AND category_lv2 <> '' THEN category_lv2
         WHEN e AND lower(source_type) = 'card' THEN 'カード利用'
         WHEN e AND lower(source_type) = 'bank' THEN '口座支出'
         WHEN e THEN '一般支出'
         ELSE category_lv2 END AS category_lv2,
    CASE WHEN COALESCE(b AND (inc OR inv OR p2p), false) THEN false
         WHEN ie THEN false
         WHEN e AND COALESCE(is_spend_target, true) THEN true
         ELSE false END AS is_spend_target,
    CASE WHEN b AND p2p THEN true WHEN ie THEN false
         WHEN e AND review_reason = 'rule_not_confident' THEN false
         ELSE COALESCE(needs_review_flag, false) END AS needs_review_flag,
    CASE WHEN b AND p2p THEN 'person_to_person_transfer' ELSE review_reason END AS review_reason,
    data_completeness_status, statement_month, funding_account, payment_due_date, matched_group_id
  FROM flags
)
"""

TYPED_LEDGER_SQL = CANONICAL_CTE + "SELECT * FROM typed"

DEDUPED_LEDGER_SQL = CANONICAL_CTE + "SELECT * FROM deduped"

CANONICAL_LEDGER_SQL = CANONICAL_CTE + "SELECT * FROM canonical"

MONTHLY_CASHFLOW_SQL = CANONICAL_CTE + """
SELECT year_month,
       SUM(CASE WHEN transaction_kind = 'income' THEN amount_abs ELSE 0 END) AS income_amount,
       SUM(CASE WHEN transaction_kind = 'expense' AND is_spend_target THEN amount_abs ELSE 0 END) AS real_spend_amount,
       SUM(CASE WHEN transaction_kind = 'income' THEN amount_abs ELSE 0 END)
         - SUM(CASE WHEN transaction_kind = 'expense' AND is_spend_target THEN amount_abs ELSE 0 END) AS net_cashflow
FROM canonical GROUP BY year_month
"""

MONTHLY_SPEND_BY_CATEGORY_SQL = CANONICAL_CTE + """
SELECT year_month, COALESCE(category_lv1, 'その他') AS category_lv1,
       COALESCE(category_lv2, '未分類') AS category_lv2, SUM(amount_abs) AS spend_amount
FROM canonical WHERE transaction_kind = 'expense' AND is_spend_target
GROUP BY 1, 2, 3
"""

MONTHLY_SPEND_BY_OWNER_SQL = CANONICAL_CTE + """
SELECT year_month, COALESCE(owner_scope, 'unknown') AS owner_scope, SUM(amount_abs) AS spend_amount
FROM canonical WHERE transaction_kind = 'expense' AND is_spend_target
GROUP BY 1, 2
"""

MONTHLY_SAVINGS_ESTIMATE_SQL = CANONICAL_CTE + """
SELECT year_month,
       SUM(CASE WHEN transaction_kind = 'income' THEN amount_abs ELSE 0 END) AS income_amount,
       SUM(CASE WHEN transaction_kind = 'expense' AND is_spend_target THEN amount_abs ELSE 0 END) AS real_spend_amount,
       SUM(CASE WHEN transaction_kind = 'income' THEN amount_abs ELSE 0 END)
         - SUM(CASE WHEN transaction_kind = 'expense' AND is_spend_target THEN amount_abs ELSE 0 END) AS estimated_savings
FROM canonical GROUP BY year_month
"""

DATA_COMPLETENESS_SQL = CANONICAL_CTE + """
SELECT year_month, data_completeness_status, CAST(COUNT(*) AS BIGINT) AS row_count
FROM canonical GROUP BY 1, 2
"""

REVIEW_QUEUE_COUNT_SQL = CANONICAL_CTE + """
SELECT year_month, COALESCE(review_reason, 'unspecified') AS review_reason,
       CAST(COUNT(*) AS BIGINT) AS review_count
FROM canonical WHERE needs_review_flag GROUP BY 1, 2
"""

REVIEW_QUEUE_DETAIL_SQL = CANONICAL_CTE + """
SELECT year_month, txn_date, source_name, source_type, owner_scope, direction, transaction_kind,
       amount_abs, merchant_raw, description_raw, review_reason, run_id
FROM canonical WHERE needs_review_flag
"""

QA_ISSUES_SQL = CANONICAL_CTE + """
SELECT canonical_dedup_key, year_month, transaction_kind, direction, is_spend_target,
  CASE WHEN transaction_kind = 'expense' AND lower(direction) = 'inflow' THEN 'expense_inflow_anomaly'
       WHEN transaction_kind IN ('internal_transfer', 'card_payment', 'investment', 'emoney_transfer', 'refund', 'fee')
            AND is_spend_target THEN 'excluded_kind_marked_spend' END AS qa_issue
FROM canonical
"""

REJECTED_LEDGER_ROWS_SQL = r"""
SELECT txn_id, run_id, source_name, txn_date,
  CASE WHEN txn_date IS NULL THEN 'null_date'
       WHEN trim(txn_date, ' ') = '' THEN 'empty_date'
       ELSE 'bad_date_format' END AS reason
FROM ledger_txns
WHERE txn_date IS NULL OR NOT regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(txn_date, '%Y-%m-%d') IS NULL
"""

MONTH_RANGE_SQL = CANONICAL_CTE + """
SELECT MIN(year_month) AS min_month, MAX(year_month) AS max_month FROM canonical
"""

DUPLICATE_KEY_COUNT_SQL = CANONICAL_CTE + """
, before AS (SELECT canonical_dedup_key, COUNT(*) AS c FROM keyed GROUP BY 1),
after AS (SELECT canonical_dedup_key, COUNT(*) AS c FROM deduped GROUP BY 1)
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM before WHERE c > 1) AS keys_repeated_before,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM typed) AS rows_before,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM deduped) AS rows_after,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM after WHERE c > 1) AS duplicate_key_count
"""

DUPLICATE_PROFILE_SQL = CANONICAL_CTE + """
, copies AS (SELECT canonical_dedup_key, COUNT(*) AS copies FROM keyed GROUP BY 1)
SELECT CAST(copies AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS key_count,
       CAST(copies * COUNT(*) AS BIGINT) AS row_count
FROM copies GROUP BY copies
"""

INCOME_BY_TYPE_SQL = CANONICAL_CTE + """
SELECT year_month,
  CASE WHEN contains(description_raw, '給料振込') THEN 'salary'
       WHEN contains(description_raw, '賞与振込') THEN 'bonus'
       WHEN contains(description_raw, '普通預金利息') OR contains(description_raw, '受取利子')
            OR contains(description_raw, '利子') THEN 'interest'
       ELSE 'other' END AS income_type,
  SUM(amount_abs) AS income_amount, CAST(COUNT(*) AS BIGINT) AS row_count
FROM canonical WHERE transaction_kind = 'income' GROUP BY 1, 2
"""

MONTHLY_FLOW_BY_KIND_SQL = CANONICAL_CTE + """
SELECT year_month, transaction_kind, CAST(COUNT(*) AS BIGINT) AS row_count,
  COALESCE(SUM(CASE WHEN lower(direction) = 'inflow' THEN amount_abs END), 0) AS inflow_amount,
  COALESCE(SUM(CASE WHEN lower(direction) = 'outflow' THEN amount_abs END), 0) AS outflow_amount
FROM canonical GROUP BY 1, 2
"""

MONTHLY_INCOME_SOURCES_BY_OWNER_SQL = CANONICAL_CTE + """
SELECT year_month, COALESCE(owner_scope, 'unknown') AS owner_scope,
  CASE WHEN contains(description_raw, '給料振込') THEN 'salary'
       WHEN contains(description_raw, '賞与振込') THEN 'bonus'
       WHEN contains(description_raw, '普通預金利息') OR contains(description_raw, '受取利子')
            OR contains(description_raw, '利子') THEN 'interest'
       ELSE 'other' END AS income_type,
  SUM(amount_abs) AS income_amount, CAST(COUNT(*) AS BIGINT) AS row_count
FROM canonical WHERE transaction_kind = 'income' GROUP BY 1, 2, 3
"""
