"""Reference SQL (DuckDB dialect) for the analytic views, validation views and checks.

Each statement restates a query over the raw tables with the canonical chain of
``ledger_sql.CANONICAL_CTE``; the tests compare it with the DataFrame operators.
"""

from ledgerkit.config import CUTOFF_RUN
from ledgerkit.operators.ledger_sql import CANONICAL_CTE

_SPEND = "transaction_kind = 'expense' AND is_spend_target"

_BY_CATEGORY = f"""
, by_category AS (
  SELECT year_month, COALESCE(category_lv1, 'その他') AS category_lv1,
         COALESCE(category_lv2, '未分類') AS category_lv2, SUM(amount_abs) AS spend_amount
  FROM canonical WHERE {_SPEND} GROUP BY 1, 2, 3
), cat_month AS (
  SELECT year_month, category_lv1, SUM(spend_amount) AS spend_amount FROM by_category GROUP BY 1, 2
), cashflow AS (
  SELECT year_month,
    SUM(CASE WHEN transaction_kind = 'income' THEN amount_abs ELSE 0 END) AS income_amount,
    SUM(CASE WHEN {_SPEND} THEN amount_abs ELSE 0 END) AS real_spend_amount
  FROM canonical GROUP BY year_month
)
"""

_MONTH_NO = "(CAST(substr({0}, 1, 4) AS INTEGER) * 12 + CAST(substr({0}, 6, 2) AS INTEGER) - 1)"

TOP_SPEND_CATEGORIES_SQL = CANONICAL_CTE + _BY_CATEGORY + """
SELECT year_month, CAST(rank AS INTEGER) AS rank, category_lv1, spend_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY spend_amount DESC NULLS LAST, category_lv1) AS rank
  FROM cat_month) WHERE rank <= 3
"""

MERCHANT_SPEND_RANKING_SQL = CANONICAL_CTE + f"""
SELECT year_month, CAST(rank AS INTEGER) AS rank, merchant_raw, spend_amount, txn_count FROM (
  SELECT year_month, merchant_raw, COALESCE(SUM(amount_abs), 0) AS spend_amount, CAST(COUNT(*) AS BIGINT) AS txn_count,
         row_number() OVER (PARTITION BY year_month ORDER BY COALESCE(SUM(amount_abs), 0) DESC, merchant_raw) AS rank
  FROM canonical WHERE {_SPEND} AND merchant_raw IS NOT NULL GROUP BY 1, 2) WHERE rank <= 10
"""

SPEND_PIVOT_BY_CATEGORY_SQL = CANONICAL_CTE + _BY_CATEGORY + """
SELECT year_month,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '生活'), 0) AS living,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '食費'), 0) AS food,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '交通'), 0) AS transport,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '車'), 0) AS car,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '家族'), 0) AS family,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '交際'), 0) AS social,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '娯楽'), 0) AS leisure,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '健康'), 0) AS health,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '固定費'), 0) AS fixed,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = 'デジタル'), 0) AS digital,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '投資'), 0) AS investment,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = 'その他'), 0) AS other,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = '未分類'), 0) AS unclassified,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 NOT IN ('生活', '食費', '交通', '車', '家族', '交際',
      '娯楽', '健康', '固定費', 'デジタル', '投資', 'その他', '未分類')), 0) AS rest,
  COALESCE(SUM(spend_amount), 0) AS total
FROM by_category GROUP BY year_month
"""

SPEND_ROLLUP_SQL = CANONICAL_CTE + f"""
, rows AS (
  SELECT year_month, COALESCE(owner_scope, 'unknown') AS owner_scope, COALESCE(category_lv1, 'その他') AS category_lv1,
         amount_abs FROM canonical WHERE {_SPEND})
SELECT CAST(3 - grouping(year_month) - grouping(owner_scope) - grouping(category_lv1) AS INTEGER) AS level,
       year_month, owner_scope, category_lv1, COALESCE(SUM(amount_abs), 0) AS spend_amount,
       CAST(COUNT(*) AS BIGINT) AS txn_count
FROM rows GROUP BY ROLLUP (year_month, owner_scope, category_lv1)
"""

CUMULATIVE_SAVINGS_SQL = CANONICAL_CTE + _BY_CATEGORY + """
SELECT year_month, income_amount - real_spend_amount AS estimated_savings,
       SUM(COALESCE(income_amount - real_spend_amount, 0)) OVER (ORDER BY year_month
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_savings
FROM cashflow
"""

DAILY_SPEND_SQL = CANONICAL_CTE + f"""
SELECT txn_date, CAST(isodow(txn_date) AS INTEGER) AS weekday, COALESCE(SUM(amount_abs), 0) AS spend_amount,
       CAST(COUNT(*) AS BIGINT) AS txn_count
FROM canonical WHERE {_SPEND} GROUP BY txn_date
"""

LARGE_SPEND_OUTLIERS_SQL = CANONICAL_CTE + f"""
, rows AS (SELECT canonical_dedup_key, year_month, COALESCE(category_lv1, 'その他') AS category_lv1, amount_abs
           FROM canonical WHERE {_SPEND} AND amount_abs IS NOT NULL),
stats AS (SELECT category_lv1, AVG(amount_abs) AS category_mean, STDDEV_POP(amount_abs) AS category_std
          FROM rows GROUP BY 1)
SELECT canonical_dedup_key, year_month, category_lv1, amount_abs, category_mean, category_std
FROM rows JOIN stats USING (category_lv1)
WHERE category_std > 0 AND amount_abs > category_mean + 3 * category_std
"""

RECURRING_PAYMENTS_SQL = CANONICAL_CTE + f"""
, months AS (
  SELECT DISTINCT merchant_raw, amount_abs, year_month, {_MONTH_NO.format('year_month')} AS m
  FROM canonical WHERE {_SPEND} AND merchant_raw IS NOT NULL AND amount_abs IS NOT NULL),
runs AS (SELECT *, m - row_number() OVER (PARTITION BY merchant_raw, amount_abs ORDER BY m) AS g FROM months)
SELECT merchant_raw, amount_abs, MIN(year_month) AS first_month, MAX(year_month) AS last_month,
       CAST(COUNT(*) AS INTEGER) AS months
FROM runs GROUP BY merchant_raw, amount_abs, g HAVING COUNT(*) >= 3
"""

MISSING_SOURCE_MONTHS_SQL = CANONICAL_CTE + f"""
, months AS (SELECT strftime(d, '%Y-%m') AS year_month
             FROM range(DATE '2025-09-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(d)),
expected AS (SELECT m.year_month, s.source_name FROM months m, source_specs s
             WHERE m.year_month >= strftime(s.active_from, '%Y-%m'))
SELECT e.year_month, e.source_name FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM canonical c WHERE c.year_month = e.year_month AND c.source_name = e.source_name)
"""

CARD_SETTLEMENT_RECONCILIATION_SQL = CANONICAL_CTE + """
, usage AS (SELECT funding_account, statement_month, -SUM(amount_signed) AS card_usage FROM canonical
            WHERE lower(source_type) = 'card' AND funding_account IS NOT NULL AND statement_month IS NOT NULL
            GROUP BY 1, 2),
settled AS (SELECT source_name AS funding_account, year_month AS statement_month, SUM(amount_abs) AS settlement
            FROM canonical WHERE transaction_kind = 'card_payment' GROUP BY 1, 2)
SELECT COALESCE(u.funding_account, s.funding_account) AS funding_account,
       COALESCE(u.statement_month, s.statement_month) AS statement_month,
       COALESCE(u.card_usage, 0) AS card_usage, COALESCE(s.settlement, 0) AS settlement,
       COALESCE(s.settlement, 0) - COALESCE(u.card_usage, 0) AS difference
FROM usage u FULL OUTER JOIN settled s
  ON u.funding_account IS NOT DISTINCT FROM s.funding_account AND u.statement_month IS NOT DISTINCT FROM s.statement_month
"""

NEAR_DUPLICATE_SUSPECTS_SQL = CANONICAL_CTE + """
, rows AS (SELECT * FROM canonical WHERE amount_abs IS NOT NULL)
SELECT a.canonical_dedup_key AS key_a, b.canonical_dedup_key AS key_b, a.source_name, a.amount_abs,
       a.txn_date AS date_a, b.txn_date AS date_b
FROM rows a JOIN rows b
  ON a.source_name = b.source_name AND a.amount_abs = b.amount_abs
 AND a.merchant_raw IS NOT DISTINCT FROM b.merchant_raw AND a.description_raw IS NOT DISTINCT FROM b.description_raw
 AND abs(a.txn_date - b.txn_date) <= 1 AND a.canonical_dedup_key < b.canonical_dedup_key
"""

SOURCE_FRESHNESS_SQL = r"""
WITH rows AS (
  SELECT source_name, run_id, CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) AS d FROM ledger_txns
  WHERE regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(txn_date, '%Y-%m-%d') IS NOT NULL),
per_source AS (SELECT source_name, MAX(d) AS last_txn_date, MAX(run_id) AS last_run_id FROM rows GROUP BY 1),
last_rows AS (SELECT p.source_name, COUNT(r.run_id) AS n FROM per_source p LEFT JOIN rows r
              ON r.source_name IS NOT DISTINCT FROM p.source_name AND r.run_id = p.last_run_id GROUP BY 1),
names AS (SELECT source_name FROM per_source UNION SELECT source_name FROM source_specs)
SELECT n.source_name, n.source_name IN (SELECT source_name FROM source_specs) AND n.source_name IS NOT NULL AS in_specs,
       p.last_txn_date, p.last_run_id, CAST(COALESCE(l.n, 0) AS BIGINT) AS rows_in_last_run
FROM names n LEFT JOIN per_source p ON p.source_name IS NOT DISTINCT FROM n.source_name
LEFT JOIN last_rows l ON l.source_name IS NOT DISTINCT FROM n.source_name
"""

SOURCE_ATTRIBUTE_CONFLICTS_SQL = CANONICAL_CTE + """
, j AS (SELECT c.source_name, c.source_type, c.owner_scope, s.source_name AS spec_name,
               s.source_type AS spec_type, s.owner_scope AS spec_owner
        FROM canonical c LEFT JOIN source_specs s ON c.source_name = s.source_name),
issues AS (
  SELECT source_name, 'unknown_source' AS issue FROM j WHERE spec_name IS NULL
  UNION ALL SELECT source_name, 'type_mismatch' FROM j
    WHERE spec_name IS NOT NULL AND (source_type IS NULL OR lower(source_type) <> spec_type)
  UNION ALL SELECT source_name, 'owner_mismatch' FROM j
    WHERE spec_name IS NOT NULL AND (owner_scope IS NULL OR owner_scope <> spec_owner))
SELECT source_name, issue, CAST(COUNT(*) AS BIGINT) AS row_count FROM issues GROUP BY 1, 2
"""

LATE_CORRECTIONS_SQL = r"""
WITH rows AS (
  SELECT trim(txn_id, ' ') AS txn_id, run_id, CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) AS d, amount AS a
  FROM ledger_txns
  WHERE trim(txn_id, ' ') <> '' AND regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(txn_date, '%Y-%m-%d') IS NOT NULL),
versions AS (SELECT txn_id, COUNT(*) AS n FROM (SELECT DISTINCT txn_id, d, a FROM rows) GROUP BY 1 HAVING COUNT(*) > 1),
latest AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY run_id DESC NULLS LAST, d DESC, a DESC NULLS LAST) AS rn
           FROM rows)
SELECT v.txn_id, l.run_id AS latest_run_id, l.d AS latest_date, l.a AS latest_amount,
       CAST(v.n AS BIGINT) AS distinct_versions,
       l.d < DATE '2025-09-01' AND (SELECT MAX(d) FROM rows r WHERE r.txn_id = v.txn_id) >= DATE '2025-09-01'
         AS out_of_window_latest
FROM versions v JOIN latest l ON l.txn_id = v.txn_id AND l.rn = 1
"""

CASHFLOW_RECONCILIATION_SQL = CANONICAL_CTE + _BY_CATEGORY + """
SELECT year_month, income_amount, real_spend_amount, income_amount - real_spend_amount AS net_cashflow,
       income_amount - real_spend_amount AS recomputed_net,
       CASE WHEN income_amount IS NULL OR real_spend_amount IS NULL THEN NULL ELSE true END AS net_matches
FROM cashflow
"""

OTHER_CATEGORY_SHARE_SQL = CANONICAL_CTE + _BY_CATEGORY + """
SELECT year_month,
  COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = 'その他'), 0) AS other_spend,
  COALESCE(SUM(spend_amount), 0) AS total_spend,
  CASE WHEN COALESCE(SUM(spend_amount), 0) = 0 THEN 0
       ELSE COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 = 'その他'), 0) / SUM(spend_amount) END AS other_share
FROM by_category GROUP BY year_month
"""

INFLOW_EXPENSE_COUNT_SQL = CANONICAL_CTE + """
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM deduped WHERE transaction_kind = 'expense' AND lower(direction) = 'inflow')
         AS input_anomaly_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM canonical WHERE transaction_kind = 'expense' AND lower(direction) = 'inflow')
         AS inflow_expense_anomaly_count
"""

EXCLUDED_SPEND_BY_KIND_SQL = CANONICAL_CTE + """
, kinds AS (SELECT unnest(['internal_transfer', 'card_payment', 'investment', 'emoney_transfer', 'refund', 'fee']) AS k),
counts AS (
  SELECT k AS transaction_kind,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM deduped WHERE transaction_kind = k AND is_spend_target) AS bad_rows_input,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM canonical WHERE transaction_kind = k AND is_spend_target) AS bad_rows
  FROM kinds)
SELECT * FROM counts WHERE bad_rows_input > 0 OR bad_rows > 0
"""

REVIEW_REASON_DISTRIBUTION_SQL = CANONICAL_CTE + """
, counts AS (SELECT year_month, COALESCE(review_reason, 'unspecified') AS review_reason,
                    CAST(COUNT(*) AS BIGINT) AS review_count FROM canonical WHERE needs_review_flag GROUP BY 1, 2)
SELECT year_month, review_reason, review_count,
       CAST(row_number() OVER (PARTITION BY year_month ORDER BY review_count DESC, review_reason) AS INTEGER) AS reason_rank
FROM counts
"""

KIND_DISTRIBUTION_SQL = CANONICAL_CTE + """
SELECT 'input' AS stage, transaction_kind, direction, CAST(COUNT(*) AS BIGINT) AS row_count,
       SUM(amount_abs) AS amount_abs_sum FROM deduped GROUP BY 2, 3
UNION ALL
SELECT 'canonical', transaction_kind, direction, CAST(COUNT(*) AS BIGINT), SUM(amount_abs) FROM canonical GROUP BY 2, 3
"""

RUN_LINEAGE_SUMMARY_SQL = CANONICAL_CTE + """
, t AS (SELECT run_id, COUNT(*) AS n FROM typed GROUP BY 1),
s AS (SELECT run_id, COUNT(*) AS n FROM deduped GROUP BY 1)
SELECT t.run_id, CAST(t.n AS BIGINT) AS typed_rows, CAST(COALESCE(s.n, 0) AS BIGINT) AS surviving_rows,
       CAST(t.n - COALESCE(s.n, 0) AS BIGINT) AS superseded_rows
FROM t LEFT JOIN s ON t.run_id IS NOT DISTINCT FROM s.run_id
"""

SHARED_ID_COLLISIONS_SQL = CANONICAL_CTE + """
SELECT trim(txn_id, ' ') AS txn_id, CAST(COUNT(DISTINCT source_name) AS BIGINT) AS source_count,
       CAST(COUNT(*) AS BIGINT) AS row_count, true AS merged_to_one
FROM typed WHERE trim(txn_id, ' ') <> '' GROUP BY 1 HAVING COUNT(DISTINCT source_name) > 1
"""

FALLBACK_CATEGORY_SHARE_SQL = CANONICAL_CTE + """
, j AS (SELECT c.year_month, c.amount_abs,
               f.e AND NOT (f.category_lv1 IS NOT NULL AND f.category_lv1 <> '' AND f.category_lv1 <> 'その他')
                 AND NOT COALESCE(f.food OR f.transport OR f.fixed OR f.health, false) AS fallback
        FROM canonical c JOIN flags f USING (canonical_dedup_key)
        WHERE c.transaction_kind = 'expense' AND c.is_spend_target)
SELECT year_month, COALESCE(SUM(amount_abs) FILTER (WHERE fallback), 0) AS fallback_spend,
       COALESCE(SUM(amount_abs), 0) AS total_spend,
       CASE WHEN COALESCE(SUM(amount_abs), 0) = 0 THEN 0
            ELSE COALESCE(SUM(amount_abs) FILTER (WHERE fallback), 0) / SUM(amount_abs) END AS fallback_share
FROM j GROUP BY year_month
"""

ASSIGN_CATEGORIES_SQL = CANONICAL_CTE + "SELECT canonical_dedup_key, category_lv1, category_lv2 FROM canonical"

REPAIR_TRANSACTION_KIND_SQL = CANONICAL_CTE + "SELECT canonical_dedup_key, transaction_kind FROM canonical"

DERIVE_SPEND_REVIEW_FLAGS_SQL = CANONICAL_CTE + """
SELECT canonical_dedup_key, is_spend_target, needs_review_flag, review_reason FROM canonical
"""

SPEND_ROLLING_AVERAGE_SQL = CANONICAL_CTE + _BY_CATEGORY + f"""
, cm AS (SELECT year_month, category_lv1, COALESCE(spend_amount, 0) AS spend_amount,
                {_MONTH_NO.format('year_month')} AS m FROM cat_month),
first AS (SELECT MIN(m) AS m0 FROM cm)
SELECT a.year_month, a.category_lv1, a.spend_amount,
       (SELECT SUM(b.spend_amount) FROM cm b WHERE b.category_lv1 = a.category_lv1 AND b.m BETWEEN a.m - 2 AND a.m)
         / LEAST(3, a.m - first.m0 + 1) AS avg_3m,
       CAST(LEAST(3, a.m - first.m0 + 1) AS INTEGER) AS months_used
FROM cm a, first
"""

MONTH_OVER_MONTH_CHANGE_SQL = CANONICAL_CTE + _BY_CATEGORY + f"""
, cm AS (SELECT year_month, category_lv1, COALESCE(spend_amount, 0) AS spend_amount,
                {_MONTH_NO.format('year_month')} AS m FROM cat_month),
first AS (SELECT MIN(m) AS m0 FROM cm),
p AS (SELECT a.year_month, a.category_lv1, a.spend_amount,
             CASE WHEN a.m - 1 < first.m0 THEN NULL
                  ELSE COALESCE((SELECT b.spend_amount FROM cm b WHERE b.category_lv1 = a.category_lv1 AND b.m = a.m - 1), 0)
             END AS prev_spend
      FROM cm a, first)
SELECT year_month, category_lv1, spend_amount, prev_spend, spend_amount - prev_spend AS change,
       CASE WHEN prev_spend = 0 OR prev_spend IS NULL THEN NULL ELSE (spend_amount - prev_spend) / prev_spend END AS change_ratio
FROM p
"""

GATE_CHECKS_SQL = CANONICAL_CTE + _BY_CATEGORY + """
, review AS (SELECT year_month, COUNT(*) AS c FROM canonical WHERE needs_review_flag GROUP BY 1),
owners AS (SELECT year_month, COUNT(DISTINCT COALESCE(owner_scope, 'unknown')) AS k FROM canonical
           WHERE transaction_kind = 'expense' AND is_spend_target GROUP BY 1),
shares AS (SELECT year_month, CASE WHEN COALESCE(SUM(spend_amount), 0) = 0 THEN 0 ELSE
             COALESCE(SUM(spend_amount) FILTER (WHERE category_lv1 IN ('その他', '未分類')), 0) / SUM(spend_amount) END AS s
           FROM by_category GROUP BY 1)
SELECT 'A1_scope_min_month' AS check_id,
       CASE WHEN (SELECT MIN(year_month) FROM canonical) >= '2025-09' THEN 'PASS' ELSE 'FAIL' END AS status,
       'min_year_month=' || (SELECT MIN(year_month) FROM canonical) AS detail
UNION ALL SELECT 'B1_duplicate_keys', CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END, 'duplicate_keys=' || CAST(n AS VARCHAR)
  FROM (SELECT COUNT(*) AS n FROM (SELECT canonical_dedup_key FROM deduped GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'C1_inflow_expense_anomaly', CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END, 'rows=' || CAST(n AS VARCHAR)
  FROM (SELECT COUNT(*) AS n FROM canonical WHERE transaction_kind = 'expense' AND lower(direction) = 'inflow')
UNION ALL SELECT 'C2_excluded_kind_spend', CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END, 'rows=' || CAST(n AS VARCHAR)
  FROM (SELECT COUNT(*) AS n FROM canonical WHERE is_spend_target AND transaction_kind IN
        ('internal_transfer', 'card_payment', 'investment', 'emoney_transfer', 'refund', 'fee'))
UNION ALL SELECT 'D2_cashflow_formula', CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END, 'mismatch_months=' || CAST(n AS VARCHAR)
  FROM (SELECT COUNT(*) AS n FROM cashflow WHERE (income_amount - real_spend_amount) <> (income_amount - real_spend_amount))
UNION ALL SELECT 'E1_unclassified_ratio_le_20pct',
       CASE WHEN (SELECT MAX(s) FROM shares) <= 0.2 THEN 'PASS' ELSE 'FAIL' END,
       'max_unclassified_share=' || CAST((SELECT MAX(s) FROM shares) AS VARCHAR)
UNION ALL SELECT 'F1_review_queue_le_20',
       CASE WHEN (SELECT MAX(c) FROM review) <= 20 THEN 'PASS' ELSE 'FAIL' END,
       'max_monthly_review_count=' || CAST((SELECT MAX(c) FROM review) AS VARCHAR)
UNION ALL SELECT 'F2_owner_coverage_check',
       CASE WHEN (SELECT MIN(k) FROM owners) >= 1 THEN 'PASS' ELSE 'FAIL' END,
       'min_owner_scope_count=' || CAST((SELECT MIN(k) FROM owners) AS VARCHAR)
UNION ALL SELECT 'X1_data_completeness_presence',
       CASE WHEN (SELECT COUNT(*) FROM (SELECT DISTINCT data_completeness_status FROM canonical)) >= 1 THEN 'PASS' ELSE 'FAIL' END,
       'distinct_status=' || CAST((SELECT COUNT(*) FROM (SELECT DISTINCT data_completeness_status FROM canonical)) AS VARCHAR)
UNION ALL SELECT 'X2_spend_scale_sanity',
       CASE WHEN (SELECT COUNT(*) FROM cashflow WHERE real_spend_amount > 5000000) = 0 THEN 'PASS' ELSE 'WARN' END,
       'months_over_5m=' || CAST((SELECT COUNT(*) FROM cashflow WHERE real_spend_amount > 5000000) AS VARCHAR)
"""


def _one_check(check_id: str) -> str:
    return f"SELECT check_id, status, detail FROM ({GATE_CHECKS_SQL}) WHERE check_id = '{check_id}'"


CHECK_SCOPE_MIN_MONTH_SQL = _one_check("A1_scope_min_month")
CHECK_DUPLICATE_KEYS_SQL = _one_check("B1_duplicate_keys")
CHECK_INFLOW_EXPENSE_SQL = _one_check("C1_inflow_expense_anomaly")
CHECK_EXCLUDED_SPEND_SQL = _one_check("C2_excluded_kind_spend")
CHECK_CASHFLOW_FORMULA_SQL = _one_check("D2_cashflow_formula")
CHECK_UNCLASSIFIED_SHARE_SQL = _one_check("E1_unclassified_ratio_le_20pct")
CHECK_REVIEW_VOLUME_SQL = _one_check("F1_review_queue_le_20")
CHECK_OWNER_COVERAGE_SQL = _one_check("F2_owner_coverage_check")
CHECK_COMPLETENESS_PRESENCE_SQL = _one_check("X1_data_completeness_presence")
CHECK_SPEND_SCALE_SQL = _one_check("X2_spend_scale_sanity")

MONTHLY_SAVINGS_RATE_SQL = CANONICAL_CTE + _BY_CATEGORY + f"""
, s AS (SELECT year_month, income_amount, income_amount - real_spend_amount AS estimated_savings,
               {_MONTH_NO.format('year_month')} AS m FROM cashflow)
SELECT a.year_month, a.income_amount, a.estimated_savings,
       CASE WHEN a.income_amount <> 0 THEN a.estimated_savings / a.income_amount END AS savings_rate,
       (SELECT CASE WHEN SUM(COALESCE(b.income_amount, 0)) <> 0
                    THEN SUM(COALESCE(b.estimated_savings, 0)) / SUM(COALESCE(b.income_amount, 0)) END
        FROM s b WHERE b.m BETWEEN a.m - 2 AND a.m) AS savings_rate_3m
FROM s a
"""

# Cut-off run of the change report's job: loads up to the end of March 2026.
_CASHFLOW_OF_CANONICAL = f"""
SELECT year_month,
       SUM(CASE WHEN transaction_kind = 'income' THEN amount_abs ELSE 0 END) AS income,
       SUM(CASE WHEN {_SPEND} THEN amount_abs ELSE 0 END) AS spend
FROM canonical GROUP BY year_month
"""

_OLD_CANONICAL_CTE = CANONICAL_CTE.replace(
    "FROM ledger_txns",
    f"FROM (SELECT * FROM ledger_txns WHERE run_id IS NOT NULL AND run_id <= '{CUTOFF_RUN}') AS ledger_txns")

CASHFLOW_CHANGE_SINCE_RUN_SQL = f"""
WITH old AS ({_OLD_CANONICAL_CTE} {_CASHFLOW_OF_CANONICAL}),
new AS ({CANONICAL_CTE} {_CASHFLOW_OF_CANONICAL}),
j AS (
  SELECT COALESCE(n.year_month, o.year_month) AS year_month,
         o.income AS old_income, n.income AS new_income, o.spend AS old_real_spend, n.spend AS new_real_spend,
         o.income - o.spend AS old_net, n.income - n.spend AS new_net,
         CASE WHEN o.year_month IS NULL THEN 'added' WHEN n.year_month IS NULL THEN 'removed' ELSE 'changed' END AS change
  FROM old o FULL OUTER JOIN new n ON o.year_month = n.year_month)
SELECT * FROM j
WHERE change <> 'changed'
   OR NOT ((old_income IS NULL AND new_income IS NULL) OR abs(old_income - new_income) <= 1e-9 * greatest(abs(old_income), abs(new_income)))
   OR NOT ((old_real_spend IS NULL AND new_real_spend IS NULL) OR abs(old_real_spend - new_real_spend) <= 1e-9 * greatest(abs(old_real_spend), abs(new_real_spend)))
   OR NOT ((old_net IS NULL AND new_net IS NULL) OR abs(old_net - new_net) <= 1e-9 * greatest(abs(old_net), abs(new_net)))
"""
