"""Reference SQL (DuckDB dialect) for the household summary, reviews, rule upkeep and merged statements."""

from ledgerkit.operators.analytics_sql import _SPEND
from ledgerkit.operators.ledger_sql import CANONICAL_CTE
from ledgerkit.operators.review_sql import _LATEST_DECISION, _RULE_MATCHES
from ledgerkit.sources.statements_sql import INGEST_BANK_STATEMENTS_SQL, INGEST_CARD_STATEMENTS_SQL

HOUSEHOLD_MONTH_SUMMARY_SQL = CANONICAL_CTE + f"""
, months AS (SELECT strftime(d, '%Y-%m') AS year_month
             FROM range(DATE '2025-09-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(d)),
totals AS (SELECT year_month,
             SUM(CASE WHEN {_SPEND} THEN amount_abs ELSE 0 END) AS real_spend_amount,
             SUM(CASE WHEN transaction_kind = 'income' THEN amount_abs ELSE 0 END)
             - SUM(CASE WHEN {_SPEND} THEN amount_abs ELSE 0 END) AS estimated_savings,
             SUM(CASE WHEN {_SPEND} AND owner_scope = 'family' THEN amount_abs END) AS family_spend,
             SUM(CASE WHEN {_SPEND} AND owner_scope = 'personal' THEN amount_abs END) AS personal_spend,
             COUNT(*) FILTER (WHERE needs_review_flag) AS review_count
           FROM canonical GROUP BY 1),
top AS (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY spend DESC NULLS LAST, category) AS rn FROM (
          SELECT year_month, COALESCE(category_lv1, 'その他') AS category, SUM(amount_abs) AS spend
          FROM canonical WHERE {_SPEND} GROUP BY 1, 2))
SELECT m.year_month, t.real_spend_amount, c.category AS top_category, c.spend AS top_category_spend, t.family_spend, t.personal_spend,
       t.estimated_savings,
       (SELECT COUNT(*) FROM source_specs s WHERE strftime(s.active_from, '%Y-%m') <= m.year_month AND NOT EXISTS (
          SELECT 1 FROM canonical x WHERE x.year_month = m.year_month AND x.source_name = s.source_name)) AS missing_sources,
       COALESCE(t.review_count, 0) AS review_count
FROM months m LEFT JOIN totals t USING (year_month) LEFT JOIN top c ON c.year_month = m.year_month AND c.rn = 1
"""

REVIEWED_MONTHLY_REPORTS_SQL = CANONICAL_CTE + _LATEST_DECISION + f"""
, decided AS (SELECT c.*, l.k, COALESCE(l.decided_kind, transaction_kind) AS kind,
                COALESCE(l.decided_spend, is_spend_target) AS spend
              FROM canonical c LEFT JOIN latest l ON l.k = c.canonical_dedup_key),
months AS (SELECT year_month,
             SUM(CASE WHEN transaction_kind = 'income' THEN amount_abs ELSE 0 END) AS income_before,
             SUM(CASE WHEN kind = 'income' THEN amount_abs ELSE 0 END) AS income_amount,
             SUM(CASE WHEN {_SPEND} THEN amount_abs ELSE 0 END) AS real_spend_before,
             SUM(CASE WHEN kind = 'expense' AND spend THEN amount_abs ELSE 0 END) AS real_spend_amount,
             COUNT(k) AS decided_rows, COUNT(*) FILTER (WHERE k IS NULL AND needs_review_flag) AS open_reviews
           FROM decided GROUP BY 1)
SELECT year_month, income_before, income_amount, real_spend_before, real_spend_amount,
       income_amount - real_spend_amount AS net_cashflow, decided_rows, open_reviews FROM months
"""

CATEGORY_RULE_ACCURACY_SQL = _RULE_MATCHES + _LATEST_DECISION + """
, ruled AS (SELECT ch.rule_id, l.decided_category_lv1 AS decided FROM chosen ch JOIN latest l ON l.k = ch.canonical_dedup_key
            WHERE l.decided_category_lv1 IS NOT NULL),
votes AS (SELECT rule_id, decided, COUNT(*) AS n FROM ruled GROUP BY 1, 2)
SELECT rule_id, keyword, rule_category_lv1, decided_rows, agreed_rows, agreed_rows / NULLIF(decided_rows, 0) AS agreement, overruled_to
FROM (SELECT r.rule_id, r.keyword, r.category_lv1 AS rule_category_lv1,
       CAST(COALESCE((SELECT SUM(n) FROM votes v WHERE v.rule_id = r.rule_id), 0) AS BIGINT) AS decided_rows,
       CAST(COALESCE((SELECT SUM(n) FROM votes v WHERE v.rule_id = r.rule_id AND decided = r.category_lv1), 0) AS BIGINT) AS agreed_rows,
       (SELECT decided FROM votes v WHERE v.rule_id = r.rule_id AND decided <> r.category_lv1 ORDER BY n DESC, decided LIMIT 1) AS overruled_to
      FROM rules r)
"""

RULE_KEYWORD_CANDIDATES_SQL = _RULE_MATCHES + _LATEST_DECISION + f"""
, words AS (SELECT DISTINCT canonical_dedup_key, amount_abs,
              unnest(regexp_split_to_array(COALESCE(merchant_raw, '') || ' ' || COALESCE(description_raw, ''), '[ 　]+')) AS keyword
            FROM canonical WHERE {_SPEND}),
found AS (SELECT w.*, ch.rule_id IS NULL AS open, l.decided_category_lv1 AS decided FROM words w
          LEFT JOIN chosen ch USING (canonical_dedup_key) LEFT JOIN latest l ON l.k = w.canonical_dedup_key WHERE keyword <> ''),
votes AS (SELECT keyword, decided, COUNT(*) AS n, row_number() OVER (PARTITION BY keyword ORDER BY COUNT(*) DESC, decided) AS rn
          FROM found WHERE decided IS NOT NULL GROUP BY 1, 2)
SELECT f.keyword, COUNT(*) FILTER (WHERE open) AS open_rows, COALESCE(SUM(amount_abs) FILTER (WHERE open), 0) AS open_spend,
       COUNT(f.decided) AS decided_rows, ANY_VALUE(v.decided) AS suggested_category_lv1, ANY_VALUE(v.n) / NULLIF(COUNT(f.decided), 0) AS agreement
FROM found f LEFT JOIN votes v ON v.keyword = f.keyword AND v.rn = 1
GROUP BY f.keyword HAVING COUNT(*) FILTER (WHERE open) >= 3
"""

MISLABELLED_OUTFLOWS_SQL = CANONICAL_CTE + f"""
, alike AS (SELECT *, regexp_replace(description_raw, '[0-9]', '', 'g') AS text FROM canonical
            WHERE lower(direction) = 'outflow' AND description_raw IS NOT NULL),
kinds AS (SELECT text, transaction_kind AS typical_kind, COUNT(*) AS n, SUM(COUNT(*)) OVER (PARTITION BY text) AS alike_rows
          FROM alike GROUP BY 1, 2)
SELECT canonical_dedup_key, year_month, source_name, description_raw, amount_abs, typical_kind, CAST(alike_rows AS BIGINT) AS alike_rows,
       n / alike_rows AS typical_share
FROM alike JOIN kinds USING (text)
WHERE {_SPEND} AND 2 * n > alike_rows
  AND typical_kind IN ('internal_transfer', 'card_payment', 'investment', 'emoney_transfer', 'refund', 'fee')
"""

MERGE_OVERLAPPING_STATEMENTS_SQL = f"""
WITH bank_statement_lines AS (SELECT * FROM main.bank_statement_lines
       QUALIFY run_id = MAX(run_id) OVER (PARTITION BY file_name)),
card_statement_lines AS (SELECT * FROM main.card_statement_lines
       QUALIFY run_id = MAX(run_id) OVER (PARTITION BY file_name)),
both_kinds AS (SELECT 'bank' AS statement_kind, * FROM ({INGEST_BANK_STATEMENTS_SQL})
               UNION ALL SELECT 'card', * FROM ({INGEST_CARD_STATEMENTS_SQL})),
per_file AS (SELECT statement_kind, source_name, CAST(txn_date AS DATE) AS txn_date, amount, merchant_raw, description_raw,
               regexp_replace(txn_id, ':[0-9]+$', '') AS file_name, COUNT(*) AS n
             FROM both_kinds GROUP BY ALL)
SELECT statement_kind, source_name, txn_date, amount, merchant_raw, description_raw, MAX(n) AS transactions,
       CAST(SUM(n) AS BIGINT) AS lines, COUNT(*) AS files
FROM per_file GROUP BY ALL
"""
