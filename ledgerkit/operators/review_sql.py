"""Reference SQL (DuckDB dialect) for the review queries and the rule-table queries."""

from ledgerkit.operators.ledger_sql import CANONICAL_CTE

_LATEST_DECISION = """
, latest AS (
  SELECT * FROM (
    SELECT trim(txn_id, ' ') AS k, decision_id, decided_kind, decided_category_lv1, decided_category_lv2,
           decided_spend, reviewer,
           row_number() OVER (PARTITION BY trim(txn_id, ' ') ORDER BY decided_at DESC, decision_id DESC) AS rn
    FROM review_decisions) WHERE rn = 1)
"""

APPLY_REVIEW_DECISIONS_SQL = CANONICAL_CTE + _LATEST_DECISION + """
SELECT c.canonical_dedup_key,
       CASE WHEN l.k IS NULL THEN c.transaction_kind ELSE COALESCE(l.decided_kind, c.transaction_kind) END AS transaction_kind,
       CASE WHEN l.k IS NULL THEN c.category_lv1 ELSE COALESCE(l.decided_category_lv1, c.category_lv1) END AS category_lv1,
       CASE WHEN l.k IS NULL THEN c.category_lv2 ELSE COALESCE(l.decided_category_lv2, c.category_lv2) END AS category_lv2,
       CASE WHEN l.k IS NULL THEN c.is_spend_target ELSE COALESCE(l.decided_spend, c.is_spend_target) END AS is_spend_target,
       CASE WHEN l.k IS NULL THEN c.needs_review_flag ELSE false END AS needs_review_flag,
       l.decision_id, l.reviewer
FROM canonical c LEFT JOIN latest l ON l.k = c.canonical_dedup_key
"""

REVIEW_QUEUE_BACKLOG_SQL = CANONICAL_CTE + """
SELECT canonical_dedup_key, year_month, COALESCE(review_reason, 'unspecified') AS review_reason, amount_abs,
       CAST(DATE '2026-05-31' - txn_date AS INTEGER) AS age_days,
       CASE WHEN DATE '2026-05-31' - txn_date <= 30 THEN '0-30'
            WHEN DATE '2026-05-31' - txn_date <= 90 THEN '31-90' ELSE '90+' END AS age_bucket
FROM canonical c
WHERE needs_review_flag
  AND NOT EXISTS (SELECT 1 FROM review_decisions d WHERE trim(d.txn_id, ' ') = c.canonical_dedup_key)
"""

REVIEW_SAMPLE_SQL = CANONICAL_CTE + """
SELECT review_reason, CAST(sample_rank AS INTEGER) AS sample_rank, canonical_dedup_key FROM (
  SELECT COALESCE(review_reason, 'unspecified') AS review_reason, canonical_dedup_key,
         row_number() OVER (PARTITION BY COALESCE(review_reason, 'unspecified')
                            ORDER BY sha256('sample' || canonical_dedup_key), canonical_dedup_key) AS sample_rank
  FROM canonical WHERE needs_review_flag) WHERE sample_rank <= 5
"""

REVIEWER_WORKLOAD_SQL = """
WITH d AS (
  SELECT trim(txn_id, ' ') AS k, reviewer, strftime(decided_at, '%Y-%m') AS decision_month,
         row_number() OVER (PARTITION BY trim(txn_id, ' ') ORDER BY decided_at, decision_id) AS nth
  FROM review_decisions)
SELECT reviewer, decision_month, CAST(COUNT(*) AS BIGINT) AS decisions, CAST(COUNT(DISTINCT k) AS BIGINT) AS distinct_txns,
       CAST(COUNT(*) FILTER (WHERE nth > 1) AS BIGINT) AS redecisions
FROM d GROUP BY 1, 2
"""

_RULE_MATCHES = CANONICAL_CTE + """
, rules AS (SELECT * FROM category_rules WHERE enabled),
matches AS (
  SELECT c.canonical_dedup_key, c.amount_abs, r.rule_id, r.priority, r.category_lv1 AS rule_category_lv1,
         r.category_lv2 AS rule_category_lv2
  FROM canonical c JOIN rules r
    ON (r.match_column IN ('merchant_raw', 'either') AND COALESCE(contains(c.merchant_raw, r.keyword), false))
    OR (r.match_column IN ('description_raw', 'either') AND COALESCE(contains(c.description_raw, r.keyword), false))
  WHERE c.transaction_kind = 'expense'),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY canonical_dedup_key ORDER BY priority, rule_id) AS rn
                 FROM matches) WHERE rn = 1)
"""

CLASSIFY_WITH_RULE_TABLE_SQL = _RULE_MATCHES + """
SELECT c.canonical_dedup_key, ch.rule_id, ch.rule_category_lv1, ch.rule_category_lv2
FROM canonical c LEFT JOIN chosen ch USING (canonical_dedup_key)
WHERE c.transaction_kind = 'expense'
"""

RULE_HIT_COUNTS_SQL = _RULE_MATCHES + """
, expenses AS (SELECT c.canonical_dedup_key, c.amount_abs, ch.rule_id AS chosen_id
               FROM canonical c LEFT JOIN chosen ch USING (canonical_dedup_key) WHERE c.transaction_kind = 'expense')
SELECT r.rule_id, r.enabled,
       CAST((SELECT COUNT(*) FROM expenses e WHERE e.chosen_id = r.rule_id) AS BIGINT) AS decided_rows,
       COALESCE((SELECT SUM(e.amount_abs) FROM expenses e WHERE e.chosen_id = r.rule_id), 0) AS decided_amount,
       CAST((SELECT COUNT(*) FROM matches m JOIN expenses e USING (canonical_dedup_key)
             WHERE m.rule_id = r.rule_id AND e.chosen_id <> r.rule_id) AS BIGINT) AS shadowed_rows
FROM category_rules r
UNION ALL
SELECT NULL, NULL, CAST(COUNT(*) AS BIGINT), COALESCE(SUM(amount_abs), 0), CAST(0 AS BIGINT)
FROM expenses WHERE chosen_id IS NULL
"""

