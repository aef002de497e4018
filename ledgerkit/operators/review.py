"""Manual review: overlaying decisions, the undecided backlog, samples and workload.

A decision belongs to the canonical row whose dedup key equals the decision's ``txn_id``
with outer ASCII spaces removed. The latest decision per key (greatest ``decided_at``, then
greatest ``decision_id``) is found with a ``max(struct)`` aggregate, which Spark combines
per partition before shuffling, so a transaction decided many times costs one row per
partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.keys import sha256_hex
from ledgerkit.functions.text import strip_ascii_spaces

KEY = "canonical_dedup_key"


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """One row per decided key: its latest decision."""
    keyed = decisions.select(strip_ascii_spaces(F.col("txn_id")).alias("_id"), "decided_at", "decision_id",
                             "decided_kind", "decided_category_lv1", "decided_category_lv2",
                             "decided_spend", "reviewer")
    best = keyed.groupBy("_id").agg(F.max(F.struct(
        "decided_at", "decision_id", "decided_kind", "decided_category_lv1", "decided_category_lv2",
        "decided_spend", "reviewer")).alias("_d"))
    return best.select(F.col("_id").alias("_decided_key"), "_d.*")


def overlay_decisions(canonical: DataFrame, decisions: DataFrame) -> DataFrame:
    """The canonical ledger with each row's latest decision applied (all canonical columns).

    A decided row takes the decided kind, categories and spend flag where they are set,
    leaves the review queue, and records ``decision_id`` and ``reviewer``.
    """
    latest = latest_decisions(decisions)
    joined = canonical.join(latest, canonical[KEY] == latest["_decided_key"], "left")
    decided = F.col("_decided_key").isNotNull()
    replaced = {
        "transaction_kind": F.coalesce("decided_kind", "transaction_kind"),
        "category_lv1": F.coalesce("decided_category_lv1", "category_lv1"),
        "category_lv2": F.coalesce("decided_category_lv2", "category_lv2"),
        "is_spend_target": F.coalesce("decided_spend", "is_spend_target"),
        "needs_review_flag": F.when(decided, F.lit(False)).otherwise(F.col("needs_review_flag")),
    }
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in canonical.columns]
    return joined.select(*cols, F.col("decision_id"), F.col("reviewer"))


def reviewed_months(before: DataFrame, decided: DataFrame, after: DataFrame) -> DataFrame:
    """Each month's cashflow before and after the decisions, with decided rows and open reviews.

    ``before`` and ``after`` are the cashflow reports of the ledger without and with the decisions,
    and ``decided`` is the latter. Decisions move no row to another month, so the months are the same.
    """
    rows = decided.groupBy("year_month").agg(
        F.count("decision_id").alias("decided_rows"), F.count_if(F.col("needs_review_flag") == F.lit(True)).alias("open_reviews"))
    before = before.select("year_month", F.col("income_amount").alias("income_before"),
                           F.col("real_spend_amount").alias("real_spend_before"))
    return after.join(before, "year_month").join(rows, "year_month").select(
        "year_month", "income_before", "income_amount", "real_spend_before", "real_spend_amount", "net_cashflow",
        "decided_rows", "open_reviews")


def apply_review_decisions(canonical: DataFrame, decisions: DataFrame) -> DataFrame:
    return overlay_decisions(canonical, decisions).select(
        KEY, "transaction_kind", "category_lv1", "category_lv2", "is_spend_target", "needs_review_flag",
        "decision_id", "reviewer")


def review_queue_backlog(canonical: DataFrame, decisions: DataFrame,
                         as_of: dt.date | str = "2026-05-31") -> DataFrame:
    """Flagged rows no reviewer has decided yet, with age in days, oldest first."""
    decided = decisions.select(strip_ascii_spaces(F.col("txn_id")).alias(KEY)).distinct()
    flagged = canonical.where(F.col("needs_review_flag") == F.lit(True))
    pending = flagged.join(decided, KEY, "left_anti")
    age = F.datediff(F.lit(str(as_of)).cast("date"), F.col("txn_date"))
    bucket = F.when(F.col("age_days") <= 30, "0-30").when(F.col("age_days") <= 90, "31-90").otherwise("90+")
    return (pending.select(KEY, "year_month", F.coalesce("review_reason", F.lit("unspecified")).alias("review_reason"),
                           "amount_abs", age.cast("int").alias("age_days"))
            .withColumn("age_bucket", bucket)
            .orderBy(F.desc("age_days"), F.asc(KEY)))


def review_sample(canonical: DataFrame, n: int = 5, salt: str = "sample") -> DataFrame:
    """A reproducible sample of n flagged rows per reason, ordered by a salted hash."""
    rows = canonical.where(F.col("needs_review_flag") == F.lit(True)).select(
        F.coalesce("review_reason", F.lit("unspecified")).alias("review_reason"), KEY,
        sha256_hex(F.concat(F.lit(salt), F.col(KEY))).alias("_h"))
    w = Window.partitionBy("review_reason").orderBy("_h", KEY)
    ranked = rows.withColumn("sample_rank", F.row_number().over(w))
    return ranked.where(F.col("sample_rank") <= n).select("review_reason", "sample_rank", KEY)


def reviewer_workload(decisions: DataFrame) -> DataFrame:
    """Decisions per reviewer and month, distinct transactions, and re-decisions."""
    rows = decisions.select(strip_ascii_spaces(F.col("txn_id")).alias("_id"), "reviewer", "decided_at", "decision_id",
                            F.date_format("decided_at", "yyyy-MM").alias("decision_month"))
    # The first decision per transaction, as an aggregate (skew-safe) rather than a window.
    first = rows.groupBy("_id").agg(F.min(F.struct("decided_at", "decision_id")).alias("_first"))
    joined = rows.join(first, "_id")
    is_first = ((F.col("decided_at") == F.col("_first.decided_at"))
                & (F.col("decision_id") == F.col("_first.decision_id")))
    return (joined.groupBy("reviewer", "decision_month")
            .agg(F.count(F.lit(1)).alias("decisions"),
                 F.count_distinct("_id").alias("distinct_txns"),
                 F.count_if(~F.coalesce(is_first, F.lit(False))).alias("redecisions")))
