"""Anomaly scores for real-spend transactions, for ranking the review work.

A transaction is compared with the history of its merchant, its category and its source:

* ``amount_z``: how far log(amount) sits from the merchant's typical log amount, in robust
  units (median and half the distance between the quartiles, from mergeable quantile sketches,
  with the spread floored at ``MIN_SPREAD``); a merchant with too little history falls back to
  its category. NULL where the amount is missing.
* ``weekday_rarity``: how rare this weekday is for the merchant (negative log of its smoothed
  share of the merchant's transactions).
* ``first_at_source``: the merchant had never been paid from this source before this month,
  though the source was in use before.

``anomaly_score`` = |amount_z| + weekday_rarity / 2 + 2 × first_at_source, where a missing part
counts as 0. Every real-spend transaction gets a score. The rows are stored once; each
statistic is one grouped aggregate of them, so a hot merchant is pre-aggregated per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.config import OTHER_CATEGORY
from ledgerkit.operators.classify import real_spend
from ledgerkit.sources.warehouse import ensure_checkpoint_dir

MIN_HISTORY = 5
# Floor of the spread in log units, so a merchant that almost always charges the same amount
# does not turn ordinary variation into extreme scores.
MIN_SPREAD = 0.5


def _amount_stats(prefix: str) -> list:
    quartiles = F.percentile_approx("_log", [0.25, 0.5, 0.75], 10000)
    return [quartiles.alias(f"{prefix}_quartiles"), F.count("_log").alias(f"{prefix}_amounts")]


def spend_anomaly_scores(canonical: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(canonical.sparkSession)
    known = F.col("amount_abs").isNotNull() & ~F.isnan("amount_abs")
    rows = canonical.where(real_spend()).select(
        "canonical_dedup_key", "year_month", "source_name", "amount_abs",
        F.coalesce("merchant_raw", F.lit("")).alias("merchant"), F.coalesce("source_name", F.lit("")).alias("_source"),
        F.coalesce("category_lv1", F.lit(OTHER_CATEGORY)).alias("category_lv1"),
        F.when(known, F.log1p("amount_abs")).alias("_log"), F.dayofweek("txn_date").alias("_dow")).checkpoint()
    merchant = rows.groupBy("merchant").agg(
        *_amount_stats("m"), F.count("*").alias("m_n"),
        F.array(*(F.count_if(F.col("_dow") == day) for day in range(1, 8))).alias("_weekdays"))
    category = rows.groupBy("category_lv1").agg(*_amount_stats("c"))
    paid = rows.groupBy("merchant", "_source").agg(F.min("year_month").alias("_first_month"))
    in_use = paid.groupBy("_source").agg(F.min("_first_month").alias("_source_month"))
    scored = rows.join(merchant, "merchant").join(category, "category_lv1").join(
        paid.join(in_use, "_source"), ["merchant", "_source"])

    def spread(prefix: str):
        return (F.col(f"{prefix}_quartiles")[2] - F.col(f"{prefix}_quartiles")[0]) / 2

    use_merchant = (F.col("m_amounts") >= MIN_HISTORY) & (spread("m") > 0)
    center = F.when(use_merchant, F.col("m_quartiles")[1]).otherwise(F.col("c_quartiles")[1])
    width = F.greatest(F.when(use_merchant, spread("m")).otherwise(spread("c")), F.lit(MIN_SPREAD))
    # 1.4826 scales half the distance between the quartiles to a standard deviation for normal data.
    amount_z = (F.col("_log") - center) / (F.lit(1.4826) * width)
    rarity = -F.log((F.get("_weekdays", F.col("_dow") - 1) + F.lit(1.0)) / (F.col("m_n") + F.lit(7.0)))
    first_at_source = (F.col("_first_month") == F.col("year_month")) & (F.col("_source_month") < F.col("year_month"))
    out = scored.select(
        "canonical_dedup_key", "year_month", F.col("merchant").alias("merchant_raw"), "source_name",
        "category_lv1", "amount_abs", amount_z.alias("amount_z"), rarity.alias("weekday_rarity"),
        F.coalesce(first_at_source & (F.col("m_n") > 1), F.lit(False)).alias("first_at_source"))
    part = lambda value: F.coalesce(value, F.lit(0.0))
    return out.withColumn("anomaly_score", part(F.abs("amount_z")) + part(F.col("weekday_rarity")) / 2
                          + F.when(F.col("first_at_source"), F.lit(2.0)).otherwise(F.lit(0.0)))
