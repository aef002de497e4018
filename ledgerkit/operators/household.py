"""The household's standing questions, one row per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.dates import month_from_index
from ledgerkit.operators.analytics import missing_source_months, top_spend_categories


def household_month_summary(reports: dict[str, DataFrame], canonical: DataFrame, specs: DataFrame,
                            first: str = "2025-09", last: str = "2026-04") -> DataFrame:
    """Spend, biggest category, owners' shares, savings, missing sources and open reviews by month.

    ``reports`` are the monthly reports of one build and ``canonical`` its ledger, so all columns
    describe the same rows. Every calendar month from ``first`` to ``last`` has a row. Amounts are
    NULL where the build has none, counts are 0.
    """
    index = lambda month: int(month[:4]) * 12 + int(month[5:7]) - 1
    months = canonical.sparkSession.range(index(first), index(last) + 1).select(month_from_index(F.col("id")).alias("year_month"))
    savings = reports["monthly_savings_estimate"].select("year_month", "real_spend_amount", "estimated_savings")
    top = top_spend_categories(reports["monthly_spend_by_category"], 1).select(
        "year_month", F.col("category_lv1").alias("top_category"), F.col("spend_amount").alias("top_category_spend"))
    owner = lambda name: F.max(F.when(F.col("owner_scope") == name, F.col("spend_amount"))).alias(f"{name}_spend")
    owners = reports["monthly_spend_by_owner"].groupBy("year_month").agg(owner("family"), owner("personal"))
    missing = missing_source_months(canonical, specs, first, last).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("missing_sources"))
    open_reviews = reports["review_queue_count"].groupBy("year_month").agg(F.sum("review_count").alias("review_count"))
    for side in (savings, top, owners, missing, open_reviews):
        months = months.join(side, "year_month", "left")
    return months.select(
        "year_month", "real_spend_amount", "top_category", "top_category_spend", "family_spend", "personal_spend",
        "estimated_savings", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("missing_sources", "review_count")))
