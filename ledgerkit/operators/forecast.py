"""Next-month spend forecast per top category from the monthly history.

Each category's history is the calendar months from the report's first month to its last,
with months without spend counted as zero. The forecast is the least-squares line through
that history, evaluated one month past the last month and floored at zero; a category with
a single month forecasts that month's spend. The fit needs only five sums per category
(n, Σx, Σy, Σxy, Σx²), so it is one aggregation with no per-category Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.dates import month_from_index, month_index


def monthly_spend_forecast(by_category: DataFrame) -> DataFrame:
    """Per top category: next month's forecast spend, the last month's spend and the trend."""
    per = (by_category.groupBy("year_month", "category_lv1")
           .agg(F.coalesce(F.sum("spend_amount"), F.lit(0.0)).alias("y"))
           .withColumn("x", month_index(F.col("year_month")).cast("double")))
    span = by_category.agg(F.min("year_month").alias("first"), F.max("year_month").alias("last")).first()
    if span.first is None:
        return per.limit(0).select(
            F.col("category_lv1"), F.lit(None).cast("string").alias("forecast_month"),
            F.lit(None).cast("double").alias("forecast_spend"), F.lit(None).cast("double").alias("last_month_spend"),
            F.lit(None).cast("double").alias("monthly_trend"), F.lit(None).cast("int").alias("months_of_history"))
    first = int(span.first[:4]) * 12 + int(span.first[5:7]) - 1
    last = int(span.last[:4]) * 12 + int(span.last[5:7]) - 1
    n = float(last - first + 1)
    # Months missing from a category add zero to Σy and Σxy but still count in n, Σx, Σx².
    sum_x = sum(float(m) for m in range(first, last + 1))
    sum_xx = sum(float(m) * m for m in range(first, last + 1))
    fit = per.groupBy("category_lv1").agg(
        F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.when(F.col("x") == F.lit(float(last)), F.col("y")).otherwise(0.0)).alias("last_month_spend"))
    denom = n * sum_xx - sum_x * sum_x
    slope = (F.lit(n) * F.col("sxy") - F.lit(sum_x) * F.col("sy")) / F.lit(denom) if denom else F.lit(0.0)
    intercept = (F.col("sy") - slope * F.lit(sum_x)) / F.lit(n)
    forecast = F.greatest(F.lit(0.0), intercept + slope * F.lit(float(last + 1)))
    return fit.select(
        "category_lv1", month_from_index(F.lit(last + 1)).alias("forecast_month"),
        forecast.alias("forecast_spend"), "last_month_spend", slope.alias("monthly_trend"),
        F.lit(int(n)).alias("months_of_history"))
