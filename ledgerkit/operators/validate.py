"""Validation views over the stages and reports (the acceptance criteria as queries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit import schema
from ledgerkit.config import EXCLUDED_KINDS, OTHER_CATEGORY
from ledgerkit.functions.text import lower_eq


def month_range(cashflow: DataFrame) -> DataFrame:
    """First and last month of the cashflow report (both NULL when it is empty)."""
    return cashflow.agg(F.min("year_month").alias("min_month"), F.max("year_month").alias("max_month"))


def cashflow_reconciliation(cashflow: DataFrame) -> DataFrame:
    """Recompute net cashflow and mark whether the stored value agrees exactly."""
    recomputed = F.col("income_amount") - F.col("real_spend_amount")
    return cashflow.select("year_month", "income_amount", "real_spend_amount", "net_cashflow",
                           recomputed.alias("recomputed_net"),
                           (F.col("net_cashflow") == recomputed).alias("net_matches"))


def other_category_share(by_category: DataFrame) -> DataFrame:
    """Per month, the share of real spend still categorised as その他."""
    amount = F.col("spend_amount")
    out = by_category.groupBy("year_month").agg(
        F.coalesce(F.sum(F.when(F.col("category_lv1") == OTHER_CATEGORY, amount)), F.lit(0.0)).alias("other_spend"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_spend"))
    return out.withColumn("other_share", F.when(F.col("total_spend") == 0, F.lit(0.0))
                          .otherwise(F.col("other_spend") / F.col("total_spend")))


def _inflow_expense():
    return (F.col("transaction_kind") == "expense") & lower_eq(F.col("direction"), "inflow")


def inflow_expense_count(deduped: DataFrame, canonical: DataFrame) -> DataFrame:
    """Inflows labelled expense before (input kind) and after the kind repair."""
    both = (deduped.select(F.lit(False).alias("after"), "transaction_kind", "direction")
            .unionByName(canonical.select(F.lit(True).alias("after"), "transaction_kind", "direction")))
    hit = _inflow_expense()
    return both.agg(F.count_if(~F.col("after") & hit).alias("input_anomaly_count"),
                    F.count_if(F.col("after") & hit).alias("inflow_expense_anomaly_count"))


def excluded_spend_by_kind(deduped: DataFrame, canonical: DataFrame) -> DataFrame:
    """Per excluded kind, rows flagged as spend before and after the flag repair."""
    def bad(df: DataFrame, after: bool) -> DataFrame:
        return (df.where(F.col("transaction_kind").isin(*EXCLUDED_KINDS)
                         & (F.col("is_spend_target") == F.lit(True)))
                  .select("transaction_kind", F.lit(after).alias("after")))
    both = bad(deduped, False).unionByName(bad(canonical, True))
    return (both.groupBy("transaction_kind")
            .agg(F.count_if(~F.col("after")).alias("bad_rows_input"),
                 F.count_if(F.col("after")).alias("bad_rows")))


def review_reason_distribution(review_count: DataFrame) -> DataFrame:
    """Rank reasons within each month by count (ties by reason), ranks distinct per month."""
    w = Window.partitionBy("year_month").orderBy(F.desc("review_count"), F.asc("review_reason"))
    return review_count.select("year_month", "review_reason", "review_count",
                               F.row_number().over(w).alias("reason_rank"))


def report_contract_check(reports: dict[str, DataFrame]) -> DataFrame:
    """Per report: declared schema kept, NULL month keys and negative spend rows."""
    rows = None
    for name, declared in schema.REPORTS.items():
        df = reports[name]
        actual = [(f.name, f.dataType) for f in df.schema.fields]
        expected = [(f.name, f.dataType) for f in declared.fields]
        spend_cols = [c for c in ("real_spend_amount", "spend_amount") if c in df.columns]
        negative = F.lit(False)
        for c in spend_cols:
            negative = negative | (F.col(c) < 0)
        one = df.agg(F.count_if(F.col("year_month").isNull()).alias("null_month_rows"),
                     F.count_if(F.coalesce(negative, F.lit(False))).alias("negative_spend_rows"))
        one = one.select(F.lit(name).alias("report_name"), F.lit(actual == expected).alias("schema_ok"),
                         "null_month_rows", "negative_spend_rows")
        rows = one if rows is None else rows.unionByName(one)
    return rows
