"""The acceptance gate: ten one-row quality checks stacked under one timestamp.

Each check is a global aggregate over a report or stage, giving ``(check_id, status,
detail)``. A condition that evaluates to NULL (an aggregate over no rows) is a ``FAIL``;
``detail`` is the prefix followed by the measured value, or NULL when that value is NULL.
Checks accept any relation with the right columns, so they also score unrepaired data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.config import DEFAULT_LIMITS, EXCLUDED_KINDS, OTHER_CATEGORY, UNCLASSIFIED_CATEGORY, GateLimits
from ledgerkit.functions.keys import plain_decimal
from ledgerkit.functions.text import lower_eq

CHECK_COLUMNS = ["check_id", "status", "detail"]


def _row(agg: DataFrame, check_id: str, passed: Column, prefix: str, value: Column,
         otherwise: str = "FAIL") -> DataFrame:
    status = F.when(passed, F.lit("PASS")).otherwise(F.lit(otherwise))
    return agg.select(F.lit(check_id).alias("check_id"), status.alias("status"),
                      F.concat(F.lit(prefix), value).alias("detail"))


def _rows(agg: DataFrame, checks: list[tuple[str, Column, str, Column, str]]) -> DataFrame:
    """Several check rows from one aggregate row, in one projection (so one scan feeds them).

    Each check is ``(check_id, passed, prefix, value, otherwise)``.
    """
    structs = [F.struct(F.lit(check_id).alias("check_id"),
                        F.when(passed, F.lit("PASS")).otherwise(F.lit(otherwise)).alias("status"),
                        F.concat(F.lit(prefix), value).alias("detail"))
               for check_id, passed, prefix, value, otherwise in checks]
    return agg.select(F.explode(F.array(*structs)).alias("_c")).select("_c.*")


def check_scope(canonical: DataFrame, window_start: str = DEFAULT_LIMITS.window_start) -> DataFrame:
    """A1: the smallest month is not before the window's start month (text compare)."""
    agg = canonical.agg(F.min("year_month").alias("m"))
    return _row(agg, "A1_scope_min_month", F.col("m") >= F.lit(window_start[:7]),
                "min_year_month=", F.col("m"))


def check_duplicates(deduped: DataFrame) -> DataFrame:
    """B1: no dedup key occurs on more than one row (NULL keys are one group)."""
    n = (deduped.groupBy("canonical_dedup_key").agg(F.count(F.lit(1)).alias("c"))
         .agg(F.count_if(F.col("c") > 1).alias("n")))
    return _row(n, "B1_duplicate_keys", F.col("n") == 0, "duplicate_keys=", F.col("n").cast("string"))


def check_inflow_expense(canonical: DataFrame) -> DataFrame:
    """C1: no inflow is still labelled expense."""
    cond = (F.col("transaction_kind") == "expense") & lower_eq(F.col("direction"), "inflow")
    n = canonical.agg(F.count_if(cond).alias("n"))
    return _row(n, "C1_inflow_expense_anomaly", F.col("n") == 0, "rows=", F.col("n").cast("string"))


def check_excluded_spend(canonical: DataFrame) -> DataFrame:
    """C2: no excluded kind is flagged as real spend."""
    cond = F.col("transaction_kind").isin(*EXCLUDED_KINDS) & (F.col("is_spend_target") == F.lit(True))
    n = canonical.agg(F.count_if(cond).alias("n"))
    return _row(n, "C2_excluded_kind_spend", F.col("n") == 0, "rows=", F.col("n").cast("string"))


def check_cashflow_formula(cashflow: DataFrame) -> DataFrame:
    """D2: net cashflow equals income minus real spend in every month (exactly)."""
    cond = F.col("net_cashflow") != (F.col("income_amount") - F.col("real_spend_amount"))
    n = cashflow.agg(F.count_if(cond).alias("n"))
    return _row(n, "D2_cashflow_formula", F.col("n") == 0, "mismatch_months=", F.col("n").cast("string"))


def unclassified_shares(by_category: DataFrame) -> DataFrame:
    """Per month: the share of spend left as その他 or 未分類 (0 when the month spent 0)."""
    unclassified = F.col("category_lv1").isin(OTHER_CATEGORY, UNCLASSIFIED_CATEGORY)
    amount = F.col("spend_amount")
    per_month = by_category.groupBy("year_month").agg(
        F.coalesce(F.sum(F.when(unclassified, amount)), F.lit(0.0)).alias("u"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("t"))
    return per_month.select("year_month", F.when(F.col("t") == 0, F.lit(0.0))
                            .otherwise(F.col("u") / F.col("t")).alias("share"))


def check_unclassified_share(by_category: DataFrame, limit: float = DEFAULT_LIMITS.unclassified_share) -> DataFrame:
    """E1: the worst month's unclassified share is at most ``limit``."""
    s = unclassified_shares(by_category).agg(F.max("share").alias("s"))
    return _row(s, "E1_unclassified_ratio_le_20pct", F.col("s") <= F.lit(limit),
                "max_unclassified_share=", plain_decimal(F.col("s")))


def check_review_volume(review_count: DataFrame, limit: int = DEFAULT_LIMITS.review_volume,
                        empty_ok: bool = DEFAULT_LIMITS.empty_review_ok) -> DataFrame:
    """no month has more than ``limit`` flagged rows. An empty queue fails unless
    ``empty_ok`` (the measured maximum is NULL then)."""
    m = (review_count.groupBy("year_month").agg(F.sum("review_count").alias("c"))
         .agg(F.max("c").alias("m")))
    passed = F.col("m") <= F.lit(limit)
    if empty_ok:
        passed = passed | F.col("m").isNull()
    return _row(m, "F1_review_queue_le_20", passed, "max_monthly_review_count=", F.col("m").cast("string"))


def check_owner_coverage(by_owner: DataFrame, minimum: int = DEFAULT_LIMITS.owner_minimum) -> DataFrame:
    """every month with spend has at least ``minimum`` owner scopes."""
    c = (by_owner.groupBy("year_month").agg(F.count_distinct("owner_scope").alias("k"))
         .agg(F.min("k").alias("c")))
    return _row(c, "F2_owner_coverage_check", F.col("c") >= F.lit(minimum),
                "min_owner_scope_count=", F.col("c").cast("string"))


def check_completeness_presence(completeness: DataFrame) -> DataFrame:
    """X1: the completeness report carries at least one status (NULL counts as one)."""
    n = completeness.select("data_completeness_status").distinct().agg(F.count(F.lit(1)).alias("n"))
    return _row(n, "X1_data_completeness_presence", F.col("n") >= 1, "distinct_status=",
                F.col("n").cast("string"))


def check_spend_scale(cashflow: DataFrame, limit: float = DEFAULT_LIMITS.spend_scale) -> DataFrame:
    """X2: warn (never fail) when a month's real spend exceeds ``limit``."""
    n = cashflow.agg(F.count_if(F.col("real_spend_amount") > F.lit(limit)).alias("n"))
    return _row(n, "X2_spend_scale_sanity", F.col("n") == 0, "months_over_5m=",
                F.col("n").cast("string"), otherwise="WARN")


def canonical_summary(canonical: DataFrame) -> DataFrame:
    """One pass over the canonical ledger for checks A1, C1 and C2 (one row)."""
    inflow_expense = (F.col("transaction_kind") == "expense") & lower_eq(F.col("direction"), "inflow")
    excluded_spend = F.col("transaction_kind").isin(*EXCLUDED_KINDS) & (F.col("is_spend_target") == F.lit(True))
    return canonical.agg(F.min("year_month").alias("m"), F.count_if(inflow_expense).alias("c1"),
                         F.count_if(excluded_spend).alias("c2"))


def gate_checks(canonical: DataFrame, deduped: DataFrame, reports: dict[str, DataFrame],
                limits: GateLimits = DEFAULT_LIMITS) -> list[DataFrame]:
    """The ten checks.

    A1, C1 and C2 come from one aggregate of the canonical ledger, and D2 and X2 from one of
    the cashflow report, so each input is read once however large it is.
    """
    summary = canonical_summary(canonical)
    ledger_checks = _rows(summary, [
        ("A1_scope_min_month", F.col("m") >= F.lit(limits.window_start[:7]), "min_year_month=", F.col("m"), "FAIL"),
        ("C1_inflow_expense_anomaly", F.col("c1") == 0, "rows=", F.col("c1").cast("string"), "FAIL"),
        ("C2_excluded_kind_spend", F.col("c2") == 0, "rows=", F.col("c2").cast("string"), "FAIL"),
    ])
    cashflow = reports["monthly_cashflow"]
    mismatch = F.col("net_cashflow") != (F.col("income_amount") - F.col("real_spend_amount"))
    flow = cashflow.agg(F.count_if(mismatch).alias("d2"),
                        F.count_if(F.col("real_spend_amount") > F.lit(limits.spend_scale)).alias("x2"))
    cashflow_checks = _rows(flow, [
        ("D2_cashflow_formula", F.col("d2") == 0, "mismatch_months=", F.col("d2").cast("string"), "FAIL"),
        ("X2_spend_scale_sanity", F.col("x2") == 0, "months_over_5m=", F.col("x2").cast("string"), "WARN"),
    ])
    return [
        ledger_checks,
        check_duplicates(deduped),
        cashflow_checks,
        check_unclassified_share(reports["monthly_spend_by_category"], limits.unclassified_share),
        check_review_volume(reports["review_queue_count"], limits.review_volume, limits.empty_review_ok),
        check_owner_coverage(reports["monthly_spend_by_owner"], limits.owner_minimum),
        check_completeness_presence(reports["data_completeness"]),
    ]


def acceptance_gate(checks: list[DataFrame], checked_at: dt.datetime | None = None) -> DataFrame:
    """Stack the checks under one ``checked_at`` (injectable; default: now)."""
    stamp = F.lit(checked_at).cast("timestamp") if checked_at is not None else F.current_timestamp()
    stacked = reduce(DataFrame.unionByName, checks)
    return stacked.select(stamp.alias("checked_at"), *CHECK_COLUMNS)


def gate_summary(gate: DataFrame) -> DataFrame:
    """Failed, warned and passed checks per gate run."""
    status = F.col("status")
    return gate.groupBy("checked_at").agg(
        F.count_if(status == "FAIL").alias("fail_count"),
        F.count_if(status == "WARN").alias("warn_count"),
        F.count_if(status == "PASS").alias("pass_count"))
