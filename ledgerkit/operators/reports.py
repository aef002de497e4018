"""The seven monthly reports built from the canonical ledger.

Each is a single hash aggregation by month (and a small second key), so Spark combines
partial sums on every input partition before the shuffle; the few month keys never carry
more than one row per partition across the network. For a batch, ``report_aggregates``
computes the five grouped reports in one grouping-sets pass over the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.config import OTHER_CATEGORY, UNCLASSIFIED_CATEGORY
from ledgerkit.operators.classify import real_spend
from ledgerkit.functions.text import lower_eq


def monthly_cashflow(canonical: DataFrame, *more_keys: str) -> DataFrame:
    """Income, real spend and net cashflow per month; excluded kinds add zero."""
    amount = F.col("amount_abs")
    zero = F.lit(0.0)
    return (canonical.groupBy("year_month", *more_keys)
            .agg(F.sum(F.when(F.col("transaction_kind") == "income", amount).otherwise(zero)).alias("income_amount"),
                 F.sum(F.when(real_spend(), amount).otherwise(zero)).alias("real_spend_amount"))
            .withColumn("net_cashflow", F.col("income_amount") - F.col("real_spend_amount")))


def monthly_spend_by_category(canonical: DataFrame) -> DataFrame:
    """Real spend per month and two-level category (NULL shown as その他 / 未分類)."""
    return (canonical.where(real_spend())
            .groupBy("year_month",
                     F.coalesce("category_lv1", F.lit(OTHER_CATEGORY)).alias("category_lv1"),
                     F.coalesce("category_lv2", F.lit(UNCLASSIFIED_CATEGORY)).alias("category_lv2"))
            .agg(F.sum("amount_abs").alias("spend_amount")))


def monthly_spend_by_owner(canonical: DataFrame) -> DataFrame:
    """Real spend per month and owner scope (NULL shown as ``unknown``)."""
    return (canonical.where(real_spend())
            .groupBy("year_month", F.coalesce("owner_scope", F.lit("unknown")).alias("owner_scope"))
            .agg(F.sum("amount_abs").alias("spend_amount")))


def monthly_savings_estimate(cashflow: DataFrame) -> DataFrame:
    """Income minus real spend; no investment move counts as savings."""
    return cashflow.select("year_month", "income_amount", "real_spend_amount",
                           F.col("net_cashflow").alias("estimated_savings"))


def data_completeness(canonical: DataFrame) -> DataFrame:
    """Rows per month and completeness status (NULL is its own group)."""
    return (canonical.groupBy("year_month", "data_completeness_status")
            .agg(F.count(F.lit(1)).alias("row_count")))


def review_queue(canonical: DataFrame) -> DataFrame:
    return canonical.where(F.col("needs_review_flag") == F.lit(True))


def review_queue_count(canonical: DataFrame) -> DataFrame:
    """Flagged rows per month and reason (NULL shown as ``unspecified``)."""
    return (review_queue(canonical)
            .groupBy("year_month", F.coalesce("review_reason", F.lit("unspecified")).alias("review_reason"))
            .agg(F.count(F.lit(1)).alias("review_count")))


def review_queue_detail(canonical: DataFrame) -> DataFrame:
    """Each flagged row with the fields a reviewer needs; NULL reasons are kept."""
    return review_queue(canonical).select(
        "year_month", "txn_date", "source_name", "source_type", "owner_scope", "direction",
        "transaction_kind", "amount_abs", "merchant_raw", "description_raw", "review_reason", "run_id")


def build_reports(canonical: DataFrame) -> dict[str, DataFrame]:
    """All seven reports over one canonical relation, keyed by report name."""
    cashflow = monthly_cashflow(canonical)
    return {
        "monthly_cashflow": cashflow,
        "monthly_spend_by_category": monthly_spend_by_category(canonical),
        "monthly_spend_by_owner": monthly_spend_by_owner(canonical),
        "monthly_savings_estimate": monthly_savings_estimate(cashflow),
        "data_completeness": data_completeness(canonical),
        "review_queue_count": review_queue_count(canonical),
        "review_queue_detail": review_queue_detail(canonical),
    }


def monthly_flow_by_kind(canonical: DataFrame) -> DataFrame:
    """Rows, inflow and outflow amounts per month and transaction kind."""
    amount = F.col("amount_abs")
    return (canonical.groupBy("year_month", "transaction_kind")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.coalesce(F.sum(F.when(lower_eq(F.col("direction"), "inflow"), amount)), F.lit(0.0)).alias("inflow_amount"),
                 F.coalesce(F.sum(F.when(lower_eq(F.col("direction"), "outflow"), amount)), F.lit(0.0)).alias("outflow_amount")))


def kind_distribution(deduped: DataFrame, canonical: DataFrame) -> DataFrame:
    """Rows and amounts per kind and direction, before (input) and after (canonical) repair."""
    cols = ["transaction_kind", "direction", "amount_abs"]
    both = (deduped.select(F.lit("input").alias("stage"), *cols)
            .unionByName(canonical.select(F.lit("canonical").alias("stage"), *cols)))
    return (both.groupBy("stage", "transaction_kind", "direction")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount_abs").alias("amount_abs_sum")))


# Grouping sets of the one-pass report build, and the report each feeds.
_SETS = {
    "monthly_cashflow": ("year_month",),
    "monthly_spend_by_category": ("year_month", "category_lv1", "category_lv2"),
    "monthly_spend_by_owner": ("year_month", "owner_scope"),
    "data_completeness": ("year_month", "data_completeness_status"),
    "review_queue_count": ("year_month", "review_reason"),
}
_GROUP_COLUMNS = ["year_month", "category_lv1", "category_lv2", "owner_scope", "data_completeness_status",
                  "review_reason"]


def report_aggregates(canonical: DataFrame) -> DataFrame:
    """Every grouped report's measures from one scan of the canonical ledger.

    One ``GROUPING SETS`` aggregation: each row is expanded once per set and combined map-side,
    so the ledger is read once and shuffled once for five reports. ``grouping_id`` tells the
    sets apart, so a NULL status stays distinct from a column that was not grouped.
    """
    amount = F.col("amount_abs")
    zero = F.lit(0.0)
    rows = canonical.select(
        "year_month",
        F.coalesce("category_lv1", F.lit(OTHER_CATEGORY)).alias("category_lv1"),
        F.coalesce("category_lv2", F.lit(UNCLASSIFIED_CATEGORY)).alias("category_lv2"),
        F.coalesce("owner_scope", F.lit("unknown")).alias("owner_scope"),
        "data_completeness_status",
        F.coalesce("review_reason", F.lit("unspecified")).alias("review_reason"),
        "amount_abs",
        (F.col("transaction_kind") == "income").alias("_income"),
        real_spend().alias("_spend"),
        (F.col("needs_review_flag") == F.lit(True)).alias("_flagged"))
    sets = [[F.col(c) for c in cols] for cols in _SETS.values()]
    return rows.groupingSets(sets, *[F.col(c) for c in _GROUP_COLUMNS]).agg(
        F.grouping_id(*[F.col(c) for c in _GROUP_COLUMNS]).alias("_gid"),
        F.sum(F.when(F.col("_income"), amount).otherwise(zero)).alias("income_amount"),
        F.sum(F.when(F.col("_spend"), amount).otherwise(zero)).alias("real_spend_amount"),
        F.sum(F.when(F.col("_spend"), amount)).alias("spend_amount"),
        F.count_if(F.col("_spend")).alias("_spend_rows"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_flagged")).alias("review_count"))


def _gid(columns: tuple[str, ...]) -> int:
    # grouping_id sets a bit (most significant first) for every column not grouped.
    return sum(1 << (len(_GROUP_COLUMNS) - 1 - i) for i, c in enumerate(_GROUP_COLUMNS) if c not in columns)


def reports_from_aggregates(aggregates: DataFrame, canonical: DataFrame) -> dict[str, DataFrame]:
    """The seven reports from :func:`report_aggregates` (plus the row-level detail report)."""
    def of(name: str) -> DataFrame:
        return aggregates.where(F.col("_gid") == F.lit(_gid(_SETS[name])))
    cashflow = of("monthly_cashflow").select(
        "year_month", "income_amount", "real_spend_amount",
        (F.col("income_amount") - F.col("real_spend_amount")).alias("net_cashflow"))
    return {
        "monthly_cashflow": cashflow,
        "monthly_spend_by_category": of("monthly_spend_by_category").where(F.col("_spend_rows") > 0).select(
            "year_month", "category_lv1", "category_lv2", "spend_amount"),
        "monthly_spend_by_owner": of("monthly_spend_by_owner").where(F.col("_spend_rows") > 0).select(
            "year_month", "owner_scope", "spend_amount"),
        "monthly_savings_estimate": monthly_savings_estimate(cashflow),
        "data_completeness": of("data_completeness").select("year_month", "data_completeness_status", "row_count"),
        "review_queue_count": of("review_queue_count").where(F.col("review_count") > 0).select(
            "year_month", "review_reason", "review_count"),
        "review_queue_detail": review_queue_detail(canonical),
    }
