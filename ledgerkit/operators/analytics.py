"""Analytic views over the canonical ledger and its reports.

Rankings use ``row_number() <= k`` so Spark inserts a partial window-group limit before the
shuffle (each partition forwards only its top k per group). Calendar arithmetic works on
month numbers, so windows over months use range frames that treat missing months as zero.
Joins against small dimensions (``source_specs``, per-category statistics) are left to the
planner, which broadcasts a side only when its measured size is under the broadcast
threshold and otherwise shuffles; AQE splits skewed join partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.config import OTHER_CATEGORY, TOP_CATEGORIES, WINDOW_START
from ledgerkit.functions.dates import iso_date, month_from_index, month_index
from ledgerkit.functions.text import lower_eq, strip_ascii_spaces
from ledgerkit.operators.classify import real_spend
from ledgerkit.sources.warehouse import ensure_checkpoint_dir


def _category_spend(by_category: DataFrame, nulls_as_zero: bool) -> DataFrame:
    """Spend per (year_month, category_lv1), summed over category_lv2."""
    total = F.sum("spend_amount")
    if nulls_as_zero:
        total = F.coalesce(total, F.lit(0.0))
    return by_category.groupBy("year_month", "category_lv1").agg(total.alias("spend_amount"))


def top_spend_categories(by_category: DataFrame, k: int = 3) -> DataFrame:
    """Each month's k largest top-level categories (ties by name, NULL amounts last)."""
    w = Window.partitionBy("year_month").orderBy(F.desc_nulls_last("spend_amount"), F.asc("category_lv1"))
    ranked = _category_spend(by_category, False).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year_month", "rank", "category_lv1", "spend_amount")


def merchant_spend_ranking(canonical: DataFrame, k: int = 10) -> DataFrame:
    """Each month's top k merchants by real spend (merchant text compared exactly)."""
    per = (canonical.where(real_spend() & F.col("merchant_raw").isNotNull())
           .groupBy("year_month", "merchant_raw")
           .agg(F.coalesce(F.sum("amount_abs"), F.lit(0.0)).alias("spend_amount"),
                F.count(F.lit(1)).alias("txn_count")))
    w = Window.partitionBy("year_month").orderBy(F.desc("spend_amount"), F.asc("merchant_raw"))
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year_month", "rank", "merchant_raw", "spend_amount", "txn_count")


def _first_month_index(by_category: DataFrame) -> int | None:
    # One scalar: the first month of the (small, stored) report.
    first = by_category.agg(F.min("year_month").alias("m")).first().m
    return None if first is None else int(first[:4]) * 12 + int(first[5:7]) - 1


def spend_rolling_average(by_category: DataFrame) -> DataFrame:
    """Three-calendar-month trailing mean per top category; missing months count as 0."""
    per = _category_spend(by_category, True).withColumn("_m", month_index(F.col("year_month")))
    first = _first_month_index(by_category)
    w = Window.partitionBy("category_lv1").orderBy("_m").rangeBetween(-2, 0)
    used = F.least(F.lit(3), F.col("_m") - F.lit(first if first is not None else 0) + 1).cast("int")
    return (per.withColumn("_s", F.sum("spend_amount").over(w))
               .withColumn("months_used", used)
               .select("year_month", "category_lv1", "spend_amount",
                       (F.col("_s") / F.col("months_used")).alias("avg_3m"), "months_used"))


def month_over_month_change(by_category: DataFrame) -> DataFrame:
    """Spend per top category against the previous calendar month."""
    per = _category_spend(by_category, True).withColumn("_m", month_index(F.col("year_month")))
    first = _first_month_index(by_category)
    w = Window.partitionBy("category_lv1").orderBy("_m").rangeBetween(-1, -1)
    prev = (F.when(F.col("_m") - 1 < F.lit(first if first is not None else 0), F.lit(None).cast("double"))
             .otherwise(F.coalesce(F.sum("spend_amount").over(w), F.lit(0.0))))
    out = per.withColumn("prev_spend", prev).withColumn("change", F.col("spend_amount") - F.col("prev_spend"))
    ratio = F.when(F.col("prev_spend") != 0, F.col("change") / F.col("prev_spend"))
    return out.select("year_month", "category_lv1", "spend_amount", "prev_spend", "change",
                      ratio.alias("change_ratio"))


def spend_pivot_by_category(by_category: DataFrame) -> DataFrame:
    """One row per month, one spend column per suggested top category, plus rest and total."""
    cat, amount = F.col("category_lv1"), F.col("spend_amount")
    labels = [label for _, label in TOP_CATEGORIES]
    cols = [F.coalesce(F.sum(F.when(cat == label, amount)), F.lit(0.0)).alias(name)
            for name, label in TOP_CATEGORIES]
    rest = F.coalesce(F.sum(F.when(~cat.isin(*labels) | cat.isNull(), amount)), F.lit(0.0)).alias("rest")
    total = F.coalesce(F.sum(amount), F.lit(0.0)).alias("total")
    return by_category.groupBy("year_month").agg(*cols, rest, total)


def spend_rollup(canonical: DataFrame) -> DataFrame:
    """Real spend subtotals at (month, owner, category), (month, owner), (month) and total."""
    rows = canonical.where(real_spend()).select(
        "year_month", F.coalesce("owner_scope", F.lit("unknown")).alias("owner_scope"),
        F.coalesce("category_lv1", F.lit(OTHER_CATEGORY)).alias("category_lv1"), "amount_abs")
    out = rows.rollup("year_month", "owner_scope", "category_lv1").agg(
        F.coalesce(F.sum("amount_abs"), F.lit(0.0)).alias("spend_amount"),
        F.count(F.lit(1)).alias("txn_count"),
        (F.lit(3) - F.grouping("year_month") - F.grouping("owner_scope") - F.grouping("category_lv1"))
        .cast("int").alias("level"))
    return out.select("level", "year_month", "owner_scope", "category_lv1", "spend_amount", "txn_count")


def cumulative_savings(savings: DataFrame) -> DataFrame:
    """Running total of estimated savings over the months of the (monthly) report."""
    w = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return savings.select("year_month", "estimated_savings",
                          F.sum(F.coalesce("estimated_savings", F.lit(0.0))).over(w).alias("cumulative_savings"))


def daily_spend(canonical: DataFrame) -> DataFrame:
    """Real spend per day with its ISO weekday (1 Monday .. 7 Sunday)."""
    iso_weekday = ((F.dayofweek("txn_date") + 5) % 7 + 1).cast("int")
    return (canonical.where(real_spend())
            .groupBy("txn_date")
            .agg(F.coalesce(F.sum("amount_abs"), F.lit(0.0)).alias("spend_amount"),
                 F.count(F.lit(1)).alias("txn_count"))
            .select("txn_date", iso_weekday.alias("weekday"), "spend_amount", "txn_count"))


def large_spend_outliers(canonical: DataFrame, z: float = 3.0) -> DataFrame:
    """Real spend rows above mean + z * population deviation of their category."""
    ensure_checkpoint_dir(canonical.sparkSession)
    rows = (canonical.where(real_spend() & F.col("amount_abs").isNotNull())
            .select("canonical_dedup_key", "year_month", "amount_abs",
                    F.coalesce("category_lv1", F.lit(OTHER_CATEGORY)).alias("category_lv1"))).checkpoint()
    stats = rows.groupBy("category_lv1").agg(F.avg("amount_abs").alias("category_mean"),
                                             F.stddev_pop("amount_abs").alias("category_std"))
    joined = rows.join(stats, "category_lv1")
    return (joined.where((F.col("category_std") > 0)
                         & (F.col("amount_abs") > F.col("category_mean") + F.lit(z) * F.col("category_std")))
            .select("canonical_dedup_key", "year_month", "category_lv1", "amount_abs",
                    "category_mean", "category_std"))


def recurring_payments(canonical: DataFrame, min_months: int = 3) -> DataFrame:
    """Maximal runs of consecutive months in which a merchant charged the same amount."""
    months = (canonical.where(real_spend() & F.col("merchant_raw").isNotNull() & F.col("amount_abs").isNotNull())
              .groupBy("merchant_raw", "amount_abs", "year_month").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_m", month_index(F.col("year_month"))))
    w = Window.partitionBy("merchant_raw", "amount_abs").orderBy("_m")
    runs = months.withColumn("_g", F.col("_m") - F.row_number().over(w))
    out = (runs.groupBy("merchant_raw", "amount_abs", "_g")
           .agg(F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.count(F.lit(1)).cast("int").alias("months"))
           .where(F.col("months") >= min_months))
    return out.select("merchant_raw", "amount_abs", month_from_index(F.col("_first")).alias("first_month"),
                      month_from_index(F.col("_last")).alias("last_month"), "months")


def missing_source_months(canonical: DataFrame, specs: DataFrame, first: str = "2025-09",
                          last: str = "2026-04") -> DataFrame:
    """(month, catalogued source) pairs in range, from the source's start, without rows."""
    lo = int(first[:4]) * 12 + int(first[5:7]) - 1
    hi = int(last[:4]) * 12 + int(last[5:7]) - 1
    start = month_index(F.date_format("active_from", "yyyy-MM"))
    # A sequence would count down from a start after the range.
    expected = (specs.where(start <= hi).select("source_name", F.explode(F.sequence(F.greatest(F.lit(lo), start), F.lit(hi))).alias("_m"))
                .select(month_from_index(F.col("_m")).alias("year_month"), "source_name"))
    present = canonical.groupBy("year_month", "source_name").agg(F.count(F.lit(1)).alias("_n"))
    return expected.join(present, ["year_month", "source_name"], "left_anti")


def card_settlement_reconciliation(canonical: DataFrame) -> DataFrame:
    """Card usage per funding account and statement month against bank-side settlements."""
    usage = (canonical.where(lower_eq(F.col("source_type"), "card") & F.col("funding_account").isNotNull()
                             & F.col("statement_month").isNotNull())
             .groupBy(F.col("funding_account").alias("u_account"), F.col("statement_month").alias("u_month"))
             .agg((-F.sum("amount_signed")).alias("card_usage")))
    settled = (canonical.where(F.col("transaction_kind") == "card_payment")
               .groupBy(F.col("source_name").alias("s_account"), F.col("year_month").alias("s_month"))
               .agg(F.sum("amount_abs").alias("settlement")))
    cond = F.col("u_account").eqNullSafe(F.col("s_account")) & F.col("u_month").eqNullSafe(F.col("s_month"))
    joined = usage.join(settled, cond, "full_outer")
    card_usage = F.coalesce("card_usage", F.lit(0.0))
    settlement = F.coalesce("settlement", F.lit(0.0))
    return joined.select(
        F.when(F.col("u_account").isNotNull() | F.col("u_month").isNotNull(), F.col("u_account"))
         .otherwise(F.col("s_account")).alias("funding_account"),
        F.when(F.col("u_account").isNotNull() | F.col("u_month").isNotNull(), F.col("u_month"))
         .otherwise(F.col("s_month")).alias("statement_month"),
        card_usage.alias("card_usage"), settlement.alias("settlement"),
        (settlement - card_usage).alias("difference"))


def near_duplicate_suspects(canonical: DataFrame) -> DataFrame:
    """Pairs of surviving rows that look like one purchase under two dedup keys.

    Equal source, amount, merchant and description (NULL equal to NULL) with dates at most
    one day apart. One side is expanded to the three candidate dates so the join is a pure
    equi-join on five keys; each unordered pair is found once via ``key_a < key_b``. The rows are
    stored once for both sides.
    """
    ensure_checkpoint_dir(canonical.sparkSession)
    rows = canonical.where(F.col("amount_abs").isNotNull()).select(
        "canonical_dedup_key", "source_name", "amount_abs", "merchant_raw", "description_raw", "txn_date").checkpoint()
    a = rows.select(
        F.col("canonical_dedup_key").alias("key_a"), F.col("source_name").alias("src_a"),
        F.col("amount_abs").alias("amt_a"), F.col("merchant_raw").alias("mer_a"),
        F.col("description_raw").alias("desc_a"), F.col("txn_date").alias("date_a"),
        F.explode(F.array(F.date_sub("txn_date", 1), F.col("txn_date"), F.date_add("txn_date", 1))).alias("probe"))
    b = rows.select(
        F.col("canonical_dedup_key").alias("key_b"), F.col("source_name").alias("src_b"),
        F.col("amount_abs").alias("amt_b"), F.col("merchant_raw").alias("mer_b"),
        F.col("description_raw").alias("desc_b"), F.col("txn_date").alias("date_b"))
    cond = ((F.col("src_a") == F.col("src_b")) & (F.col("amt_a") == F.col("amt_b"))
            & F.col("mer_a").eqNullSafe(F.col("mer_b")) & F.col("desc_a").eqNullSafe(F.col("desc_b"))
            & (F.col("probe") == F.col("date_b")) & (F.col("key_a") < F.col("key_b")))
    return a.join(b, cond).select("key_a", "key_b", F.col("src_a").alias("source_name"),
                                  F.col("amt_a").alias("amount_abs"), "date_a", "date_b")


def source_freshness(ledger: DataFrame, specs: DataFrame) -> DataFrame:
    """Per source: latest valid transaction date, latest load and its row count."""
    rows = ledger.select("source_name", "run_id", iso_date(F.col("txn_date")).alias("d")).where(F.col("d").isNotNull())
    per_run = rows.groupBy("source_name", "run_id").agg(F.count(F.lit(1)).alias("n"), F.max("d").alias("d"))
    per_source = per_run.groupBy("source_name").agg(
        F.max("d").alias("last_txn_date"),
        F.max(F.when(F.col("run_id").isNotNull(), F.struct("run_id", "n"))).alias("_last"))
    catalogued = specs.select(F.col("source_name").alias("spec_name"), F.lit(True).alias("in_specs"))
    joined = per_source.join(catalogued, per_source.source_name.eqNullSafe(catalogued.spec_name), "full_outer")
    return joined.select(
        F.when(F.col("in_specs").isNotNull(), F.col("spec_name")).otherwise(F.col("source_name")).alias("source_name"),
        F.coalesce("in_specs", F.lit(False)).alias("in_specs"),
        "last_txn_date", F.col("_last.run_id").alias("last_run_id"),
        F.coalesce(F.col("_last.n"), F.lit(0)).cast("bigint").alias("rows_in_last_run"))


def source_attribute_conflicts(canonical: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows whose source type or owner disagrees with the source catalogue, or uncatalogued."""
    spec = specs.select(F.col("source_name").alias("spec_name"), F.col("source_type").alias("spec_type"),
                        F.col("owner_scope").alias("spec_owner"))
    joined = canonical.select("source_name", "source_type", "owner_scope").join(
        spec, F.col("source_name") == F.col("spec_name"), "left")
    type_bad = F.coalesce(F.lower("source_type") != F.col("spec_type"), F.lit(True))
    owner_bad = F.coalesce(F.col("owner_scope") != F.col("spec_owner"), F.lit(True))
    issues = F.when(F.col("spec_name").isNull(), F.array(F.lit("unknown_source"))).otherwise(
        F.array_compact(F.array(F.when(type_bad, F.lit("type_mismatch")), F.when(owner_bad, F.lit("owner_mismatch")))))
    return (joined.select("source_name", F.explode(issues).alias("issue"))
            .groupBy("source_name", "issue").agg(F.count(F.lit(1)).alias("row_count")))


def late_corrections(ledger: DataFrame, window_start: str = WINDOW_START) -> DataFrame:
    """Transactions whose reloads changed amount or date, including moves out of the window."""
    rows = ledger.select(strip_ascii_spaces(F.col("txn_id")).alias("txn_id"), "run_id",
                         iso_date(F.col("txn_date")).alias("d"), F.col("amount").alias("a"))
    rows = rows.where((F.col("txn_id") != "") & F.col("d").isNotNull())
    # Distinct versions first: a hot id reaches the shuffle as one row per version.
    versions = rows.groupBy("txn_id", "d", "a").agg(F.max("run_id").alias("r"))
    start = F.lit(window_start).cast("date")
    per_id = versions.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("distinct_versions"),
        F.max(F.struct("r", "d", "a")).alias("_latest"),
        F.max("d").alias("_max_d"))
    return (per_id.where(F.col("distinct_versions") > 1)
            .select("txn_id", F.col("_latest.r").alias("latest_run_id"), F.col("_latest.d").alias("latest_date"),
                    F.col("_latest.a").alias("latest_amount"), "distinct_versions",
                    ((F.col("_latest.d") < start) & (F.col("_max_d") >= start)).alias("out_of_window_latest")))


def monthly_savings_rate(savings: DataFrame) -> DataFrame:
    """Share of each month's income that was saved, and the same over the trailing three
    calendar months (sums of savings over sums of income; NULL when income is 0 or NULL)."""
    per = savings.withColumn("_m", month_index(F.col("year_month")))
    w = Window.orderBy("_m").rangeBetween(-2, 0)
    income3 = F.sum(F.coalesce("income_amount", F.lit(0.0))).over(w)
    saved3 = F.sum(F.coalesce("estimated_savings", F.lit(0.0))).over(w)
    rate = F.when(F.col("income_amount") != 0, F.col("estimated_savings") / F.col("income_amount"))
    return per.select("year_month", "income_amount", "estimated_savings", rate.alias("savings_rate"),
                      F.when(income3 != 0, saved3 / income3).alias("savings_rate_3m"))
