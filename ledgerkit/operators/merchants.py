"""Merchant views: spelling normalisation, variant clusters and scale-friendly estimates.

Normalisation needs Unicode NFKC, which Spark SQL lacks, so it runs as an Arrow-batched
pandas UDF. It is applied after aggregating by the raw spelling, so Python sees each
distinct merchant once per partition rather than every transaction.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.config import OTHER_CATEGORY
from ledgerkit.operators.classify import real_spend
from ledgerkit.operators.components import connected_components
from ledgerkit.sources.warehouse import ensure_checkpoint_dir


def normalize_merchant_text(text: str | None) -> str | None:
    """NFKC, upper case, outer white space removed and inner runs collapsed to one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).upper().split())


def merchant_key_udf():
    """Pandas UDF computing :func:`normalize_merchant_text`, built as a closure so that it
    pickles by value and executors need only the standard library and pandas."""
    def normalize(text):
        if text is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", text).upper().split())

    @F.pandas_udf(T.StringType())
    def merchant_key(texts: pd.Series) -> pd.Series:
        return texts.map(normalize)

    return merchant_key


def merchant_name_normalization(canonical: DataFrame) -> DataFrame:
    """Real spend per normalised merchant key, with the number of raw spellings."""
    per_spelling = (canonical.where(real_spend() & F.col("merchant_raw").isNotNull())
                    .groupBy("merchant_raw")
                    .agg(F.sum("amount_abs").alias("_spend"), F.count(F.lit(1)).alias("_n")))
    # Marked as nondeterministic, the function isn't run a second time for the filter.
    key = merchant_key_udf().asNondeterministic()
    keyed = per_spelling.withColumn("merchant_key", key("merchant_raw")).where(F.col("merchant_key") != "")
    return keyed.groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("variants"),
        F.coalesce(F.sum("_spend"), F.lit(0.0)).alias("spend_amount"),
        F.sum("_n").cast("bigint").alias("txn_count"))


def _deletion_edges(keys: DataFrame) -> DataFrame:
    """Edges that connect exactly the keys one edit apart (same components, fewer edges).

    For a key of length n, deleting position i gives ``(variant, i)``. Two keys of equal
    length differ by one substitution exactly when they share a ``(variant, i)``; all keys
    sharing one are pairwise one edit apart, so each is linked to the group's smallest key
    (a star, not all pairs). A key is one insertion away from another exactly when one of
    its deletions *is* that key, found by an equi-join against the key set.
    """
    k = keys.select(F.col("merchant_key").alias("k"))
    dels = k.select("k", F.explode(F.sequence(F.lit(1), F.length("k"))).alias("i")).select(
        "k", "i", F.concat(F.substring("k", 1, F.col("i") - 1),
                           F.expr("substring(k, i + 1)")).alias("v"))
    star_root = dels.groupBy("v", "i").agg(F.min("k").alias("root"))
    substitution = (dels.join(star_root, ["v", "i"])
                    .where(F.col("k") != F.col("root"))
                    .select(F.col("k").alias("src"), F.col("root").alias("dst")))
    insertion = (dels.select("k", "v").distinct()
                 .join(k.select(F.col("k").alias("v")), "v")
                 .select(F.col("k").alias("src"), F.col("v").alias("dst")))
    return substitution.unionByName(insertion)


def merchant_variant_clusters(normalized: DataFrame, min_length: int = 4) -> DataFrame:
    """Clusters of merchant keys linked transitively by edit distance one."""
    keys = normalized.select("merchant_key").where(F.length("merchant_key") >= min_length).distinct()
    linked = connected_components(_deletion_edges(keys), "src", "dst")
    labels = keys.select(F.col("merchant_key").alias("id")).join(linked, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("merchant_key"),
                                              F.col("label").alias("cluster_id"), "cluster_size")


def approx_distinct_merchants(canonical: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct merchants paid per month."""
    return (canonical.where(real_spend() & F.col("merchant_raw").isNotNull())
            .groupBy("year_month")
            .agg(F.greatest(F.approx_count_distinct("merchant_raw", rsd), F.lit(1)).alias("approx_merchants")))


def approx_spend_quantiles(canonical: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile transaction size per category (mergeable sketch)."""
    rows = canonical.where(real_spend() & F.col("amount_abs").isNotNull()).select(
        F.coalesce("category_lv1", F.lit(OTHER_CATEGORY)).alias("category_lv1"), "amount_abs")
    q = F.percentile_approx("amount_abs", [0.5, 0.9], accuracy)
    return (rows.groupBy("category_lv1").agg(q.alias("_q"), F.count(F.lit(1)).alias("txn_count"))
            .select("category_lv1", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "txn_count"))


def approx_heavy_merchants(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding more than ``share`` of all rows that name a merchant.

    Counting is one hash aggregation with map-side combining, so a merchant with a tenth of
    all rows crosses the shuffle as one partial count per partition; the counts are exact,
    which meets any error bound. Only the total row count returns to the driver.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    counts = (ledger.where(F.col("merchant_raw").isNotNull())
              .groupBy("merchant_raw").agg(F.count(F.lit(1)).alias("est_count"))).checkpoint()
    total = counts.agg(F.sum("est_count").alias("n")).first().n or 0
    return counts.where(F.col("est_count") > F.lit(share * total))
