"""Outgoing payments whose label disagrees with that of similar ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.config import EXCLUDED_KINDS
from ledgerkit.functions.text import lower_eq
from ledgerkit.operators.classify import real_spend

KEY = "canonical_dedup_key"


def mislabelled_outflows(canonical: DataFrame) -> DataFrame:
    """Real spend that similar payments show to be a transfer, card settlement or other excluded kind.

    Outflows are alike if their descriptions are equal once digits are removed, such as the reference
    numbers of monthly debits. Their typical kind is the one that more than half of them have. Kinds
    are counted per description first, so one very common description is combined before it is
    shuffled. Nothing is relabelled.
    """
    alike = F.regexp_replace("description_raw", "[0-9]", "").alias("alike")
    outflows = canonical.where(lower_eq(F.col("direction"), "outflow") & F.col("description_raw").isNotNull()).select("*", alike)
    kinds = outflows.groupBy("alike", "transaction_kind").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.when(F.col("transaction_kind").isNotNull(), F.struct("n", "transaction_kind")))
    typical = kinds.groupBy("alike").agg(F.sum("n").alias("alike_rows"), best.alias("best")).where(
        (F.col("best.n") * 2 > F.col("alike_rows")) & F.col("best.transaction_kind").isin(*EXCLUDED_KINDS))
    return outflows.where(real_spend()).join(typical, "alike").select(
        KEY, "year_month", "source_name", "description_raw", "amount_abs", F.col("best.transaction_kind").alias("typical_kind"),
        "alike_rows", (F.col("best.n") / F.col("alike_rows")).alias("typical_share"))
