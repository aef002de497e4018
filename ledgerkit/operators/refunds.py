"""Card refunds matched with the purchases they reverse.

Purchases and refunds of one card, merchant and amount match like brackets: a purchase opens, a
refund closes the latest one still open. In a bracket sequence the partner is found without
walking through it: the number of open purchases gives each event a level, and on one level
purchases and refunds alternate, so the n-th refund there closes the n-th purchase.

Levels come from a running balance over the days of a group, on top of counts per day. So a
merchant and amount that hold much of the ledger are still split by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.text import lower_eq
from ledgerkit.operators.classify import real_spend

KEY = "canonical_dedup_key"
GROUP = ["source_name", "merchant_raw", "amount_abs"]


def refund_purchase_matches(canonical: DataFrame) -> DataFrame:
    """One row per card refund, with the purchase it reverses or NULL.

    Both have the same card, merchant text and amount, and the purchase isn't dated later. Refunds
    choose in order of date and key; each takes the latest free purchase, on equal dates the one
    with the greatest key. ``counted_as_income`` tells refunds that inflate income.
    """
    is_refund = lower_eq(F.col("direction"), "inflow")
    known = "source_name IS NOT NULL AND merchant_raw IS NOT NULL AND amount_abs IS NOT NULL AND NOT isnan(amount_abs)"
    events = canonical.where(lower_eq(F.col("source_type"), "card")).where(known).where(
        is_refund | (real_spend() & lower_eq(F.col("direction"), "outflow"))).select(
        KEY, "txn_date", *GROUP, is_refund.alias("refund"),
        F.coalesce(F.col("transaction_kind") == "income", F.lit(False)).alias("counted_as_income"))

    # Open purchases at the start of each day. A day's purchases come before its refunds, and a
    # refund without an open purchase leaves the balance where it is: hence the running minimum.
    day = [*GROUP, "txn_date"]
    days = events.groupBy(day).agg(F.count_if(~F.col("refund")).alias("bought"), F.count_if("refund").alias("returned"))
    past = Window.partitionBy(GROUP).orderBy("txn_date")
    change = F.col("bought") - F.col("returned")
    days = (days.withColumn("refunds", F.sum("returned").over(Window.partitionBy(GROUP))).where(F.col("refunds") > 0)
            .withColumn("balance", F.sum(change).over(past))
            .withColumn("lowest", F.coalesce(F.min("balance").over(past.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .select(*day, "bought", (F.col("balance") - change - F.least("lowest", F.lit(0))).alias("open")))

    place = F.row_number().over(Window.partitionBy(*day, "refund").orderBy(KEY))
    level = F.when(F.col("refund"), F.col("open") + F.col("bought") + 1 - F.col("place")).otherwise(
        F.col("open") + F.col("place"))
    levelled = events.join(days, day).withColumn("place", place).withColumn("level", level)
    # A level holds one purchase and one refund a day at most.
    turn = F.row_number().over(Window.partitionBy(*GROUP, "level", "refund").orderBy("txn_date"))
    levelled = levelled.withColumn("turn", F.when(F.col("level") > 0, turn))

    pair = [*GROUP, "level", "turn"]
    purchases = levelled.where(~F.col("refund")).select(
        *pair, F.col(KEY).alias("purchase_key"), F.col("txn_date").alias("purchase_date"))
    return levelled.where("refund").join(purchases, pair, "left").select(
        F.col(KEY).alias("refund_key"), F.col("txn_date").alias("refund_date"), *GROUP, "counted_as_income",
        "purchase_key", "purchase_date")
