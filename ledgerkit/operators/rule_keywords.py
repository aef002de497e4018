"""How well the keyword rules do, and words that could become keywords of new ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.classify import real_spend
from ledgerkit.operators.review import latest_decisions
from ledgerkit.operators.rule_table import KEY, TEXTS, classify_with_rule_table, with_matching_rules


def _decided_categories(decisions: DataFrame) -> DataFrame:
    """Keys whose latest decision sets a category."""
    return latest_decisions(decisions).where(F.col("decided_category_lv1").isNotNull()).select(
        F.col("_decided_key").alias(KEY), F.col("decided_category_lv1").alias("decided"))


def _most_frequent(counts: Column) -> Column:
    """The decided category with the most ``rows`` where ``counts`` holds; of equally frequent ones the smallest text."""
    return F.min(F.when(counts, F.struct((-F.col("rows")).alias("order"), "decided")))


def category_rule_accuracy(canonical: DataFrame, rules: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per enabled rule: reviewed expenses it decides, how many reviewers agreed, and what they chose instead.

    A transaction counts for the rule that decides it, once, by its latest decision.
    """
    ruled = classify_with_rule_table(canonical, rules).where("rule_id IS NOT NULL").join(_decided_categories(decisions), KEY)
    agrees = F.col("decided") == F.col("rule_category_lv1")
    votes = ruled.groupBy("rule_id", "decided", agrees.alias("agrees")).agg(F.count(F.lit(1)).alias("rows"))
    counts = votes.groupBy("rule_id").agg(
        F.sum("rows").alias("decided_rows"), F.sum(F.when(F.col("agrees"), F.col("rows"))).alias("agreed_rows"),
        _most_frequent(~F.col("agrees")).alias("other"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return rules.where("enabled").select("rule_id", "keyword", F.col("category_lv1").alias("rule_category_lv1")).join(
        counts, "rule_id", "left").select(
        "rule_id", "keyword", "rule_category_lv1", number("decided_rows").alias("decided_rows"),
        number("agreed_rows").alias("agreed_rows"), (number("agreed_rows") / F.col("decided_rows")).alias("agreement"), F.col("other.decided").alias("overruled_to"))


def rule_keyword_candidates(canonical: DataFrame, rules: DataFrame, decisions: DataFrame, min_rows: int = 3) -> DataFrame:
    """Words in at least ``min_rows`` real expenses that no rule covers, with what they would decide.

    Words are separated by ASCII and full-width spaces and compared exactly; a transaction counts
    once per word. The suggested category is the one that reviewers chose most often for expenses
    with the word, covered ones too, and ``agreement`` is its share of these. All counts come from
    one inverted index of words, added up per word and decided category first, so a word that
    occurs everywhere is combined before it is shuffled.
    """
    spend = with_matching_rules(canonical.where(real_spend()).select(KEY, "amount_abs", *TEXTS), rules)
    words = F.array_distinct(F.split(F.concat_ws(" ", *TEXTS), "[ 　]+"))
    index = spend.join(_decided_categories(decisions), KEY, "left").select(
        F.explode(words).alias("keyword"), F.col("_rules").isNull().alias("open"), "amount_abs", "decided").where("keyword != ''")
    counts = index.groupBy("keyword", "decided").agg(
        F.count_if("open").alias("open_rows"), F.sum(F.when(F.col("open"), F.col("amount_abs"))).alias("open_spend"),
        F.count("decided").alias("rows"))
    return counts.groupBy("keyword").agg(
        F.sum("open_rows").alias("open_rows"), F.coalesce(F.sum("open_spend"), F.lit(0.0)).alias("open_spend"),
        F.sum("rows").alias("decided_rows"), _most_frequent(F.col("decided").isNotNull()).alias("best")).where(
        F.col("open_rows") >= min_rows).select(
        "keyword", "open_rows", "open_spend", "decided_rows", F.col("best.decided").alias("suggested_category_lv1"),
        (-F.col("best.order") / F.col("decided_rows")).alias("agreement"))
