"""Categorisation with the configurable keyword rule table.

Each keyword is listed under one of its pairs of neighbouring characters, the one that fewest
other keywords have. A text looks its own pairs up there by an equi-join and is compared with the
keywords found. So the work for a text depends on its length, not on the number of rules. Each
distinct pair of texts is tested once, and rules never multiply ledger rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "canonical_dedup_key"
TEXTS = ("merchant_raw", "description_raw")


def _matches() -> Column:
    """Literal, case- and width-sensitive substring test; NULL text never matches."""
    def found(column: str) -> Column:
        return F.col("match_column").isin(column, "either") & F.coalesce(F.contains(F.col(column), F.col("keyword")), F.lit(False))

    return found("merchant_raw") | found("description_raw")


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _pairs(characters: Column) -> Column:
    """Neighbouring characters; none for texts of fewer than two."""
    last = F.size(characters) - 1
    pairs = F.zip_with(F.slice(characters, F.lit(1), last), F.slice(characters, F.lit(2), last), lambda a, b: F.concat(a, b))
    return F.when(last > 0, pairs).otherwise(F.array().cast("array<string>"))


def _listed(rules: DataFrame) -> DataFrame:
    """The enabled rules, each under its rarest pair (a keyword of one character or none under itself)."""
    enabled = rules.where("enabled").select("priority", "rule_id", "match_column", "keyword", "category_lv1", "category_lv2")
    pairs = F.array_distinct(_pairs(_characters(F.col("keyword"))))
    under = enabled.select("rule_id", F.explode(F.when(F.size(pairs) > 0, pairs).otherwise(F.array("keyword"))).alias("under"))
    counts = under.groupBy("under").count()
    rarest = under.join(counts, "under").groupBy("rule_id").agg(F.min_by("under", F.struct("count", "under")).alias("under"))
    return enabled.join(rarest, "rule_id")


def with_matching_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``_rules``: the enabled rules that match each row, by priority and then rule id."""
    characters = lambda t: F.coalesce(_characters(F.col(t)), F.array().cast("array<string>"))
    grams = [x for t in TEXTS for x in (characters(t), _pairs(characters(t)))]
    looked_up = F.array_distinct(F.concat(F.array(F.lit("")), *grams))
    rule = F.struct("priority", "rule_id", "match_column", "keyword", "category_lv1", "category_lv2")
    texts = rows.select(*TEXTS).distinct().select(*TEXTS, F.explode(looked_up).alias("under")).join(
        _listed(rules), "under").where(_matches()).groupBy(*(F.col(t).alias(f"_{t}") for t in TEXTS)).agg(
        F.array_sort(F.collect_list(rule)).alias("_rules"))
    same = F.col(TEXTS[0]).eqNullSafe(F.col(f"_{TEXTS[0]}")) & F.col(TEXTS[1]).eqNullSafe(F.col(f"_{TEXTS[1]}"))
    return rows.join(texts, same, "left").drop(*(f"_{t}" for t in TEXTS))


def _expenses(canonical: DataFrame) -> DataFrame:
    return canonical.where(F.col("transaction_kind") == "expense")


def classify_with_rule_table(canonical: DataFrame, rules: DataFrame) -> DataFrame:
    """For each expense: the first enabled matching rule and its categories (NULL if none)."""
    first = F.get("_rules", F.lit(0))
    return with_matching_rules(_expenses(canonical).select(KEY, *TEXTS), rules).select(
        KEY, first["rule_id"].alias("rule_id"), first["category_lv1"].alias("rule_category_lv1"),
        first["category_lv2"].alias("rule_category_lv2"))


def rule_hit_counts(canonical: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: rows and spend it decides, and rows where it matched but another won.

    A last row without a rule id counts the expenses that no rule matched.
    """
    # One row per (expense, matching rule); an expense no rule matched keeps one NULL row.
    hits = with_matching_rules(_expenses(canonical).select("amount_abs", *TEXTS), rules).select(
        "amount_abs", F.posexplode_outer("_rules").alias("place", "rule")).select(
        "amount_abs", F.col("rule.rule_id").alias("rule_id"), (F.coalesce("place", F.lit(0)) == 0).alias("chosen"))
    counts = hits.groupBy("rule_id").agg(
        F.count_if(F.col("chosen")).alias("decided_rows"),
        F.coalesce(F.sum(F.when(F.col("chosen"), F.col("amount_abs"))), F.lit(0.0)).alias("decided_amount"),
        F.count_if(~F.col("chosen")).alias("shadowed_rows"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    per_rule = rules.select("rule_id", "enabled").join(counts, "rule_id", "left").select(
        "rule_id", "enabled", count("decided_rows"), F.coalesce("decided_amount", F.lit(0.0)).alias("decided_amount"),
        count("shadowed_rows"))
    # A global aggregate always yields its one row, also when every expense matched a rule.
    unmatched = F.col("rule_id").isNull()
    no_rule = counts.agg(
        F.coalesce(F.sum(F.when(unmatched, F.col("decided_rows"))), F.lit(0)).cast("bigint").alias("decided_rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("decided_amount"))), F.lit(0.0)).alias("decided_amount"),
    ).select(F.lit(None).cast("bigint").alias("rule_id"), F.lit(None).cast("boolean").alias("enabled"),
             "decided_rows", "decided_amount", F.lit(0).cast("bigint").alias("shadowed_rows"))
    return per_rule.unionByName(no_rule)
