"""Rule-based reclassification of deduplicated transactions.

Six columns are rewritten: ``transaction_kind``, ``category_lv1``, ``category_lv2``,
``is_spend_target``, ``needs_review_flag`` and ``review_reason``. **Every rule reads the
row's input values, never another rule's output**, so all six are computed in one
projection: a salary inflow mislabelled ``expense`` becomes ``income`` yet takes the expense
categories, because the category rules still see the input kind.

Keyword tests are literal substrings compiled into one ``CASE WHEN`` per column, which
stays inside whole-stage code generation; nothing leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.config import DEFAULT_RULES, EXCLUDED_KINDS, OTHER_CATEGORY, ClassificationRules
from ledgerkit.functions.text import contains_any, contains_any_sql, first_match, first_match_sql, lower_eq, sql_literal

KEY = "canonical_dedup_key"


@dataclass(frozen=True)
class Predicates:
    """The named conditions the rule tables refer to, each defined once, as SQL text."""

    expense: str            # input kind exactly 'expense'
    bank_inflow: str        # lower(source_type)='bank' and lower(direction)='inflow'
    income_text: str
    investment_text: str
    p2p_text: str
    inflow_expense: str     # lower(direction)='inflow' and input kind 'expense'

    @property
    def kind_income(self) -> str:
        return f"({self.bank_inflow} AND {self.income_text})"

    @property
    def kind_investment(self) -> str:
        return f"({self.bank_inflow} AND {self.investment_text})"

    @property
    def p2p(self) -> str:
        return f"({self.bank_inflow} AND {self.p2p_text})"

    @property
    def kind_rule_hit(self) -> str:
        """One of the first three kind rules fires (salary/interest, brokerage, P2P)."""
        return f"coalesce({self.kind_income} OR {self.kind_investment} OR {self.p2p}, false)"


def predicates(rules: ClassificationRules = DEFAULT_RULES) -> Predicates:
    return Predicates(
        expense="(transaction_kind = 'expense')",
        bank_inflow="(lower(source_type) = 'bank' AND lower(direction) = 'inflow')",
        income_text=contains_any_sql("description_raw", rules.income_keywords + rules.extra_income_keywords),
        investment_text=contains_any_sql("description_raw", rules.investment_keywords),
        p2p_text=(f"(startswith(description_raw, {sql_literal(rules.transfer_prefix)}) OR "
                  f"{contains_any_sql('description_raw', rules.transfer_keywords)})"),
        inflow_expense="(lower(direction) = 'inflow' AND transaction_kind = 'expense')",
    )


def _kind_sql(rules: ClassificationRules) -> str:
    p = predicates(rules)
    return first_match_sql([
        (p.kind_income, "'income'"),
        (p.kind_investment, "'investment'"),
        (p.p2p, "'internal_transfer'"),
        (p.inflow_expense, "'income'"),
    ], "transaction_kind")


def repaired_kind(rules: ClassificationRules = DEFAULT_RULES) -> Column:
    """``transaction_kind`` after the inflow repair rules."""
    return F.expr(_kind_sql(rules))


def _keyword_hits(rules: ClassificationRules) -> list[tuple[str, str]]:
    return [(f"({contains_any_sql('description_raw', r.description_keywords)} OR "
             f"{contains_any_sql('merchant_raw', r.merchant_keywords)})", r.category)
            for r in rules.category_rules]


TRUSTED_CATEGORY = f"(category_lv1 IS NOT NULL AND category_lv1 <> '' AND category_lv1 <> {sql_literal(OTHER_CATEGORY)})"
FAMILY_CARD = "(lower(source_type) = 'card' AND owner_scope = 'family')"


def _category_lv1_sql(rules: ClassificationRules) -> str:
    e = predicates(rules).expense
    steps = [(f"{e} AND {TRUSTED_CATEGORY}", "category_lv1")]
    steps += [(f"{e} AND {hit}", sql_literal(cat)) for hit, cat in _keyword_hits(rules)]
    steps += [(f"{e} AND {FAMILY_CARD}", sql_literal(rules.family_card_category)),
              (e, sql_literal(rules.fallback_category))]
    return first_match_sql(steps, f"coalesce(category_lv1, {sql_literal(OTHER_CATEGORY)})")


def assigned_category_lv1(rules: ClassificationRules = DEFAULT_RULES) -> Column:
    return F.expr(_category_lv1_sql(rules))


def _category_lv2_sql(rules: ClassificationRules) -> str:
    e = predicates(rules).expense
    return first_match_sql([
        (f"{e} AND category_lv2 IS NOT NULL AND category_lv2 <> ''", "category_lv2"),
        (f"{e} AND lower(source_type) = 'card'", sql_literal(rules.card_subcategory)),
        (f"{e} AND lower(source_type) = 'bank'", sql_literal(rules.bank_subcategory)),
        (e, sql_literal(rules.other_subcategory)),
    ], "category_lv2")


def assigned_category_lv2(rules: ClassificationRules = DEFAULT_RULES) -> Column:
    return F.expr(_category_lv2_sql(rules))


def category_step(rules: ClassificationRules = DEFAULT_RULES) -> Column:
    """Which category step decided the row: kept, keyword, family, fallback or not_expense."""
    e = predicates(rules).expense
    any_keyword = "(" + " OR ".join(hit for hit, _ in _keyword_hits(rules)) + ")"
    return F.expr(first_match_sql([
        (f"{e} AND {TRUSTED_CATEGORY}", "'kept'"),
        (f"{e} AND {any_keyword}", "'keyword'"),
        (f"{e} AND {FAMILY_CARD}", "'family'"),
        (e, "'fallback'"),
    ], "'not_expense'"))


def _spend_sql(rules: ClassificationRules) -> str:
    p = predicates(rules)
    return first_match_sql([
        (p.kind_rule_hit, "false"),
        (p.inflow_expense, "false"),
        (f"{p.expense} AND coalesce(is_spend_target, true)", "true"),
    ], "false")


def spend_flag(rules: ClassificationRules = DEFAULT_RULES) -> Column:
    return F.expr(_spend_sql(rules))


def _review_flag_sql(rules: ClassificationRules) -> str:
    p = predicates(rules)
    return first_match_sql([
        (p.p2p, "true"),
        (p.inflow_expense, "false"),
        (f"{p.expense} AND review_reason = {sql_literal(rules.not_confident_reason)}", "false"),
    ], "coalesce(needs_review_flag, false)")


def review_flag(rules: ClassificationRules = DEFAULT_RULES) -> Column:
    return F.expr(_review_flag_sql(rules))


def _review_reason_sql(rules: ClassificationRules) -> str:
    return first_match_sql([(predicates(rules).p2p, sql_literal(rules.p2p_reason))], "review_reason")


def review_reason(rules: ClassificationRules = DEFAULT_RULES) -> Column:
    return F.expr(_review_reason_sql(rules))


REWRITTEN = ("transaction_kind", "category_lv1", "category_lv2", "is_spend_target",
             "needs_review_flag", "review_reason")


def rewritten_columns(rules: ClassificationRules = DEFAULT_RULES) -> dict[str, Column]:
    return {
        "transaction_kind": repaired_kind(rules),
        "category_lv1": assigned_category_lv1(rules),
        "category_lv2": assigned_category_lv2(rules),
        "is_spend_target": spend_flag(rules),
        "needs_review_flag": review_flag(rules),
        "review_reason": review_reason(rules),
    }


def rewritten_sql(rules: ClassificationRules = DEFAULT_RULES) -> dict[str, str]:
    """The six rewrites as SQL expressions over the input columns."""
    return {
        "transaction_kind": _kind_sql(rules),
        "category_lv1": _category_lv1_sql(rules),
        "category_lv2": _category_lv2_sql(rules),
        "is_spend_target": _spend_sql(rules),
        "needs_review_flag": _review_flag_sql(rules),
        "review_reason": _review_reason_sql(rules),
    }


def reclassify(deduped: DataFrame, rules: ClassificationRules = DEFAULT_RULES,
               keep: list[str] | None = None) -> DataFrame:
    """Rewrite the six columns in a single projection over the input values.

    ``keep`` lists extra input columns to carry (for example ``category_step``).
    """
    rewritten = rewritten_sql(rules)
    cols = [F.expr(rewritten[c]).alias(c) if c in rewritten else F.col(c) for c in deduped.columns]
    return deduped.select(*cols, *(keep or []))


def canonical_ledger(deduped: DataFrame, rules: ClassificationRules = DEFAULT_RULES) -> DataFrame:
    """The reclassified canonical ledger in its published column order."""
    rewritten = rewritten_sql(rules)
    return deduped.selectExpr(*[f"{rewritten[c]} AS {c}" if c in rewritten else f"`{c}`"
                                for c in schema.CANONICAL_COLUMNS])


def assign_categories(deduped: DataFrame, rules: ClassificationRules = DEFAULT_RULES) -> DataFrame:
    return deduped.select(KEY, assigned_category_lv1(rules).alias("category_lv1"),
                          assigned_category_lv2(rules).alias("category_lv2"))


def repair_transaction_kind(deduped: DataFrame, rules: ClassificationRules = DEFAULT_RULES) -> DataFrame:
    return deduped.select(KEY, repaired_kind(rules).alias("transaction_kind"))


def derive_spend_review_flags(deduped: DataFrame, rules: ClassificationRules = DEFAULT_RULES) -> DataFrame:
    return deduped.select(KEY, spend_flag(rules).alias("is_spend_target"),
                          review_flag(rules).alias("needs_review_flag"),
                          review_reason(rules).alias("review_reason"))


def qa_issue() -> Column:
    """``expense_inflow_anomaly``, else ``excluded_kind_marked_spend``, else NULL."""
    kind = F.col("transaction_kind")
    return (F.when((kind == "expense") & lower_eq(F.col("direction"), "inflow"), "expense_inflow_anomaly")
             .when(kind.isin(*EXCLUDED_KINDS) & (F.col("is_spend_target") == F.lit(True)),
                   "excluded_kind_marked_spend"))


def qa_issues(relation: DataFrame) -> DataFrame:
    """Tag rows of any relation with the canonical columns with their quality issue."""
    return relation.select(KEY, "year_month", "transaction_kind", "direction", "is_spend_target",
                           qa_issue().alias("qa_issue"))


def real_spend() -> Column:
    """Real spend: kind ``expense`` flagged as spend target."""
    return (F.col("transaction_kind") == "expense") & (F.col("is_spend_target") == F.lit(True))


def fallback_category_share(deduped: DataFrame, rules: ClassificationRules = DEFAULT_RULES) -> DataFrame:
    """Per month, the real spend whose category came only from the source fallback step."""
    rows = reclassify(deduped, rules, keep=[category_step(rules).alias("_step")]).where(real_spend())
    fallback = F.col("_step").isin("family", "fallback")
    amount = F.col("amount_abs")
    out = rows.groupBy("year_month").agg(
        F.coalesce(F.sum(F.when(fallback, amount)), F.lit(0.0)).alias("fallback_spend"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_spend"))
    return out.withColumn("fallback_share", F.when(F.col("total_spend") == 0, F.lit(0.0))
                          .otherwise(F.col("fallback_spend") / F.col("total_spend")))


def income_type(rules: ClassificationRules = DEFAULT_RULES) -> Column:
    desc = F.col("description_raw")
    return first_match([(contains_any(desc, kws), name) for name, kws in rules.income_types], "other")


def income_by_type(canonical: DataFrame, rules: ClassificationRules = DEFAULT_RULES) -> DataFrame:
    """Monthly income split into salary, bonus, interest and other."""
    rows = canonical.where(F.col("transaction_kind") == "income")
    return (rows.groupBy("year_month", income_type(rules).alias("income_type"))
                .agg(F.sum("amount_abs").alias("income_amount"),
                     F.count(F.lit(1)).alias("row_count")))


def income_by_owner(canonical: DataFrame, rules: ClassificationRules = DEFAULT_RULES) -> DataFrame:
    """Monthly income per owner scope (NULL shown as ``unknown``) and income type."""
    rows = canonical.where(F.col("transaction_kind") == "income")
    return (rows.groupBy("year_month", F.coalesce("owner_scope", F.lit("unknown")).alias("owner_scope"),
                         income_type(rules).alias("income_type"))
                .agg(F.sum("amount_abs").alias("income_amount"), F.count(F.lit(1)).alias("row_count")))
