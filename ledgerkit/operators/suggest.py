"""Learning categories from labelled transactions to suggest better ones for fallbacks.

Labels come from two sources: the latest manual review decision that set a category, and
the first enabled keyword rule of the rule table that matches (a reviewer's label wins).
Features are the character unigrams and bigrams of the merchant and description texts
(Japanese text has no word boundaries), hashed into a sparse vector; the model is Spark
ML's multinomial naive Bayes, trained and applied as distributed jobs. Suggestions go to
the expenses whose category came only from the source fallback step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.config import DEFAULT_RULES, ClassificationRules
from ledgerkit.operators import classify, review, rule_table

KEY = "canonical_dedup_key"
NUM_FEATURES = 1 << 16


def _with_tokens(df: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("merchant_raw", F.lit("")), F.coalesce("description_raw", F.lit("")))
    return df.withColumn("_chars", F.split(text, ""))


def labelled_examples(canonical: DataFrame, decisions: DataFrame, rules: DataFrame) -> DataFrame:
    """Expenses with a category label: a reviewer's decision, else the rule table's choice."""
    expenses = canonical.where(F.col("transaction_kind") == "expense").select(KEY, "merchant_raw", "description_raw")
    decided = (review.latest_decisions(decisions).where(F.col("decided_category_lv1").isNotNull())
               .select(F.col("_decided_key").alias(KEY), F.col("decided_category_lv1").alias("_reviewed")))
    by_rule = (rule_table.classify_with_rule_table(canonical, rules)
               .where(F.col("rule_category_lv1").isNotNull())
               .select(KEY, F.col("rule_category_lv1").alias("_ruled")))
    labelled = expenses.join(decided, KEY, "left").join(by_rule, KEY, "left")
    return (labelled.select(KEY, "merchant_raw", "description_raw",
                            F.coalesce("_reviewed", "_ruled").alias("label_category"),
                            F.when(F.col("_reviewed").isNotNull(), "review").otherwise("rule").alias("label_source"))
            .where(F.col("label_category").isNotNull()))


@dataclass
class CategoryModel:
    labels: list[str]
    features: PipelineModel
    classifier: NaiveBayesModel


def feature_pipeline() -> Pipeline:
    """Character unigrams and bigrams, each hashed, then joined into one sparse vector."""
    return Pipeline(stages=[
        NGram(n=2, inputCol="_chars", outputCol="_bigrams"),
        HashingTF(inputCol="_chars", outputCol="_uni", numFeatures=NUM_FEATURES),
        HashingTF(inputCol="_bigrams", outputCol="_bi", numFeatures=NUM_FEATURES),
        VectorAssembler(inputCols=["_uni", "_bi"], outputCol="features"),
    ])


def train_category_model(examples: DataFrame) -> CategoryModel:
    tokens = _with_tokens(examples)
    indexer = StringIndexer(inputCol="label_category", outputCol="label", stringOrderType="alphabetAsc").fit(tokens)
    features = feature_pipeline().fit(tokens)
    train = features.transform(indexer.transform(tokens))
    classifier = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial").fit(train)
    return CategoryModel(list(indexer.labels), features, classifier)


def predict_categories(model: CategoryModel, rows: DataFrame) -> DataFrame:
    scored = model.classifier.transform(model.features.transform(_with_tokens(rows)))
    to_text = IndexToString(inputCol="prediction", outputCol="suggested_category_lv1", labels=model.labels)
    return to_text.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array(F.col("probability"))))


def held_out_accuracy(examples: DataFrame, test_share: float = 0.2) -> tuple[float, float]:
    """Accuracy on a hash-chosen held-out share, and the majority-label baseline on it."""
    bucket = (F.abs(F.xxhash64(KEY)) % 1000) < int(test_share * 1000)
    train, test = examples.where(~bucket), examples.where(bucket)
    model = train_category_model(train)
    scored = predict_categories(model, test)
    acc = scored.agg(F.avg((F.col("suggested_category_lv1") == F.col("label_category")).cast("double"))).first()[0]
    top = train.groupBy("label_category").count().orderBy(F.desc("count"), "label_category").first()
    base = test.agg(F.avg((F.col("label_category") == F.lit(top.label_category)).cast("double"))).first()[0]
    return float(acc or 0.0), float(base or 0.0)


def category_suggestions(deduped: DataFrame, canonical: DataFrame, decisions: DataFrame, rules: DataFrame,
                         config_rules: ClassificationRules = DEFAULT_RULES) -> DataFrame:
    """A suggested category for each expense that only got the source fallback label."""
    examples = labelled_examples(canonical, decisions, rules)
    model = train_category_model(examples)
    fallback = (classify.reclassify(deduped, config_rules, keep=[classify.category_step(config_rules).alias("_step")])
                .where(F.col("_step").isin("family", "fallback"))
                .select(KEY, "year_month", "merchant_raw", "description_raw",
                        F.col("category_lv1").alias("current_category_lv1")))
    scored = predict_categories(model, fallback)
    return scored.select(KEY, "year_month", "merchant_raw", "description_raw", "current_category_lv1",
                         "suggested_category_lv1", "confidence")
