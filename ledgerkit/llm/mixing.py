"""Mixing documents to target weights with soft domain membership.

A classifier, fitted on a small labelled table, gives each document a probability for each
domain. Projected-gradient least squares then finds how often each document should be used
(its rate, never negative), so that the domains' expected tokens match the target weights.
All steps are aggregations and built-in functions.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.tables import read_corpus_table
from ledgerkit.sources.warehouse import ensure_checkpoint_dir

DOMAINS = ("good", "poor", "toxic")
TARGETS = {"good": 0.9, "poor": 0.08, "toxic": 0.02}
# Labelled documents that train the classifier, and telling words kept for each domain.
SAMPLE, TELLING_WORDS, LEAST_DOCUMENTS = 5000, 24, 8
# Marks that split the shares of capitals and of symbols, and the counts of telling words, into classes.
SHARE_STEPS, COUNT_STEPS = (0.001, 0.01, 0.03, 0.1, 0.3), (0.5, 1.5, 3.5, 9.5)
# The search for rates ends when no domain is off by more than this share of all tokens.
TOLERANCE, MOST_STEPS = 1e-4, 30
# Keeps the scaled steps bounded when a domain has hardly any tokens.
RIDGE = 1e-4


def domain_of(quality: Column, toxic: Column) -> Column:
    return F.when(toxic == 1, "toxic").when(quality == 0, "poor").when(quality == 1, "good")


def telling_words(labelled: DataFrame) -> dict[str, list[str]]:
    """Words far more frequent among one domain's labelled documents than among the others."""
    words = labelled.select("domain", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))).alias("word"))
    counts = words.groupBy("word").pivot("domain", list(DOMAINS)).count().na.fill(0)
    sizes = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    found = {}
    for domain in DOMAINS:
        others = sum(n for d, n in sizes.items() if d != domain)
        inside = F.col(domain) / max(1, sizes.get(domain, 0))
        outside = (sum(F.col(d) for d in DOMAINS if d != domain) + 0.5) / (others + 1)
        best = counts.where((F.col(domain) >= LEAST_DOCUMENTS) & (inside > 4 * outside)).orderBy(
            F.desc(inside * F.log(inside / outside)), "word").limit(TELLING_WORDS)
        found[domain] = [r["word"] for r in best.collect()]
    return found


def _class(value: Column, steps: tuple[float, ...]) -> Column:
    return sum((F.when(value > s, 1).otherwise(0) for s in steps), F.lit(0))


def document_features(docs: DataFrame, words: dict[str, list[str]]) -> DataFrame:
    """doc_id, tokens and the classes of each document's features."""
    text = F.coalesce(F.col("text"), F.lit(""))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))
    telling = [F.regexp_count(text, F.lit(rf"(?i)(?<!\p{{L}})(?:{'|'.join(map(re.escape, w))})(?!\p{{L}})"))
               for w in words.values() if w]
    return docs.select("doc_id", F.regexp_count(text, F.lit(r"\S++")).cast("double").alias("tokens"), F.array(
        _class(share("[A-Z]"), SHARE_STEPS), _class(share(r"[#$%&*|!]"), SHARE_STEPS),
        *(_class(count, COUNT_STEPS) for count in telling)).alias("features"))


def domain_posteriors(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``posterior``, the probabilities of ``DOMAINS``: naive Bayes over the feature classes.

    Without labels each domain is equally likely.
    """
    counts = features.join(F.broadcast(labels), "doc_id").select(
        "domain", F.posexplode("features").alias("feature", "class")).groupBy("domain", "feature", "class").count().collect()
    seen = {(r["domain"], r["feature"], r["class"]): r["count"] for r in counts}
    sizes = {d: sum(n for (x, f, _), n in seen.items() if x == d and f == 0) for d in DOMAINS}
    width = 1 + max((f for _, f, _ in seen), default=-1)
    classes = 1 + max(len(SHARE_STEPS), len(COUNT_STEPS))

    def log_score(domain: str) -> Column:
        prior = math.log((sizes[domain] + 1) / (sum(sizes.values()) + len(DOMAINS)))
        return sum((F.get(F.array(*(F.lit(math.log((seen.get((domain, f, c), 0) + 0.5) / (
            sizes[domain] + 0.5 * classes))) for c in range(classes))), F.get("features", F.lit(f))) for f in range(width)), F.lit(prior))

    scored = features.select("*", F.array(*map(log_score, DOMAINS)).alias("scores")).select(
        "*", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    return scored.select("*", F.transform("odds", lambda o: F.round(o / total, 6)).alias("posterior")).drop("scores", "odds")


def _rate(posterior: Column, steps: list[list[float]]) -> Column:
    """The rate after the given gradient steps: each moves it and cuts it off at zero."""
    if not steps:
        return F.lit(1.0)
    pulls = F.array(*(F.array(*map(F.lit, step)) for step in steps))
    return F.aggregate(pulls, F.lit(1.0), lambda rate, pull: F.greatest(F.lit(0.0), rate - F.aggregate(
        F.zip_with(posterior, pull, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(posteriors: DataFrame, targets: dict[str, float]) -> Column:
    """The documents' rates as an expression over ``posterior``.

    Documents with equal posteriors get equal rates, so tokens are first summed by posterior.
    Each step is one aggregation of the domains' expected tokens over these sums. The expected
    total stays that of the input.
    """
    cells = posteriors.groupBy("posterior").agg(F.sum("tokens").alias("tokens")).coalesce(8).checkpoint()
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    weight = sum(targets.values())
    steps, places = [], range(len(DOMAINS))
    while total and len(steps) < MOST_STEPS:
        p = [F.get("posterior", F.lit(k)) for k in places]
        used = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0.0)
        sums = cells.select("tokens", "posterior", _rate(F.col("posterior"), steps).alias("rate")).agg(
            *(F.sum(F.col("tokens") * F.col("rate") * p[k]) for k in places),
            *(F.sum(used * p[k] * p[j]) for k in places for j in places)).first()
        gap = np.array(sums[:len(DOMAINS)]) / total - [targets[d] / weight for d in DOMAINS]
        if abs(gap).max() <= TOLERANCE:
            break
        # The gradient is scaled by the curvature over the documents in use.
        curvature = np.array(sums[len(DOMAINS):]).reshape(len(DOMAINS), -1) / total
        steps.append(np.linalg.solve(curvature + RIDGE * np.eye(len(DOMAINS)), gap).tolist())
    return _rate(F.col("posterior"), steps)


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """doc_id, tokens, the domains' probabilities and the rate at which to use each document.

    ``labels`` has doc_id, quality and toxic for some documents; at most ``SAMPLE`` of them train
    the classifier. A rate of 0 leaves a document out, 2 uses it twice. A null or empty text has
    no tokens and still gets the rate of its features. Repeated texts get equal rates. When the targets cannot be met, because no
    document has a wanted domain, the rates come as near as the steps allow.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = labels.select("doc_id", domain_of(F.col("quality"), F.col("toxic")).alias("domain")).where(
        "domain IS NOT NULL").join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).checkpoint()
    words = telling_words(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").checkpoint())
    posteriors = domain_posteriors(document_features(docs, words).checkpoint(), sample)
    rate = fit_rates(posteriors, targets)
    return posteriors.select("doc_id", F.col("tokens").cast("long").alias("tokens"), *(
        F.get("posterior", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(DOMAINS)), rate.alias("rate"))


def mixed_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The documents that belong to the mix, with all their columns and ``rate``, how often to use each.

    Documents with rate 0 are left out. A column ``rate`` that the documents have is replaced.
    """
    rates = mix_to_targets(docs, labels, targets).where("rate > 0").select(F.col("doc_id").alias("_rated"), "rate")
    docs = docs.drop("rate")
    return docs.join(rates, docs["doc_id"] == rates["_rated"]).select(*docs.columns, "rate")


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that mix all documents to the default targets."""
    return mix_to_targets(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))
