"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept. Its result is written as Parquet and
read again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.llm import contamination, language, line_chunks, mixing, near_duplicates
from ledgerkit.llm.tables import read_corpus_table
from ledgerkit.sources.warehouse import storage_root


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return language.keep_identified(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return line_chunks.drop_repeated_passages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_first_of_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return contamination.drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents of the training mix, each with the rate at which to use it."""
    return mixing.mixed_documents(docs, read_corpus_table(spark, sf_dir, "labels"))


STAGES = [
    ("language", identified_language),
    ("repeated_passages", without_repeated_passages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; stage results go to a new folder under the storage root."""
    docs, folder = read_corpus_table(spark, sf_dir, "documents"), f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
