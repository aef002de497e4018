"""Reading the corpus tables and small helpers shared by the operators."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

# A batch of whole documents is held in memory by a Python worker, next to its hashes.
BATCH_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def slices(batches, column: str, limit: int = BATCH_BYTES):
    """Cut Arrow batches into runs of rows whose ``column`` (binary) holds about ``limit`` bytes.

    Work on a slice needs memory in proportion to its bytes, whatever the batch size. A single
    longer value is a slice of its own.
    """
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        start = held = 0
        for i, size in enumerate(pa.compute.binary_length(values).to_pylist()):
            size = size or 0
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def single_thread() -> None:
    """Keep numerical libraries to the one core that Spark gives a task."""
    for name in ("OMP_NUM_THREADS", "OPENBLAS_NUM_THREADS", "MKL_NUM_THREADS"):
        os.environ.setdefault(name, "1")
