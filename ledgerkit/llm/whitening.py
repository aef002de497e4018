"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed. Starting from a few random
directions V, the products XV and X'U alternate; each new direction is made orthogonal to all
earlier ones on both sides. In these directions X is a small band matrix, whose singular values
and vectors give the principal components and the deviations along them. Directions are taken
in blocks, so that equal deviations are found too and few passes over the rows are needed.

The left directions have a number for every row. They are kept as U = XW with a small W, and
made anew from the rows in each pass, so a lost executor costs only its share of one pass.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.tables import read_corpus_table, single_thread
from ledgerkit.sources.warehouse import storage_root

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
# Stop when the components' error, relative to the largest deviation, is below this.
TOLERANCE = 1e-13
# Directions with less than this share of the largest variance count as having none.
LEAST_VARIANCE = 1e-13
# Larger entries count as this large, so that scaled ones stay within 64 bits.
LARGEST = 2.0 ** 40


def _pack(batches):
    """Rows of one block as a matrix of scaled integers."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            scaled = np.floor(SCALE * np.clip(values, -LARGEST, LARGEST)).astype(np.int64) + SHIFT
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([scaled.tobytes()], pa.binary())],
                names=["ids", "x"])


def scaled_blocks(vectors: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int]:
    """Store the vectors as blocks of integers floor(SCALE * x) + SHIFT; also returns their length.

    Null vectors and those that hold null, NaN or infinity are left out. If lengths differ, only
    the most common one stays (of equally common ones the longest). Repeated rows all count.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where((F.size(vector_column) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    path = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}/vectors"
    usable.where(F.size("vector") == size).mapInArrow(_pack, "ids array<long>, x binary").write.parquet(path)
    return spark.read.parquet(path), size


def _matrices(batches, size: int):
    for batch in batches:
        for ids, x in zip(batch.column("ids"), batch.column("x")):
            yield ids.values, np.frombuffer(x.as_buffer(), np.int64).reshape(-1, size)


def _total(blocks: DataFrame, size: int, part, kind: str = "double") -> np.ndarray:
    """Sum of ``part(block)`` over all blocks; arrays of one small shape, added up by Spark."""
    def run(batches):
        single_thread()
        total = None
        for _, x in _matrices(batches, size):
            total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["values"])

    sums = blocks.mapInArrow(run, f"values array<{kind}>").select(F.posexplode("values")).groupBy("pos").agg(F.sum("col").alias("s"))
    return np.array([r["s"] for r in sorted(sums.collect())])


def bidiagonalise(product, size: int, wanted: int, total: float) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors (columns) and singular values of a matrix X with ``size`` columns.

    ``product(W)`` returns X'(XW), and ``total`` is the sum of X's squares. Fewer than ``wanted``
    are returned if X has a lower rank.
    """
    new = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(wanted, size))))[0]
    right, left, images = new[:, :0], new[:, :0], new[:, :0]
    while True:
        right, w = np.hstack((right, new)), new
        for first in (True, False):             # the second time removes what rounding left over
            image = product(w)
            overlap = left.T @ image            # U'XW: the part along earlier left directions
            w, image = w - left @ overlap, image - images @ overlap
            gram = w.T @ image
            length, mix = np.linalg.eigh((gram + gram.T) / 2)
            kept = length > (LEAST_VARIANCE * total if first else 0)
            mix = mix[:, kept] / np.sqrt(length[kept])
            w, image = w @ mix, image @ mix
            if not kept.any():
                break
        left, images = np.hstack((left, w)), np.hstack((images, image))
        rest = image - right @ (right.T @ image)
        rest -= right @ (right.T @ rest)
        a, sigma, b = np.linalg.svd(images.T @ right, full_matrices=False)
        error = np.linalg.norm(images @ a - right @ (b.T * sigma), axis=0)[:wanted]
        directions, length, _ = np.linalg.svd(rest, full_matrices=False)
        new = directions[:, length > TOLERANCE * sigma[0]][:, :size - right.shape[1]]
        if not new.shape[1] or error.max() <= TOLERANCE * sigma[0]:
            kept = sigma[:wanted] ** 2 > LEAST_VARIANCE * total
            return (right @ b.T)[:, :wanted][:, kept], sigma[:wanted][kept]


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum of (n * x - sum)^2 of each row; None if it exceeds 64 bits."""
    if len(x) and x.shape[1] * float(np.abs(n * x.astype(np.float64) - sums).max()) ** 2 < 2.0 ** 62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v < 2 ** 63 else None for v in exact]


_OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and principal component, with the whitened value.

    Returns vec_id, component (from 1, by falling variance), n (vectors fitted), deviation (sum over
    dimensions of (n * x - sum)^2, null beyond 64 bits), whitened, explained (share of the total
    variance) and identity_error (how far the whitened values' covariance is from the identity).
    Vectors are scaled and chosen as ``scaled_blocks`` says. Components without variance are left
    out: an empty table, a single vector or equal vectors give no rows.
    """
    spark = vectors.sparkSession
    blocks, size = scaled_blocks(vectors, id_column, vector_column)
    counts = _total(blocks, size, lambda x: np.append(x.sum(axis=0), len(x)), "long") if size else np.zeros(1)
    sums, n = counts[:-1], int(counts[-1])
    mean = sums / max(n, 1)
    total = float(_total(blocks, size, lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) if n else 0.0
    if not total:
        return spark.createDataFrame([], _OUTPUT)

    def product(w: np.ndarray) -> np.ndarray:
        def part(x):
            rows = x - mean
            return rows.T @ (rows @ w)
        return _total(blocks, size, part).reshape(w.shape)

    axes, sigma = bidiagonalise(product, size, components, total)
    k, scaled_axes = len(sigma), axes / (sigma / np.sqrt(n))
    explained = (sigma ** 2 / total).tolist()

    def moments(x):
        z = (x - mean) @ scaled_axes
        return np.vstack((z.T @ z, z.sum(axis=0)))

    found = _total(blocks, size, moments).reshape(k + 1, k) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(k)).max())

    def run(batches):
        single_thread()
        for ids, x in _matrices(batches, size):
            rows = len(x)
            each = lambda values, kind: pa.array(values, kind).take(pa.array(np.repeat(np.arange(rows), k)))
            yield pa.RecordBatch.from_arrays([
                each(ids, pa.int64()), pa.array(np.tile(np.arange(1, k + 1), rows), pa.int32()),
                pa.array(np.full(rows * k, n), pa.int64()), each(_deviations(x, n, sums), pa.int64()),
                pa.array(((x - mean) @ scaled_axes).ravel()), pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * k, error))], names=[c.split()[0] for c in _OUTPUT.split(", ")])

    return blocks.mapInArrow(run, _OUTPUT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings on their leading components."""
    return whiten(read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
