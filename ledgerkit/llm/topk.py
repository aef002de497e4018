"""Exact top-k search by inner product over an impact-ordered index.

Each component of a vector is a posting whose impact is its quantised size. Blocks of vectors
keep their postings in segments of equal impact. A search adds up segments from the highest
impact down, for many queries at once. What the open segments can still add to a score is
bounded by the lengths of the query and of the vector's unread part. Once this proves that
few vectors can reach a query's best k, the search stops and scores these exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.tables import read_corpus_table

K = 5
SCALE = 256
# Vectors in a block of the index, and queries that search it together.
BLOCK, PACK = 2048, 512
# Blocks stand on so many shelves and a group holds so many packs. Each pack is copied once per shelf and
# each block once per group, however many blocks and packs there are.
SHELVES, GROUP = 64, 128
# Width of an impact level, in scaled units.
LEVEL = 24


def scaled_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int = SCALE) -> DataFrame:
    """Integer vectors floor(scale * x); those that are null, empty or hold null, NaN or infinity are left out."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector_column) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")).alias("v"))


def _packed(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Deal the vectors of each dimension into so many rows; the hash makes these equally large."""
    return (vectors.groupBy(F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(rows)).alias(f"{prefix}_part"))
            .agg(F.collect_list("id").alias(f"{prefix}_ids"), F.flatten(F.collect_list("v")).alias(f"{prefix}_values")))


def _segments(batches):
    """Order each block's postings by impact level and note the length of what each level leaves unread."""
    for batch in batches:
        for row in batch.to_pylist():
            v = np.array(row["block_values"], dtype=np.int64).reshape(len(row["block_ids"]), -1)
            size = np.abs(v).ravel()
            order = np.argsort(-(size // LEVEL), kind="stable")
            levels, starts = np.unique(-(size[order] // LEVEL), return_index=True)
            unread, rest = (v.astype(np.float64) ** 2), []
            for start, end in zip(starts, [*starts[1:], len(order)]):
                unread.reshape(-1)[order[start:end]] = 0
                rest.append(np.sqrt(unread.sum(axis=1)))
            yield pa.RecordBatch.from_pylist([{
                "dim": row["dim"], "block": row["block_part"], "ids": row["block_ids"],
                "postings": order.astype(np.int32).tobytes(), "impacts": v.ravel()[order].tobytes(),
                "starts": starts.astype(np.int64).tobytes(), "rest": np.array(rest).tobytes()}],
                schema=_ARROW_INDEX)


_ARROW_INDEX = pa.schema([("dim", pa.int32()), ("block", pa.int64()), ("ids", pa.list_(pa.int64())),
                          *((n, pa.binary()) for n in ("postings", "impacts", "starts", "rest"))])
_INDEX = "dim int, block long, ids array<long>, postings binary, impacts binary, starts binary, rest binary"


def build_index(vectors: DataFrame, blocks: int) -> DataFrame:
    """Index of ``scaled_vectors``: so many rows, each a block with its postings ordered by impact."""
    return _packed(vectors, blocks, "block").mapInArrow(_segments, _INDEX)


def _search_block(block: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's best k in the block."""
    ids, dim = np.array(block["ids"], dtype=np.int64), block["dim"]
    queries = np.array(block["query_values"], dtype=np.int64).reshape(-1, dim)
    query_ids = np.array(block["query_ids"], dtype=np.int64)
    postings, impacts = np.frombuffer(block["postings"], np.int32), np.frombuffer(block["impacts"], np.int64)
    starts = np.frombuffer(block["starts"], np.int64)
    rest = np.frombuffer(block["rest"], np.float64).reshape(len(starts), len(ids))
    k = min(k, len(ids))
    weights = queries.astype(np.float64)
    # Sums of doubles may be off by rounding; the slack keeps the bounds safe.
    reach = np.sqrt((weights ** 2).sum(axis=1))[:, None] * (1 + 1e-6)
    sums = np.zeros((len(queries), len(ids)))
    own = query_ids[:, None] == ids[None, :]
    for level, (start, end) in enumerate(zip(starts, [*starts[1:], len(postings)])):
        segment = np.zeros(len(ids) * dim)
        segment[postings[start:end]] = impacts[start:end]
        sums += weights @ segment.reshape(-1, dim).T
        open_part = reach * (rest[level] + 1e-6 * rest[0].max() + 1e-3)
        low = np.where(own, -np.inf, sums - open_part)
        safe = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k]
        possible = (sums + open_part >= safe[:, None]) & ~own
        if possible.sum() <= 4 * k * len(queries):
            break
    q, v = np.nonzero(possible)
    vectors = np.zeros(len(ids) * dim, dtype=np.int64)
    vectors[postings] = impacts
    vectors = vectors.reshape(-1, dim)
    scores = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 65536]], vectors[v[i:i + 65536]])
                             for i in range(0, len(q), 65536)] or [np.zeros(0, np.int64)])
    order = np.lexsort((ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    best = rank < k
    return query_ids[q[best]], ids[v[best]], scores[best]


def search(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The k best vectors of each query by exact integer inner product, other than itself.

    Both tables are ``scaled_vectors``. Returns query_id, rank from 1, vec_id and score; ties
    go to the smaller id. Repeated vectors are ranked one by one. A query meets only vectors of its own dimension. With fewer than k
    candidates it returns all; with none, or over empty tables, no rows. Groups of query packs are
    joined to shelves of index blocks, so no task holds all vectors or more than a group of queries.
    """
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                found = _search_block(batch.slice(i, 1).to_pylist()[0], k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found],
                                                 names=["query_id", "vec_id", "score"])

    blocks, packs = (max(1, -(-df.count() // per_row)) for df, per_row in ((vectors, BLOCK), (queries, PACK)))
    shelves, groups = min(blocks, SHELVES), -(-packs // GROUP)
    index = build_index(vectors, blocks).withColumns({
        "shelf": F.col("block") % shelves, "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    packed = _packed(queries, packs, "query").withColumns({
        "group": F.col("query_part") % groups, "shelf": F.explode(F.sequence(F.lit(0), F.lit(shelves - 1)))})
    # Spark sizes the packs before they are copied and would broadcast them, with all copies, through its driver.
    found = index.join(packed.hint("merge"), ["dim", "shelf", "group"]).mapInArrow(
        run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every 50th embedding among all embeddings."""
    vectors = scaled_vectors(read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return search(vectors, vectors.where("id % 50 = 0"))
