"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Under each permutation both the smallest and the
largest shingle are kept, so a signature needs half the hash evaluations. Bands of the
signature bring similar documents together; links are then confirmed on the full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.hashing import mixed, powers, word_hashes, BASE
from ledgerkit.llm.tables import read_corpus_table, slices
from ledgerkit.operators.components import connected_components
from ledgerkit.sources.warehouse import ensure_checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 80
# 46 bands of 6 values miss a pair at a similarity of 0.8 once in a million times.
BANDS, ROWS = 46, 6
PERMUTATIONS = BANDS * ROWS // 2
_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    hashes, bounds = word_hashes(texts)
    factors = powers(BASE, words)
    rolled = sum((hashes[i:len(hashes) - words + 1 + i] * factors[i] for i in range(words)), np.zeros(
        max(0, len(hashes) - words + 1), np.uint64)) if len(hashes) >= words else hashes[:0]
    rolled = mixed(rolled)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= words:
            sets.append(np.unique(rolled[start:end - words + 1]))
        else:
            sets.append(mixed((hashes[start:end] * factors[:end - start]).sum(keepdims=True) + np.uint64(end - start))
                        if end > start else hashes[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Band keys of each non-empty set: one row per set."""
    joined = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    values = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for i, factor in enumerate(_MULTIPLIERS):
        shuffled = joined * factor
        shuffled ^= shuffled >> np.uint64(32)
        values[:, 2 * i] = np.minimum.reduceat(shuffled, starts)
        values[:, 2 * i + 1] = np.maximum.reduceat(shuffled, starts)
    keys = (values.reshape(len(sets), BANDS, ROWS) * powers(BASE, ROWS)).sum(axis=2, dtype=np.uint64)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


# Documents of a group, and their shingles, that one task compares with as many others; a larger
# group is dealt into several blocks. So a task's memory doesn't depend on how long its texts are.
CHUNK, CHUNK_SHINGLES = 1024, 1 << 20


def describe(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, number of shingles, digest of the set and band keys; the last two are null for an empty set."""
    def run(batches):
        for batch in slices(batches, "_bytes"):
            sets = shingle_sets(batch.column("_bytes").to_pylist(), words)
            full = [s for s in sets if len(s)]
            keys = iter(signatures(full).tolist() if full else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.md5(s).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bands"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("_bytes"))
    return source.mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """Groups of sets that may be linked: node, component.

    Each set is tied to the smallest id in its band, which needs no pairs within a band. One
    common band is enough, since the smallest ids of two similar sets' bands can all differ.
    Chance meetings may chain groups together; the comparison of the full sets parts them.
    """
    keys = sets.select("doc_id", F.posexplode("bands").alias("band", "key"))
    first = keys.groupBy("band", "key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    ties = keys.join(first.drop("n"), ["band", "key"]).where("doc_id > first")
    return connected_components(ties, "doc_id", "first")


def block_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the block's similar sets: each to the smallest id of its part.

    One pass over the block compares a set with all others. Sets in the largest part need no
    pass, since every missing link would have an end outside it.
    """
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    part, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        outside = waiting & (part != np.bincount(part).argmax())
        if not outside.any():
            break
        i = int(np.argmax(outside))
        waiting[i] = False
        present = np.zeros(codes.max() + 1, np.int64)
        present[codes[starts[i]:starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(present[codes], starts)
        linked = np.unique(part[100 * shared >= percent * (sizes + sizes[i] - shared)])
        part[np.isin(part, linked)] = linked[0]
    smallest = {p: min(ids[j] for j in np.flatnonzero(part == p)) for p in np.unique(part)}
    return [(ids[j], smallest[p]) for j, p in enumerate(part) if ids[j] != smallest[p]]


def _confirmed(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each block of ``members`` (doc_id, group, block), from the whole texts."""
    def run(block: pa.Table) -> pa.Table:
        sets = shingle_sets(block.column("_bytes").to_pylist(), words)
        found = block_links(block.column("doc_id").to_pylist(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("_bytes"))
    return members.join(texts, "doc_id").groupBy("group", "block").applyInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when the shared part of their shingle sets is at least ``percent`` of
    both together; component_id is the smallest doc_id reachable over links, and that document
    is kept. Words are separated by white space, A-Z count as a-z. Fewer words than a shingle
    make one shingle; a text without words, or null, is linked with nothing. Repeated texts
    join their first copy without being compared. Other columns are ignored.

    A group beyond ``CHUNK`` documents or ``CHUNK_SHINGLES`` is compared in blocks: neighbouring chunks first, then
    whatever is still outside the group's largest part against all chunks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = describe(docs, words).checkpoint()
    first = described.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands"), F.min("n_shingles").alias("n_shingles"))
    groups = candidate_groups(first).withColumnsRenamed({"node": "doc_id", "component": "group"})
    chunks = groups.join(first.select("doc_id", "n_shingles"), "doc_id").groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / CHUNK, F.sum("n_shingles") / CHUNK_SHINGLES)).cast("int").alias("chunks"))
    members = groups.join(chunks, "group").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int")).checkpoint()
    pairs = F.array_distinct(F.array("chunk", F.pmod(F.col("chunk") + 1, "chunks")))
    links = _confirmed(members.select("doc_id", "group", F.explode(pairs.cast("array<string>")).alias("block")),
                       docs, words, percent).checkpoint()
    large = members.where("chunks > 2")
    if not large.isEmpty():
        parts = connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "part"})
        large = large.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
        main = large.groupBy("group", "part").count().groupBy("group").agg(F.max_by("part", "count").alias("main"))
        rest = large.join(main, "group").where("part != main")
        every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
        block = F.concat_ws("-", "of", "against").alias("block")
        blocks = rest.select("group", F.col("chunk").alias("of")).distinct()
        links = links.unionAll(_confirmed(
            rest.select("doc_id", "group", F.col("chunk").alias("of"), every.alias("against")).select("doc_id", "group", block)
            .unionAll(large.join(blocks, "group").select("doc_id", "group", F.col("chunk").alias("against"), "of")
                      .select("doc_id", "group", block)).distinct(), docs, words, percent))
    components = connected_components(links).withColumnsRenamed({"node": "first", "component": "component_id"})
    by_digest = first.select("digest", F.col("doc_id").alias("first")).join(components, "first", "left").select(
        "digest", F.coalesce("component_id", "first").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.drop("bands").join(by_digest, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def keep_first_of_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that a near duplicate with a smaller doc_id stands for."""
    gone = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by shared pairs of words."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"), words=2)
