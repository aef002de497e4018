"""Ranked lexical search by MaxScore with bounds on pairs of terms.

Documents are indexed in blocks. A block keeps, for each term, its postings and the highest
impact that the term has there. For pairs of terms that are asked for together it also keeps
the highest joint impact over the documents that hold both. A search adds up the bounds of an
item's pairs: a document can't score more on two terms than the pair's joint maximum, or than
one term's own if it holds only that one. This is tighter than the sum of the terms' maxima, so
more postings and blocks are skipped. Skipping is proven by the bounds, so the ranking is exact.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.tables import read_corpus_table, slices
from ledgerkit.sources.warehouse import storage_root

K = 50
# Text of the items that one index serves; more items make more indexes.
ITEM_BYTES = 8 << 20
# Text of the documents in a block.
BLOCK_BYTES = 8 << 20

# Bytes of a term are digits, letters and everything beyond ASCII; A-Z become a-z.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(_TERM_BYTES).split() if text else []


def _count_terms(codes: dict[bytes, int]):
    """One row per block: its documents, their lengths in terms, and postings of the terms in ``codes``."""
    def run(batches):
        for batch in slices(batches, "_bytes", BLOCK_BYTES):
            ids, lengths, found = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("_bytes").to_pylist()):
                terms = terms_of(text)
                if terms:
                    code = np.fromiter(map(codes.get, terms, repeat(-1)), np.int64, len(terms))
                    found.append(code[code >= 0] + len(ids) * len(codes))
                    ids.append(doc)
                    lengths.append(len(terms))
            if ids:
                posting, count = np.unique(np.concatenate(found), return_counts=True)
                doc, term = np.divmod(posting, max(len(codes), 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.list_(t)) for x, t in zip((ids, lengths, term, doc, count), _POSTINGS_TYPES)],
                    names=["ids", "lengths", "term", "doc", "tf"])
    return run


_POSTINGS_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
_POSTINGS = "ids array<long>, lengths array<long>, term array<int>, doc array<int>, tf array<long>"


def _index_block(ids, lengths, term, doc, tf, weights: np.ndarray, pairs: np.ndarray, n: int, total: int) -> dict:
    """Postings by term with their impacts, and each pair's highest joint impact (0 if no document has both)."""
    order = np.argsort(term, kind="stable")
    term, doc, tf = term[order], doc[order], tf[order]
    damping = 50 + 50 * lengths * n // total
    impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * damping[doc]))
    starts = np.searchsorted(term, np.arange(len(weights) + 1))
    joint, held = np.zeros(len(pairs), np.int64), np.zeros(len(ids), np.int64)
    present = np.diff(starts) > 0
    for p in np.flatnonzero(present[pairs[:, 0]] & present[pairs[:, 1]]) if len(pairs) else ():
        a, b = (slice(starts[t], starts[t + 1]) for t in pairs[p])
        held[doc[a]] = impact[a]
        other = held[doc[b]]
        joint[p] = np.where(other > 0, other + impact[b], 0).max()
        held[doc[a]] = 0
    return {"ids": ids, "starts": starts, "doc": doc, "impact": impact, "joint": joint}


_INDEX_TYPES = {"ids": pa.int64(), "starts": pa.int64(), "doc": pa.int32(), "impact": pa.int64(), "joint": pa.int64()}
_INDEX = "ids array<long>, starts array<long>, doc array<int>, impact array<long>, joint array<long>"


def _arrays(batch: pa.RecordBatch):
    """The rows of a batch of arrays as numpy arrays by column."""
    for i in range(batch.num_rows):
        yield {name: column[i].values.to_numpy() for name, column in zip(batch.schema.names, batch.columns)}


class Ranking:
    """The best k documents of one item so far; ties go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document needs at least this score to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
        best = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[best], scores[best]


def search_block(block: dict, groups: list[tuple[int, tuple[int, ...]]], ranking: Ranking) -> int:
    """Add the block's best documents for one item; returns how many postings were read.

    ``groups`` are the item's pairs of terms as (pair number, terms); the last may be one term alone.
    """
    starts, impact, doc = block["starts"], block["impact"], block["doc"]
    bounded = []
    for pair, terms in groups:
        highest = max(block["highest"][t] for t in terms)
        if highest:
            bounded.append((max(highest, int(block["joint"][pair]) if len(terms) == 2 else 0), terms))
    bounded.sort(reverse=True)
    # What the groups from each on can still add to a score.
    rest = [0]
    for bound, _ in reversed(bounded):
        rest.append(rest[-1] + bound)
    rest.reverse()
    scores, read, possible = np.zeros(len(block["ids"]), np.int64), 0, None
    for i, (_, terms) in enumerate(bounded):
        if possible is None and rest[i] < ranking.least:
            # No document that holds only the remaining terms can enter.
            possible = np.flatnonzero(scores)
        if possible is not None:
            possible = possible[scores[possible] + rest[i] >= ranking.least]
            if not len(possible):
                return read
        for t in terms:
            a, b = starts[t], starts[t + 1]
            scores[doc[a:b]] += impact[a:b]     # a term has one posting per document
            read += int(b - a)
    possible = np.flatnonzero(scores) if possible is None else possible
    possible = possible[scores[possible] >= ranking.least]
    if len(possible):
        ranking.add(block["ids"][possible], scores[possible])
    return read


def _search(items: list[list[tuple[int, tuple[int, ...]]]], k: int):
    """Search all blocks of a task in turn; what one block finds lets more of the next be skipped."""
    def run(batches):
        rankings = [Ranking(k) for _ in items]
        for batch in batches:
            for block in _arrays(batch):
                ends = block["starts"]
                block["highest"] = np.zeros(len(ends) - 1, np.int64)
                some = np.flatnonzero(np.diff(ends))
                if len(some):
                    block["highest"][some] = np.maximum.reduceat(block["impact"], ends[some])
                for groups, ranking in zip(items, rankings):
                    search_block(block, groups, ranking)
        sizes = [len(r.ids) for r in rankings]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(items)), sizes), pa.int64()),
                 pa.array(np.concatenate([r.ids for r in rankings])), pa.array(np.concatenate([r.scores for r in rankings]))],
                names=["item", "doc_id", "score"])
    return run


def _rank_pack(docs: DataFrame, items: list[tuple], k: int, folder: str) -> DataFrame:
    """item (its place in ``items``), doc_id and score of the best documents of each task."""
    spark = docs.sparkSession
    asked = [sorted(set(terms_of(text))) for _, text in items]
    codes = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    docs.mapInArrow(_count_terms(codes), _POSTINGS).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    n, total = postings.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    frequency = np.zeros(len(codes), np.int64)
    for row in postings.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        frequency[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * (n or 0) + 2) / (2 * int(f) + 1))) for f in frequency], np.int64)

    # Terms of like weight are paired, so that both matter to the joint maximum.
    pairs, groups = {}, []
    for terms in asked:
        ranked = sorted((codes[t] for t in terms), key=lambda c: (-weights[c], c))
        two = [tuple(ranked[i:i + 2]) for i in range(0, len(ranked), 2)]
        groups.append([(pairs.setdefault(g, len(pairs)) if len(g) == 2 else -1, g) for g in two])
    pair_terms = np.array(list(pairs), np.int64).reshape(-1, 2)

    def build(batches):
        for batch in batches:
            for block in _arrays(batch):
                index = _index_block(**block, weights=weights, pairs=pair_terms, n=n, total=total)
                yield pa.RecordBatch.from_arrays([pa.array([index[c]], pa.list_(t)) for c, t in _INDEX_TYPES.items()],
                                                 names=list(_INDEX_TYPES))

    postings.mapInArrow(build, _INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index").mapInArrow(_search(groups, k), "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The k best documents of each item: item_id, rank from 1, doc_id and score, ties to the smaller doc_id.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored. Terms
    are runs of digits, letters and non-ASCII characters, A-Z lower-cased. Each of an item's terms
    counts once; its score grows with its rarity and its share of the document. Null and empty
    texts have no terms: such documents match nothing, and such items return no rows, like items
    that match no document. Texts of items with the same id count as one item. Repeated documents
    are ranked one by one.

    Items travel to the tasks in packs of at most ``ITEM_BYTES`` of text (one item at least), and
    each pack has an index of its own terms.
    """
    spark, folder = docs.sparkSession, f"{storage_root(docs.sparkSession)}/corpus/{uuid.uuid4().hex}"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("_bytes"))
    items = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    packs, found = size // ITEM_BYTES + 1, []
    for pack in range(packs):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(packs)) == pack).collect()
        rows = [(r["item_id"], bytes(r["text"])) for r in rows if terms_of(r["text"])]
        if rows:
            names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(rows)],
                                          f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            found.append(_rank_pack(docs, rows, k, f"{folder}/{pack}").join(names, "item").drop("item"))
    if not found:
        return items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                     F.lit(0).cast("long").alias("score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item."""
    return search(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
