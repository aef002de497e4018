"""Removal of word sequences that an earlier document has too, with a count-min prefilter.

A window is a run of consecutive words of one document. Each bucket of documents makes a
count-min sketch of its windows; the merged sketches never count a window too low. So only
windows with a merged count of two or more can repeat, and only these are grouped exactly. No
repeated window is lost, and most others are never shuffled.

Sketches are sparse and split by cell range, so the merged sketch grows with the corpus without
any task or broadcast holding all of it. Words and windows are compared by hashes; a window's
has 96 bits, so that different ones are not taken for equal even among trillions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.hashing import BASE, INVERSE, mixed, powers, prefix_hashes, range_hashes
from ledgerkit.llm.tables import read_corpus_table

WINDOW = 13
# Text of the documents in a bucket, and text whose windows share a range of sketch cells.
BUCKET_BYTES, RANGE_BYTES = 4 << 20, 24 << 20
# Cells of a range, as a power of two. Two rows of cells; a window's count is the smaller one.
CELL_BITS = 25
ROWS = (np.uint64(0), np.uint64(0xD6E8FEB86659FD93))


def _packed(increasing: np.ndarray) -> bytes:
    """Numbers in rising order as steps, by byte rank: small steps leave zeros, which shuffles compress."""
    steps = np.diff(increasing.astype(np.int64), prepend=0)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.int64).ravel())


def _ordered(texts: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a bucket, always in the same order."""
    rows = sorted(zip(texts["doc_id"].to_pylist(), (t or b"" for t in texts["_bytes"].to_pylist())))
    return np.array([i for i, _ in rows], np.int64), [t for _, t in rows]


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    hashes, counts, held, size = [], [], [], 0
    for i, text in enumerate(texts):
        held.append(text)
        size += len(text) + 1
        if size >= 1 << 20 or i == len(texts) - 1:
            data = np.frombuffer(b" ".join(held) + b" ", np.uint8)
            blank = (data == 32) | ((data >= 9) & (data <= 13))
            edges = np.flatnonzero(np.diff(np.concatenate(([True], blank)).astype(np.int8)))
            starts, ends = edges[::2], edges[1::2]
            hashes.append(mixed(range_hashes(prefix_hashes(data), starts, ends)))
            text_ends = np.cumsum([len(t) + 1 for t in held])
            counts.append(np.diff(np.searchsorted(starts, text_ends), prepend=0))
            held, size = [], 0
    return np.concatenate(hashes), np.concatenate(counts)


def _sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    prefix = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=prefix[1:])
    return mixed((prefix[size:] - prefix[:-size]) * powers(INVERSE, len(words))[:len(words) - size + 1])


def _windows(texts: list[bytes], window: int):
    """Start (word number in the bucket), document number and two hashes of each window."""
    words, counts = _word_hashes(texts)
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    doc = np.repeat(np.arange(len(counts)), counts)
    start = np.flatnonzero(doc[:len(doc) - window + 1] == doc[window - 1:])
    first = _sequence_hashes(words, window)[start]
    second = (_sequence_hashes(mixed(words ^ BASE), window)[start] >> np.uint64(32)).astype(np.uint32)
    return start, doc[start], first, second


def _cells(first: np.ndarray, row: int, ranges: int, bits: int) -> np.ndarray:
    """Each window's cell in a row of the sketch; what is above ``bits`` gives its range."""
    h = mixed(first ^ ROWS[row]) if row else first
    part = (h >> np.uint64(bits)) % np.uint64(ranges) + np.uint64(row * ranges)
    return ((part << np.uint64(bits)) | (h & np.uint64((1 << bits) - 1))).astype(np.int64)


def _by_range(cells: np.ndarray, bits: int):
    """Split cells in rising order into (range, cells within it)."""
    part = cells >> bits
    edges = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(cells)]))
    for a, b in zip(edges[:-1], edges[1:]):
        if a < b:
            yield int(part[a]), cells[a:b] & ((1 << bits) - 1)


_CELLS = pa.schema([("range", pa.int64()), ("bucket", pa.int64()), ("cells", pa.binary())])


def _sketch(window: int, ranges: int, bits: int):
    """A bucket's sketch: the cells that its windows hit, twice if they hit one more than once."""
    def run(key, table):
        _, _, first, _ = _windows(_ordered(table)[1], window)
        rows = []
        for row in range(len(ROWS)):
            cells = np.sort(_cells(first, row, ranges, bits))
            third = np.concatenate((np.zeros(min(2, len(cells)), bool), cells[2:] == cells[:-2]))
            rows += [(part, key[0].as_py(), _packed(c)) for part, c in _by_range(cells[~third], bits)]
        return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _CELLS)] if rows else
                                    [pa.array([], t.type) for t in _CELLS], schema=_CELLS)
    return run


def _merge_sketches(bits: int):
    """Add up one range of all sketches and tell each bucket which of its cells count two or more."""
    def run(table):
        counts = np.zeros(1 << bits, np.uint8)
        for data in table["cells"]:
            cells = _unpacked(data.as_buffer())
            again = cells[1:][cells[1:] == cells[:-1]]
            counts[cells] = np.minimum(counts[cells] + 1, 2)
            counts[again] = 2
        repeated = []
        for data in table["cells"]:
            cells = _unpacked(data.as_buffer())
            repeated.append(_packed(np.unique(cells[counts[cells] == 2])))
        return pa.Table.from_arrays([table["range"], table["bucket"], pa.array(repeated, pa.binary())], schema=_CELLS)
    return run


_CANDIDATES = pa.schema([("part", pa.int64()), ("bucket", pa.int64()), ("starts", pa.binary()), ("docs", pa.binary()),
                         ("first", pa.binary()), ("second", pa.binary())])


def _candidates(window: int, ranges: int, bits: int):
    """Windows of a bucket whose estimated count is two or more, for exact grouping.

    A window that a smaller document of the bucket has too is settled here. Such starts travel in
    a row without hashes. So a group has windows of one document per bucket at most.
    """
    def run(key, repeated, texts):
        ids, texts = _ordered(texts)
        start, doc, first, second = _windows(texts, window)
        counted = {r: _unpacked(c.as_buffer()) for r, c in zip(repeated["range"].to_pylist(), repeated["cells"])}
        for row in range(len(ROWS)):
            known = np.concatenate([np.zeros(0, np.int64), *(counted[r] + (r << bits) for r in sorted(counted)
                                                             if r // ranges == row)])
            cells = _cells(first, row, ranges, bits)
            at = np.searchsorted(known, cells)
            some = np.flatnonzero(at < len(known))
            some = some[known[at[some]] == cells[some]]
            start, doc, first, second = start[some], doc[some], first[some], second[some]
        order = np.lexsort((second, first))
        new = np.concatenate((np.ones(min(1, len(order)), bool), (first[order][1:] != first[order][:-1])
                              | (second[order][1:] != second[order][:-1])))
        earliest = np.empty(len(order), np.int64)
        earliest[order] = ids[doc[order[new]]][np.cumsum(new) - 1]
        settled = ids[doc] > earliest
        bucket = key[0].as_py()
        rows = [(bucket % ranges, bucket, _packed(start[settled]), None, None, None)]
        part = (first % np.uint64(ranges)).astype(np.int64)
        for p in np.unique(part[~settled]):
            at = np.flatnonzero(~settled & (part == p))
            rows.append((int(p), bucket, _packed(start[at]), _packed(ids[doc[at]]), first[at].tobytes(), second[at].tobytes()))
        return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _CANDIDATES)], schema=_CANDIDATES)
    return run


_REPEATED = pa.schema([("bucket", pa.int64()), ("starts", pa.binary())])


def _group_exactly(table):
    """Tell each bucket which of its windows a smaller document has too."""
    rows = table.select(["bucket", "starts", "docs", "first", "second"]).to_pylist()
    found = [(r["bucket"], r["starts"]) for r in rows if r["first"] is None]
    rows = [r for r in rows if r["first"] is not None]
    if rows:
        first = np.concatenate([np.frombuffer(r["first"], np.uint64) for r in rows])
        second = np.concatenate([np.frombuffer(r["second"], np.uint32) for r in rows])
        doc = np.concatenate([_unpacked(r["docs"]) for r in rows])
        order = np.lexsort((doc, second, first))
        new = np.concatenate(([True], (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])))
        repeated = np.empty(len(order), bool)
        repeated[order] = doc[order] > doc[order[new]][np.cumsum(new) - 1]
        ends = np.cumsum([len(r["first"]) // 8 for r in rows])
        for r, part in zip(rows, np.split(repeated, ends[:-1])):
            if part.any():
                found.append((r["bucket"], _packed(_unpacked(r["starts"])[part])))
    return pa.Table.from_arrays([pa.array([b for b, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())],
                                schema=_REPEATED)


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])


def _remove(window: int):
    def run(repeated, texts):
        ids, texts = _ordered(texts)
        words = [t.split() for t in texts]      # splits at spaces, tabs and line breaks
        ends = np.cumsum([len(w) for w in words])
        change = np.zeros(int(ends[-1]) + 1, np.int64)
        for data in repeated["starts"]:
            starts = _unpacked(data.as_buffer())
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
        gone = np.cumsum(change) > 0
        removed, kept = [], []
        for own, end in zip(words, ends.tolist()):
            hit = gone[end - len(own):end]
            removed.append(int(hit.sum()))
            kept.append(b" ".join([w for w, h in zip(own, hit.tolist()) if not h] if removed[-1] else own))
        return pa.Table.from_arrays([pa.array(ids), pa.array([len(w) for w in words], pa.int64()),
                                     pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], schema=_KEPT)
    return run


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW, cell_bits: int = CELL_BITS) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words of each whole text, joined by single spaces.

    A word goes if a window around it also starts in a document with a smaller doc_id. Windows are
    judged on the input. Words are separated by spaces, tabs and line breaks. Null and empty texts
    have no words; texts shorter than a window stay whole. Rows with the same doc_id are one
    document's as far as comparison goes, so none of them loses words to another. A document must
    fit a task, whatever its length. Other columns are ignored. Fewer cells (2 ** ``cell_bits`` in a
    range) make more windows travel, but change no result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, ranges = size // BUCKET_BYTES + 1, size // RANGE_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("_bytes"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket")).groupBy("bucket")
    repeated = texts.applyInArrow(_sketch(window, ranges, cell_bits), "range long, bucket long, cells binary").groupBy(
        "range").applyInArrow(_merge_sketches(cell_bits), "range long, bucket long, cells binary")
    found = repeated.groupBy("bucket").cogroup(texts).applyInArrow(
        _candidates(window, ranges, cell_bits), "part long, bucket long, starts binary, docs binary, first binary, second binary")
    found = found.groupBy("part").applyInArrow(_group_exactly, "bucket long, starts binary")
    return found.groupBy("bucket").cogroup(texts).applyInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, kept binary")


def document_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated word windows from all documents; kept texts are given by their digest."""
    return remove_repeated_windows(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
