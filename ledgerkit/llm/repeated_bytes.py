"""Exact removal of long repeated byte strings with a hash-compared suffix sort.

A string of ``LENGTH`` bytes is a window. In each window the smallest hashed k-gram is its
anchor, so equal windows have equal anchors at equal places. The windows around one anchor
overlap and form a fragment. Fragments that are equal as a whole are settled by their anchors' and
contents' hashes, 128 bits together.
The others with a common anchor are sorted by the suffixes that start at the anchor: prefix
hashes and binary search give the common extension of two suffixes, so a comparison in the
mergesort takes logarithmic time. Neighbours' common extensions then tell which windows
repeat, and these are compared byte by byte.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.hashing import mixed, prefix_hashes, range_hashes
from ledgerkit.llm.tables import read_corpus_table, slices
from ledgerkit.sources.warehouse import ensure_checkpoint_dir

LENGTH = 100
GRAM = 20
SPREAD = LENGTH - GRAM + 1


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each window of ``data`` as a position, the k-grams' hashes, and the prefix hashes.

    Of equal hashes the last in the window counts, so equal windows have equal anchors.
    """
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = mixed(range_hashes(prefix, at, at + GRAM))
    best, size = at, 1
    while size < SPREAD:
        step = min(size, SPREAD - size)
        left, right = best[:len(best) - step], best[step:]
        best = np.where(grams[right] <= grams[left], right, left)
        size += step
    return best, grams, prefix


def fragments(ids, texts: list[bytes | None]) -> list[np.ndarray]:
    """Anchor hash, content hash, doc_id, start of the first window, windows, anchor's place."""
    data = np.frombuffer(b"".join(t or b"" for t in texts), np.uint8)
    ends = np.cumsum([len(t or b"") for t in texts])
    if len(data) < LENGTH:
        return [np.zeros(0, np.int64)] * 6
    best, grams, prefix = _anchors(data)
    start = np.arange(len(best))
    doc = np.searchsorted(ends, start, side="right")
    inside = start + LENGTH <= ends[np.minimum(doc, len(ends) - 1)]
    new = inside & np.concatenate(([True], (best[1:] != best[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]))
    first = np.flatnonzero(new)
    count = np.add.reduceat(inside, first) if len(first) else first
    content = mixed(range_hashes(prefix, first, first + count + LENGTH - 1) + count.astype(np.uint64))
    doc = doc[first]
    begin = np.concatenate(([0], ends))[doc]
    return [grams[best[first]].view(np.int64), content.view(np.int64), np.asarray(ids, np.int64)[doc],
            first - begin, count, best[first] - first]


_FRAGMENT = ["anchor", "content", "doc_id", "start", "windows", "place"]
_FRAGMENT_TYPES = "anchor long, content long, doc_id long, start int, windows int, place int"


def settle_copies(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Mark fragments that an earlier one of the same batch equals, by place -1.

    They need no further comparison, so their documents take the place of their anchors: of a passage
    that very many documents share, one fragment per batch goes to the task of its anchor. They also
    need no content hash, which saves space in the shuffle.
    """
    anchor, content, doc, start, windows, place = columns
    order = np.lexsort((start, doc, content, anchor))
    copy = np.zeros(len(order), bool)
    copy[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
    return [np.where(copy, doc, anchor), np.where(copy, 0, content), doc, start, windows, np.where(copy, -1, place)]


def _find_fragments(batches):
    for batch in slices(batches, "_bytes"):
        columns = settle_copies(fragments(batch.column("doc_id").to_numpy(), batch.column("_bytes").to_pylist()))
        types = [pa.int64()] * 3 + [pa.int32()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types)], names=_FRAGMENT)


def _common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Length of the longest common start of the suffixes at a and b, up to ``limit``."""
    low, high = np.zeros(len(a), np.int64), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = range_hashes(prefix, a, a + middle) == range_hashes(prefix, b, b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, group: np.ndarray, at: np.ndarray, end: np.ndarray):
    """Mergesort the suffixes data[at:end] within each run of equal ``group``.

    Returns the order, and each suffix's common extension with the one before it (0 at a
    group's first). Runs of all groups merge at once: each suffix finds its place in the run
    beside its own by binary search.
    """
    count = len(at)
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.concatenate((first, [count])))
    begin, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    order, local, width = np.arange(count), np.arange(count) - np.repeat(first, sizes), 1

    def extension(a, b):
        return _common_extension(prefix, at[a], at[b], np.minimum(end[a] - at[a], end[b] - at[b]))

    def before(a, b, ties):
        """Whether suffix a sorts before b; ``ties`` says so for equal ones."""
        shared = extension(a, b)
        x, y = at[a] + shared, at[b] + shared
        over_a, over_b = x >= end[a], y >= end[b]
        smaller = data[np.minimum(x, len(data) - 1)] < data[np.minimum(y, len(data) - 1)]
        return np.where(over_a & over_b, ties, np.where(over_a, True, np.where(over_b, False, smaller)))

    while width < sizes.max(initial=0):
        slots = np.flatnonzero(size > width)
        run = local[slots] // width
        other = (run ^ 1) * width
        low = np.minimum(other, size[slots])
        high = np.minimum(other + width, size[slots])
        left = run % 2 == 0
        base, items = low.copy(), order[slots]
        while (open_ := low < high).any():
            k = np.flatnonzero(open_)
            middle = (low[k] + high[k]) // 2
            # A left suffix goes before its equals of the right run.
            less = before(order[begin[slots[k]] + middle], items[k], ~left[k])
            low[k], high[k] = np.where(less, middle + 1, low[k]), np.where(less, high[k], middle)
        target = begin[slots] + (run // 2) * 2 * width + local[slots] % width + (low - base)
        order[target] = items
        width *= 2
    shared = np.zeros(count, np.int64)
    inner = np.flatnonzero(local > 0)
    shared[inner] = extension(order[inner], order[inner - 1])
    return order, shared


def repeated_windows(group, doc, start, windows, place, texts: list[bytes]):
    """doc_id, from and to of the bytes in windows that an earlier fragment of the group has too."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    end = np.cumsum([len(t) for t in texts])
    begin = end - np.array([len(t) for t in texts])
    prefix, anchor = prefix_hashes(data), begin + place
    order, shared = sort_suffixes(data, prefix, group, anchor, end)
    group, doc, start, windows, place, begin, anchor = (
        x[order] for x in (group, doc, start, windows, place, begin, anchor))
    removed = np.zeros((len(order), SPREAD + 2), bool)
    edge = np.concatenate(([True], group[1:] != group[:-1]))
    for ahead in range(SPREAD):
        block = np.cumsum(edge | (shared < LENGTH - ahead))
        some = np.flatnonzero((place >= ahead) & (place - ahead < windows))
        some = some[np.bincount(block[some], minlength=1)[block[some]] > 1]
        if not len(some):
            continue
        left = range_hashes(prefix, anchor[some] - ahead, anchor[some])
        ranked = np.lexsort((start[some] + place[some], doc[some], left, block[some]))
        some, left = some[ranked], left[ranked]
        new = np.concatenate(([True], (left[1:] != left[:-1]) | (block[some][1:] != block[some][:-1])))
        earliest = some[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later, earliest = some[~new], earliest[~new]
        for i in range(0, len(later), 50_000):
            x, y = later[i:i + 50_000], earliest[i:i + 50_000]
            span = np.arange(LENGTH) - ahead
            same = (data[anchor[x][:, None] + span] == data[anchor[y][:, None] + span]).all(axis=1)
            removed[x[same], place[x[same]] - ahead + 1] = True
    row, change = np.nonzero(removed[:, 1:] != removed[:, :-1])
    row, begins, ends = row[::2], change[::2], change[1::2]
    return doc[row], start[row] + begins, start[row] + ends + LENGTH - 1


def _find_repeats(batches):
    """Handle whole anchors; the last anchor of a batch may go on in the next."""
    def handled(table: pa.Table):
        doc, low, high = repeated_windows(
            *(table[c].to_numpy().astype(np.int64) for c in ("anchor", "doc_id", "start", "windows", "place")),
            table["bytes"].to_pylist())
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc, low, high)], names=["doc_id", "low", "high"])

    held = []
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        if not len(anchor):
            continue
        cut = int(np.flatnonzero(anchor == anchor[-1])[0])
        if cut or (held and held[-1].column("anchor")[-1].as_py() != anchor[0]):
            ready = pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            yield handled(ready)
        held.append(batch.slice(cut))
    if held:
        yield handled(pa.Table.from_batches(held))


def _pack(batches):
    """Compress the texts, which are about to be shuffled."""
    for batch in batches:
        packed = [zlib.compress(t or b"", 1) for t in batch.column("_bytes").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "packed"])


def _open_fragments(batches):
    """The listed fragments of each text, with their bytes."""
    for batch in batches:
        for doc, packed, listed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "packed", "listed"))):
            text = zlib.decompress(packed)
            yield pa.RecordBatch.from_pylist([x | {"doc_id": doc, "bytes": text[
                x["start"]:x["start"] + x["windows"] + LENGTH - 1]} for x in listed], _OPEN)


_OPEN = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
                   ("place", pa.int32()), ("bytes", pa.binary())])


def find_repeated_bytes(docs: DataFrame, packed: DataFrame) -> DataFrame:
    """Ranges of bytes (doc_id, low, high) covered by a string that starts earlier in the corpus too.

    ``docs`` has a long doc_id and binary ``_bytes``, ``packed`` has the same texts compressed.
    Ranges may overlap.
    """
    found = docs.mapInArrow(_find_fragments, _FRAGMENT_TYPES)
    by_anchor = Window.partitionBy("anchor")
    found = found.withColumn("copy", (F.col("place") < 0) | F.coalesce(F.lag("content").over(
        by_anchor.orderBy("content", "doc_id", "start")) == F.col("content"), F.lit(False))).withColumn(
        "others", F.min("content").over(by_anchor) != F.max("content").over(by_anchor)).where("copy OR others").checkpoint()
    copies = found.where("copy").select("doc_id", F.col("start").cast("long").alias("low"),
                                        (F.col("start") + F.col("windows") + LENGTH - 1).cast("long").alias("high"))
    listed = found.where("NOT copy").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", "place")).alias("listed"))
    open_ = packed.join(listed, "doc_id").mapInArrow(
        _open_fragments, "anchor long, doc_id long, start int, windows int, place int, bytes binary")
    return copies.unionAll(open_.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _find_repeats, "doc_id long, low long, high long"))


def _cut(batches):
    for batch in slices(batches, "packed"):
        rows = []
        for doc, packed, ranges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "packed", "ranges"))):
            text, kept, at, removed, spans = zlib.decompress(packed), [], 0, 0, 0
            for low, high in sorted((r["low"], r["high"]) for r in ranges or ()):
                if low > at or not spans:
                    kept.append(text[at:low])
                    spans += 1
                    removed -= low
                    removed += high
                    at = high
                elif high > at:
                    removed += high - at
                    at = high
            kept.append(text[at:])
            rows.append((doc, len(text), removed, spans, b"".join(kept)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of each whole text.

    A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in a document
    with a smaller doc_id, or before it in the same one. Strings are judged on the input, and
    never span documents. A null text counts as empty. Of repeated texts the one with the smallest
    doc_id stays; the others lose all their bytes, unless they are shorter than a string. Other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("_bytes"))
    packed = docs.mapInArrow(_pack, "doc_id long, packed binary")
    ranges = find_repeated_bytes(docs, packed).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    return packed.join(ranges, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove what repeats byte for byte from all documents; kept texts are given by their digest."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
