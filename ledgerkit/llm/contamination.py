"""Benchmark decontamination with a generalised suffix automaton of the test items.

The items' word sequences form one automaton. Training text is streamed through it word by
word; the automaton's state gives the longest run of words, ending here, that occurs in some
item. A run as long as the window marks its words as hit. Documents are flagged by the share
of hit words, or have their hit spans cut out.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from ledgerkit.llm.tables import read_corpus_table, slices
from ledgerkit.sources.warehouse import storage_root, write_table

WINDOW = 13
# A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20
# Text of the items that one automaton may hold; it takes about a hundred times as much memory.
# More items make more automata, which are used and released one after the other.
SHARD_BYTES = 2 << 20
# Of documents with more hit words than this share nothing is worth keeping.
MOST_HIT = 0.5

# Bytes of a word are digits, letters and everything beyond ASCII; A-Z become a-z.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over item words, with the items of each window."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for name, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in words_of(text)]
            if words:
                coded.append((name, words))
                last = 0
                for w in words:
                    last = self._extend(last, w)
        self.shortest = min([window, *(len(words) for _, words in coded)])
        # Items by the state that holds their windows, and by window length for short items.
        self.items: dict[int, set] = defaultdict(set)
        self.short: dict[int, set] = defaultdict(set)
        for name, words in coded:
            size = min(window, len(words))
            for _, state, _ in self._windows(words, size):
                (self.items[state] if size == window else self.short[state]).add((size, name))

    def _extend(self, last: int, w: int) -> int:
        known = self.next[last].get(w)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._clone(last, w, known)
        new = self._state(self.length[last] + 1, {})
        while last != -1 and w not in self.next[last]:
            self.next[last][w] = new
            last = self.link[last]
        if last == -1:
            self.link[new] = 0
        else:
            target = self.next[last][w]
            fits = self.length[target] == self.length[last] + 1
            self.link[new] = target if fits else self._clone(last, w, target)
        return new

    def _state(self, length: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(0)
        self.length.append(length)
        return len(self.length) - 1

    def _clone(self, last: int, w: int, target: int) -> int:
        """Split off the strings of ``target`` that also end elsewhere."""
        copy = self._state(self.length[last] + 1, dict(self.next[target]))
        self.link[copy], self.link[target] = self.link[target], copy
        while last != -1 and self.next[last].get(w) == target:
            self.next[last][w] = copy
            last = self.link[last]
        return copy

    def _windows(self, words: list[int], size: int):
        """(position, state, longest match) wherever at least ``size`` words match.

        The state is the one that holds the last ``size`` words.
        """
        state = matched = 0
        for i, w in enumerate(words):
            while state and w not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if w in self.next[state]:
                state = self.next[state][w]
                matched += 1
            if matched >= size:
                holder = state
                while self.length[self.link[holder]] >= size:
                    holder = self.link[holder]
                yield i, holder, matched

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Positions of the hit words and the names of the items found.

        A word that no item has ends every match, so only runs of known words are streamed.
        """
        hit, found = np.zeros(len(words) + 1, dtype=np.int32), set()
        codes = np.fromiter(map(self.ids.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([-1], codes, [-1])) >= 0))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start < self.shortest:
                continue
            run = codes[start:end].tolist()
            found_here = [(i, size, name) for i, state, _ in self._windows(run, self.window)
                          for size, name in self.items[state]]
            for size in {s for names in self.short.values() for s, _ in names}:
                found_here += [(i, size, name) for i, state, _ in self._windows(run, size)
                               for s, name in self.short.get(state, ()) if s == size]
            for i, size, name in found_here:
                hit[start + i + 1 - size] += 1
                hit[start + i + 1] -= 1
                found.add(name)
        return np.flatnonzero(np.cumsum(hit) > 0), found


def _matcher(automaton, columns: list[str]):
    def run(batches):
        for batch in slices(batches, "_bytes"):
            counts, hits, items = [], [], []
            for text in batch.column("_bytes").to_pylist():
                words = words_of(text)
                positions, found = automaton.value.match(words)
                counts.append(len(words))
                hits.append(positions.tolist())
                items.append(sorted(x for x in found if x is not None))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(counts, pa.int64()),
                 pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                names=[*columns, "n_words", "hits", "items"])
    return run


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, the positions of hit words, and the items found in it.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored.
    Returns doc_id, n_words, hits (array of word positions) and items (array of item ids as
    strings). Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. A
    window is ``window`` consecutive words of an item; a shorter item is one window. Null and
    empty texts have no words, and an item without words matches nothing. Repeated items with
    one id count once; windows of an item without an id count as hits, but name no item.

    The automaton is broadcast. Items are dealt into as many automata as their measured text
    needs, so that none exceeds ``SHARD_BYTES`` by much. With several, each one's matches are stored
    before the next is built.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("_bytes"))
    parts, folder = [], f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(shards)) == shard).distinct().collect()
        automaton = spark.sparkContext.broadcast(
            ItemAutomaton([(r["item"], bytes(r["text"]) if r["text"] else None) for r in rows], window))
        schema = docs.select("doc_id").schema.add("n_words", "long").add("hits", ArrayType(IntegerType())).add(
            "items", ArrayType(StringType()))
        parts.append(docs.mapInArrow(_matcher(automaton, ["doc_id"]), schema))
        if shards > 1:
            parts[-1] = write_table(parts[-1], f"{folder}/{shard}")
            automaton.destroy()
    if shards == 1:
        return parts[0]
    together = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return reduce(DataFrame.unionAll, parts).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), together("hits"), together("items"))


def is_contaminated(n_hit, n_words):
    return (n_hit > 0) & (n_hit * HIT_SHARE >= n_words)


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document with its hit words, the items found and the verdict."""
    n_hit = F.size("hits").cast("long")
    return find_contamination(docs, items).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def _cut_words(text: bytes, hits: list[int]) -> bytes:
    """The text without the words at these places and what separates them from the next ones."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for place in hits:
        kept.append(text[at:starts[place]] if starts[place] > at else b"")
        at = starts[place + 1]
    return b"".join(kept) + text[at:]


def cut_contaminated_spans(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id and text of all documents, without the words that windows of items cover.

    Documents with a larger share of hit words than ``MOST_HIT`` lose their whole text. Null texts
    stay null, and texts without hits stay as they are.
    """
    found = find_contamination(docs, items).where(F.size("hits") > 0)

    def run(batches):
        for batch in slices(batches, "text"):
            texts = [t if not hits else b"" if len(hits) > MOST_HIT * words else _cut_words(t, hits) for t, hits, words in zip(
                *(batch.column(c).to_pylist() for c in ("text", "hits", "n_words")))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], names=["doc_id", "text"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(found, "doc_id", "left")
    return rows.mapInArrow(run, docs.select("doc_id").schema.add("text", "binary")).select("doc_id", F.col("text").cast("string").alias("text"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without those that items contaminate; other texts stay as they are."""
    bad = contamination_report(docs, items).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against every benchmark item."""
    return contamination_report(read_corpus_table(spark, data_dir, "documents"),
                                read_corpus_table(spark, data_dir, "benchmark"))
