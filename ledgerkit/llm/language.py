"""Language identification with a linear-chain conditional random field over words.

Each word is scored for each language by its character pairs, its first and last letters and
its entry in a lexicon, all with learned weights. Learned transitions tie neighbouring words,
so text that switches language is labelled part by part. Forward-backward gives each word's
probabilities; a document gets the language with the largest share of its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.hashing import mixed, prefix_hashes, range_hashes
from ledgerkit.llm.tables import read_corpus_table, slices

UNDETERMINED = "und"
# Documents of each language that train the model.
SAMPLE_PER_LANGUAGE = 500
# A chain has at most so many words; longer texts are cut into several.
CHAIN = 64
AFFIX = 3
HASHED = 1 << 16
STEPS, CHAINS_PER_STEP, RATE, DECAY = 200, 192, 0.1, 1e-4
# A document is rejected when its words' likeliest languages have a lower mean probability. With
# four languages random letters reach 0.56 at most, and clean texts 0.69 at least.
LEAST_CERTAINTY = 0.6

# Letters and all bytes beyond ASCII stay, A-Z become a-z, all else separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Words:
    """All words of some texts, with their features as places in the table of weights."""

    def __init__(self, texts: list[bytes | None]):
        data = np.frombuffer(b" " + b" ".join((t or b"").translate(_LETTERS) for t in texts) + b"  ", np.uint8)
        edges = np.flatnonzero(np.diff((data != 32).astype(np.int8))) + 1
        starts, ends = edges[::2], edges[1::2]
        #: Character pairs from the blank before each word on; pairs of blanks weigh nothing.
        self.pairs = data[:-1].astype(np.int32) * 256 + data[1:]
        self.first = starts - 1
        prefix = prefix_hashes(data)
        cut = lambda a, b, salt: 65536 + ((mixed(range_hashes(prefix, a, b)) + np.uint64(salt)) % np.uint64(HASHED)).astype(np.int64)
        self.hashed = [cut(starts, np.minimum(starts + AFFIX, ends), 1), cut(np.maximum(ends - AFFIX, starts), ends, 2),
                       cut(starts, ends, 3)]
        text_ends = np.cumsum([len(t or b"") + 1 for t in texts]) + 1
        self.bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of each word for each language."""
        if not len(self.first):
            return np.zeros((0, len(weights)), np.float32)
        return np.stack([np.add.reduceat(w[self.pairs], self.first) + sum(w[h] for h in self.hashed) for w in weights], axis=1)


def chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in chains that don't cross texts, and which places are in use."""
    starts = np.concatenate([np.arange(a, b, CHAIN) for a, b in zip(bounds[:-1], bounds[1:])] or [bounds[:0]])
    ends = np.minimum(starts + CHAIN, bounds[np.searchsorted(bounds, starts, side="right")])
    places = starts[:, None] + np.arange(CHAIN)
    return np.minimum(places, max(bounds[-1] - 1, 0)), places < ends[:, None]


def forward_backward(scores: np.ndarray, used: np.ndarray, transitions: np.ndarray):
    """Probabilities of each word's languages, and the expected transitions, of many chains at once."""
    potentials = np.exp(scores - scores.max(axis=2, keepdims=True))
    moves = np.exp(transitions - transitions.max())
    normal = lambda x: x / x.sum(axis=1, keepdims=True)
    count, length, _ = scores.shape
    ahead, back = np.empty_like(potentials), np.ones_like(potentials)
    ahead[:, 0] = normal(potentials[:, 0])
    for t in range(1, length):
        ahead[:, t] = normal(ahead[:, t - 1] @ moves * potentials[:, t] + 1e-30)
    pairs = np.zeros_like(moves)
    for t in range(length - 1, 0, -1):
        coming = potentials[:, t] * back[:, t]
        on = used[:, t]
        back[on, t - 1] = normal(coming[on] @ moves.T + 1e-30)
        joint = ahead[on, t - 1, :, None] * moves * coming[on, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    found = ahead * back
    return found / found.sum(axis=2, keepdims=True), pairs


def train(texts: list[bytes], labels: np.ndarray, languages: int, seed: int = 0):
    """Weights and transitions that make the labels likely, by gradient steps on mixed chains.

    Chains are joined from runs of words of different texts, so the model sees language switches.
    """
    random = np.random.default_rng(seed)
    words = Words(texts)
    lengths = np.diff(words.bounds)
    by_language = [np.flatnonzero((labels == k) & (lengths > 0)) for k in range(languages)]
    able = [k for k in range(languages) if len(by_language[k])]
    pair_counts = np.diff(np.concatenate((words.first, [len(words.pairs)])))
    weights = np.zeros((languages, 65536 + HASHED), np.float32)
    transitions = np.eye(languages, dtype=np.float32)
    squares, transition_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(STEPS if able else 0):
        places, truth = np.empty((CHAINS_PER_STEP, CHAIN), np.int64), np.empty((CHAINS_PER_STEP, CHAIN), np.int64)
        for row in range(CHAINS_PER_STEP):
            at = 0
            while at < CHAIN:
                k = random.choice(able)
                text = random.choice(by_language[k])
                run = min(CHAIN - at, lengths[text], int(random.integers(8, CHAIN + 1)))
                start = words.bounds[text] + random.integers(0, lengths[text] - run + 1)
                places[row, at:at + run], truth[row, at:at + run] = np.arange(start, start + run), k
                at += run
        flat = places.ravel()
        runs = pair_counts[flat]
        each = np.repeat(np.arange(len(flat)), runs)
        pairs = words.pairs[words.first[flat][each] + np.arange(len(each)) - np.repeat(np.cumsum(runs) - runs, runs)]
        features = np.concatenate([pairs, *(h[flat] for h in words.hashed)])
        owners = np.concatenate([each, *[np.arange(len(flat))] * 3])
        scores = np.stack([np.bincount(owners, w[features], len(flat)) for w in weights], axis=1)
        shape = (CHAINS_PER_STEP, CHAIN, languages)
        found, expected = forward_backward(scores.reshape(shape), np.ones(shape[:2], bool), transitions)
        error = (np.eye(languages)[truth] - found).reshape(-1, languages) / len(flat)
        for k in range(languages):
            gradient = np.bincount(features, error[owners, k], weights.shape[1]) - DECAY * weights[k]
            squares[k] += gradient ** 2
            weights[k] += RATE * gradient / np.sqrt(squares[k])
        seen = np.zeros_like(transitions)
        np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
        gradient = (seen - expected) / len(flat)
        transition_squares += gradient ** 2
        transitions += RATE * gradient / np.sqrt(transition_squares)
    weights[:, 32 * 256 + 32] = 0
    return weights, transitions


def language_shares(texts: list[bytes | None], weights: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The languages' shares in each text's words, and the mean of each word's highest probability.

    Both are zero for a text without words.
    """
    words = Words(texts)
    shares, certainty = np.zeros((len(texts), len(weights))), np.zeros(len(texts))
    scores = words.scores(weights)
    if len(scores):
        places, used = chains(words.bounds)
        text = np.searchsorted(words.bounds, places[:, 0], side="right") - 1
        for i in range(0, len(places), 4096):
            found, _ = forward_backward(scores[places[i:i + 4096]], used[i:i + 4096], transitions)
            np.add.at(shares, text[i:i + 4096], (found * used[i:i + 4096, :, None]).sum(axis=1))
            np.add.at(certainty, text[i:i + 4096], (found.max(axis=2) * used[i:i + 4096]).sum(axis=1))
    counts = np.maximum(np.diff(words.bounds), 1)
    return shares / counts[:, None], certainty / counts


def fit_language_model(docs: DataFrame):
    """Learn from a bounded sample of documents with doc_id, text and lang: (languages, weights, transitions).

    The sample holds each language's smallest hashes of doc_id. Only hashes in the share that holds
    twice as many are ranked, so a language's ranking stays small in any corpus.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # One row per language.
    share = labelled.groupBy("lang").agg((F.lit(2.0 * SAMPLE_PER_LANGUAGE) / F.count(F.lit(1))).alias("share"))
    chosen = labelled.join(F.broadcast(share), "lang").where(F.col("hash") / F.lit(2.0 ** 64) + 0.5 <= F.col("share")).withColumn(
        "n", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))).where(
        F.col("n") <= SAMPLE_PER_LANGUAGE).select("doc_id")
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(
        "doc_id", "lang", F.col("text").cast("binary").alias("text")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    languages = sorted({r["lang"] for r in rows if r["lang"] is not None})
    labels = np.array([languages.index(r["lang"]) for r in rows], np.int64)
    return languages, *train([bytes(r["text"]) for r in rows], labels, len(languages))


def identify_languages(docs: DataFrame, model) -> DataFrame:
    """doc_id, lang_pred, score (the language's share of the text) and certainty for each whole text.

    Certainty is the mean of each word's highest probability, so it is also high for a clean text
    in several languages. A text that is null or has no letter is ``und`` with both 0, as is every text when the
    model knows no language. Only the text is looked at; other columns are ignored. Repeated rows give
    repeated results, and very long texts are read whole.
    """
    languages, shared = model[0], docs.sparkSession.sparkContext.broadcast(model[1:])

    def run(batches):
        for batch in slices(batches, "_bytes"):
            texts = [t if letter else None for t, letter in zip(
                batch.column("_bytes").to_pylist(), batch.column("_letter").to_pylist())]
            shares, certainty = language_shares(texts, *shared.value) if languages else (
                np.zeros((len(texts), 1)), np.zeros(len(texts)))
            best = shares.argmax(axis=1)
            score = shares[np.arange(len(texts)), best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([languages[b] if s > 0 else UNDETERMINED for b, s in zip(best, score)]),
                 pa.array(np.minimum(score, 1.0), pa.float64()), pa.array(np.minimum(certainty, 1.0), pa.float64())],
                names=["doc_id", "lang_pred", "score", "certainty"])

    source = docs.select("doc_id", F.col("text").cast("binary").alias("_bytes"), F.col("text").rlike(r"\p{L}").alias("_letter"))
    return source.mapInArrow(run, source.select("doc_id").schema.add("lang_pred", "string").add(
        "score", "double").add("certainty", "double"))


def is_held_out(doc_id):
    """A fixed quarter of the documents never trains the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents without those in no recognisable language."""
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    bad = identify_languages(docs, model).where((F.col("lang_pred") == UNDETERMINED) | (F.col("certainty") < LEAST_CERTAINTY))
    return docs.join(bad.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language with a model learned from three quarters of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
