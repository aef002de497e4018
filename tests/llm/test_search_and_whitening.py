"""Lexical search, whitening and removal of repeated word windows against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerkit.llm import lexical_search, repeated_windows, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(choice: random.Random, words: int, vocabulary: int = 60) -> str:
    return " ".join(f"w{min(choice.randrange(vocabulary), choice.randrange(vocabulary))}" for _ in range(words))


def kept_words(texts: dict, window: int = 13) -> dict:
    """Words, removed words and digest of each text, by comparing all windows."""
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    found = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        found[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return found


def removed(df) -> dict:
    return {r["doc_id"]: (r["n_words"], r["n_removed"], hashlib.sha256(r["kept"]).hexdigest()) for r in df.collect()}


def test_repeated_windows_equal_brute_force(documents, monkeypatch):
    choice = random.Random(3)
    shared = [prose(choice, n, 5000) for n in (13, 14, 40, 12)]
    texts = [" ".join(choice.choice([prose(choice, 9), *shared]) for _ in range(choice.randrange(8))) for _ in range(120)]
    texts += [texts[7], texts[7], None, "", " \t\n", shared[3], shared[0].replace(" ", "\n\t "), shared[0].upper(),
              "same " * 400, "same " * 30, prose(choice, 20_000, 5000), "　".join(shared[0].split())]
    monkeypatch.setattr(repeated_windows, "BUCKET_BYTES", 4096)
    monkeypatch.setattr(repeated_windows, "RANGE_BYTES", 32768)
    want = kept_words(dict(enumerate(texts)))
    assert sum(n for _, n, _ in want.values()) > 1000
    assert removed(repeated_windows.remove_repeated_windows(documents(*texts))) == want


def test_full_sketch_loses_no_repeat(documents):
    choice = random.Random(4)
    texts = [prose(choice, 60, 4) for _ in range(40)]
    assert removed(repeated_windows.remove_repeated_windows(documents(*texts), 5, cell_bits=6)) == kept_words(dict(enumerate(texts)), 5)


def test_repeated_windows_of_nothing(documents):
    assert repeated_windows.remove_repeated_windows(documents("a").where("doc_id < 0")).count() == 0


def ranked(docs: dict, items: list, k: int) -> list:
    """Every document scored for every item."""
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    terms = {i: Counter(TERM.findall(lower(t))) for i, t in docs.items()}
    terms = {i: c for i, c in terms.items() if c}
    n, total = len(terms), sum(sum(c.values()) for c in terms.values())
    holding = Counter(t for c in terms.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in terms.items():
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall(lower(text))) if c[t])
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def test_lexical_search_equals_brute_force(spark, documents, monkeypatch):
    choice = random.Random(6)
    texts = [prose(choice, choice.randrange(1, 80)) for _ in range(400)] + [None, "", "...", "W1 w1,W2", "ñandú 東京 w3", "w5 " * 5000]
    texts += [texts[3]] * 30
    items = [(i, prose(choice, choice.randrange(1, 12))) for i in range(25)]
    items += [(100, None), (101, ""), (102, "nowhere"), (103, "ÑANDÚ ñandú 東京"), (104, texts[3]), (105, "w1")]
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2000)
    got = lexical_search.search(documents(*texts), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == ranked(dict(enumerate(texts)), items, 7)


def test_lexical_search_in_packs_and_over_nothing(spark, documents, monkeypatch):
    docs = documents("a b c", "b c", "c", None)
    items = spark.createDataFrame([(1, "a c"), (1, "b"), (2, "c"), (3, "a")], "item_id long, text string")
    whole = lexical_search.search(docs, items).collect()
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 2)
    assert sorted(lexical_search.search(docs, items).collect()) == sorted(whole)
    assert {r["doc_id"] for r in whole if r["item_id"] == 1} == {0, 1, 2}
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.where("doc_id < 0"), items).count() == 0


def test_pair_bounds_skip_postings():
    """Two terms that never meet can't reach a score that their separate maxima would allow."""
    doc = np.arange(10)
    index = lexical_search._index_block(
        ids=doc, lengths=np.full(10, 4), term=np.repeat([0, 1], 5), doc=doc, tf=np.ones(10, np.int64),
        weights=np.array([10, 10]), pairs=np.array([[0, 1]]), n=10, total=40)
    assert index["joint"].tolist() == [0]
    index["highest"] = np.maximum.reduceat(index["impact"], index["starts"][:2])
    ranking = lexical_search.Ranking(1)
    ranking.add(np.array([99]), np.array([index["highest"].sum() - 1]))
    assert lexical_search.search_block(index, [(0, (0, 1))], ranking) == 0
    assert ranking.ids.tolist() == [99]


@pytest.mark.parametrize("rank", [5, 12])
def test_whitening_equals_direct_solution(spark, rank):
    made = np.random.default_rng(rank)
    x = made.normal(size=(300, rank)) @ made.normal(size=(rank, 12)) * 0.3
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [None] * 12), (302, [float("nan")] * 12),
                                                         (303, []), (304, [0.1, 0.2]), (305, x[0].tolist())]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, e array<double>"), "vec_id", "e").toPandas()
    fitted = np.floor(1024 * np.vstack((x, x[:1]))).astype(np.int64) + 100_000
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1][:8], axes[:, ::-1][:, :8]
    want = centred @ axes / np.sqrt(variance)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == want.shape
    # Rounding alone turns axes of nearly equal, very small variance by this much.
    assert np.allclose(table * np.sign((table * want).sum(axis=0)), want, atol=1e-6)
    assert np.allclose(got["explained"][:8], variance / centred.var(axis=0).sum())
    deviation = got[got["component"] == 1].sort_values("vec_id")["deviation"]
    assert deviation.tolist() == ((n * fitted - sums) ** 2).sum(axis=1).tolist()
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9 and set(got["n"]) == {n}


def test_whitening_without_variance(spark):
    rows = lambda *v: spark.createDataFrame([(i, x) for i, x in enumerate(v)], "vec_id long, e array<float>")
    assert whitening.whiten(rows([1.0, 2.0]).limit(0), "vec_id", "e").count() == 0
    assert whitening.whiten(rows([1.0, 2.0], [1.0, 2.0]), "vec_id", "e").count() == 0
    found = whitening.whiten(rows([1.0, 2.0], [1.0, 3.0], [1.0, 3.0]), "vec_id", "e").collect()
    assert [r["component"] for r in found] == [1, 1, 1]
