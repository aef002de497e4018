"""The corpus pipeline on a small made-up corpus, and the learned operators' inner steps against plain sums."""

import itertools
import random

import numpy as np
import pytest

import corpus_pipeline
from ledgerkit.llm import language, mixing


def test_forward_backward_equals_all_label_sequences():
    choice = np.random.default_rng(3)
    scores, transitions = choice.normal(size=(4, 5, 3)), choice.normal(size=(3, 3))
    lengths = [5, 3, 1, 4]
    used = np.arange(5) < np.array(lengths)[:, None]
    found, pairs = language.forward_backward(scores, used, transitions)
    all_pairs = np.zeros((3, 3))
    for chain, length in enumerate(lengths):
        total, want, moves = 0.0, np.zeros((length, 3)), np.zeros((3, 3))
        for labels in itertools.product(range(3), repeat=length):
            weight = np.exp(sum(scores[chain, t, k] for t, k in enumerate(labels)) + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            for t, k in enumerate(labels):
                want[t, k] += weight
            for a, b in zip(labels, labels[1:]):
                moves[a, b] += weight
        assert np.allclose(found[chain, :length], want / total)
        all_pairs += moves / total
    assert np.allclose(pairs, all_pairs)


def test_rates_reach_the_least_squares_optimum(spark):
    """Where the targets can be met, the best possible distance from them is zero."""
    choice = np.random.default_rng(5)
    rows = [(float(choice.integers(1, 500)), [round(x, 6) for x in choice.dirichlet([0.4] * 3).tolist()]) for _ in range(400)]
    docs = spark.createDataFrame(rows, "tokens double, posterior array<double>")
    targets = dict(zip(mixing.DOMAINS, (0.7, 0.25, 0.05)))
    rated = docs.withColumn("rate", mixing.fit_rates(docs, targets)).collect()
    rates, tokens, posteriors = (np.array([r[c] for r in rated]) for c in ("rate", "tokens", "posterior"))
    assert (rates >= 0).all() and (rates == 0).any()
    assert np.abs((tokens * rates) @ posteriors / tokens.sum() - list(targets.values())).max() <= 2 * mixing.TOLERANCE


SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "no"], "bb": ["sch", "ung", "eit", "ver", "ast"]}


def prose(lang, seed, words=60):
    choice = random.Random(f"{lang}{seed}")
    return "".join("".join(choice.choices(SYLLABLES[lang], k=choice.randint(1, 4))) + (". " if i % 7 == 6 else " ") for i in range(words))


def test_pipeline_applies_all_stages(spark, tmp_path):
    texts = {i: prose("aa" if i % 2 else "bb", i, 120) for i in range(200)}
    passage, item = prose("aa", "passage", 70), prose("bb", "item", 30)
    # A copy; a short near copy, which has too few lines to be a passage; texts in no language.
    texts |= {300: texts[0], 200: prose("aa", 200, 20), 301: prose("aa", 200, 20) + "mi", 302: "12 34 +- " * 20, 303: "", 304: None,
              310: prose("aa", 310) + passage + prose("aa", 311), 311: prose("aa", 312) + passage + prose("aa", 313),
              320: item + prose("bb", 320, 20)}
    rows = [(i, t, None if i >= 300 else "aa" if i % 2 else "bb", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "repeated_passages", "near_duplicates", "decontamination", "mixing"]
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    # Copies, texts in no language and benchmark items go; a shared passage stays in its first document only.
    assert not kept.keys() & {300, 301, 302, 303, 304, 320}
    assert passage in kept[310] and passage[50:-50] not in kept[311] and kept[311].startswith(prose("aa", 312)[:100])
    assert all(kept.get(i) == texts[i] for i in range(201))
    # The mix is made of these documents.
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*columns, "rate"]
    rows = mix.collect()
    assert rows and all(r.rate > 0 and r.text == kept[r.doc_id] for r in rows)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, tmp_path, stage):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path)).count() == 0
