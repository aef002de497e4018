"""Corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import random
import re

import pytest

from ledgerkit.llm import (contamination, extraction, language, line_chunks, mixing, near_duplicates, personal_data,
                           repeated_bytes, secrets, topk)

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdefghijklmnop") for _ in range(RANDOM.randint(2, 8))) for _ in range(400)]


def prose(words: int, seed: int) -> str:
    choice = random.Random(seed)
    return " ".join(choice.choice(VOCABULARY) for _ in range(words))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_top_k_equals_brute_force(spark):
    choice = random.Random(1)
    rows = [(i, [choice.gauss(0, 0.2) for _ in range(6)]) for i in range(300)]
    rows += [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, rows[0][1]), (304, [0.5, 0.5]), (305, [])]
    vectors = topk.scaled_vectors(spark.createDataFrame(rows, "vec_id long, e array<float>"), "vec_id", "e")
    whole = {r["id"]: r["v"] for r in vectors.collect()}
    assert not {300, 301, 302, 305} & set(whole)
    want = []
    for q in [i for i in whole if i % 50 == 0 or i == 304]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    got = topk.search(vectors, vectors.where("id % 50 = 0 OR id = 304"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert topk.search(vectors.where("id < 0"), vectors).count() == 0


def test_top_k_copies_no_queries_through_the_driver(spark, monkeypatch):
    choice = random.Random(2)
    vectors = topk.scaled_vectors(spark.createDataFrame(
        [(i, [choice.gauss(0, 0.2) for _ in range(6)]) for i in range(300)], "vec_id long, e array<float>"), "vec_id", "e")
    whole = sorted(topk.search(vectors, vectors.where("id % 20 = 0")).collect())
    for name, size in {"BLOCK": 30, "PACK": 4, "SHELVES": 3, "GROUP": 2}.items():
        monkeypatch.setattr(topk, name, size, raising=False)
    parted = topk.search(vectors, vectors.where("id % 20 = 0"))
    assert sorted(parted.collect()) == whole
    assert "Broadcast" not in parted._jdf.queryExecution().executedPlan().toString()


def test_contamination_equals_brute_force(spark, documents):
    items = [(1, prose(30, 1)), (2, prose(5, 2)), (3, None), (4, "..."), (1, prose(30, 1)), (5, prose(20, 1) + " x")]
    texts = [prose(40, 9) + " " + prose(30, 1).upper() + "! " + prose(9, 8), prose(50, 7), None, "", prose(5, 2),
             " ".join(prose(30, 1).split()[4:17]), " ".join(prose(30, 1).split()[4:16]), prose(400, 6) + " " + prose(5, 2)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    got = by_id(contamination.contamination_report(documents(*texts), spark.createDataFrame(items, "item_id long, text string")))
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, body in items:
            b = words(body)
            n = min(13, len(b))
            windows = {tuple(b[k:k + n]) for k in range(len(b) - n + 1)} if b else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(w), len(hit), len(found)), i
        assert got[i].items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_items_in_several_automata_give_the_same(spark, documents, monkeypatch):
    items = spark.createDataFrame([(i, prose(20, i)) for i in range(12)], "item_id long, text string")
    docs = documents(*(f"{prose(30, 50 + i)} {prose(20, i)} {prose(20, (i + 5) % 12)}" for i in range(12)), None, "")
    whole = sorted(contamination.find_contamination(docs, items).collect())
    monkeypatch.setattr(contamination, "SHARD_BYTES", 400)
    assert sorted(contamination.find_contamination(docs, items).collect()) == whole
    assert sum(len(r["items"]) == 2 for r in whole) == 12


def test_contaminated_spans_are_cut(spark, documents):
    items = spark.createDataFrame([(1, prose(20, 1)), (2, "é! two")], "item_id long, text string")
    texts = [f"{prose(30, 3)}. {prose(20, 1).upper()}! {prose(9, 4)}", prose(20, 1) + " end", "one É-two, é two... three four five", None, "", "clean text"]
    got = by_id(contamination.cut_contaminated_spans(documents(*texts), items))
    assert [got[i].text for i in range(6)] == [f"{prose(30, 3)}. {prose(9, 4)}", "", "one É-two, three four five", None, "", "clean text"]
    assert contamination.cut_contaminated_spans(documents("x").limit(0), items).count() == 0
    assert contamination.contamination_report(documents("x"), items.limit(0)).first()["n_hit"] == 0


def test_repeated_bytes_equal_brute_force(documents):
    shared, tail = prose(60, 3), prose(40, 4)
    texts = [prose(50, 1) + shared, shared + tail, None, "", "é" * 150, "ab" * 200, tail[7:] + shared[:99], shared[:100],
             shared[5:105] + "é" * 60, shared]
    got, seen = by_id(repeated_bytes.remove_repeated_bytes(documents(*texts))), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        assert bytes(got[i].kept) == bytes(b for b, g in zip(data, gone) if not g), i
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), sum(gone))
        assert got[i].n_spans == len(re.findall(b"\1+", bytes(gone)))


@pytest.mark.parametrize("limit, value", [("CHUNK", 4), ("CHUNK_SHINGLES", 200)])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, limit, value):
    monkeypatch.setattr(near_duplicates, limit, value)
    base = prose(60, 11).split()
    texts = [None, "", "one", "One", " \t", "two words"]
    for i in range(24):
        copy = list(base)
        for k in random.Random(i).sample(range(60), i % 6):
            copy[k] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [prose(60, i) for i in range(30, 36)] + [" ".join(base)]
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    got = by_id(near_duplicates.near_duplicate_groups(documents(*texts), words=2))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), p) for s, p in zip(sets, part)]


def test_one_common_band_makes_a_candidate(spark):
    bands = {0: [1, 0, 0], 1: [7, 2, 7], 2: [8, 8, 3], 10: [1, 2, 3], 11: [1, 2, 3], 12: [4, 9, 9], 20: [5, 5, 5], 21: [6, 5, 6]}
    groups = {r.node: r.component for r in near_duplicates.candidate_groups(
        spark.createDataFrame(list(bands.items()), "doc_id long, bands array<long>")).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 10: 0, 11: 0, 20: 20, 21: 20}


def test_repeated_passages_are_cut(documents):
    passage = ". ".join(prose(12, i) for i in range(20, 30)) + ".\n"
    texts = [prose(20, 1) + ".\n" + passage + prose(15, 2), prose(25, 3) + ".\n" + passage + prose(15, 4), None, "", prose(30, 5),
             passage]
    got = by_id(line_chunks.remove_repeated_chunks(documents(*texts)))
    assert [got[i].text for i in (0, 2, 3, 4)] == [texts[i] for i in (0, 2, 3, 4)]
    assert got[1].n_removed == len(passage) and got[1].text == prose(25, 3) + ".\n" + prose(15, 4)
    kept = line_chunks.drop_repeated_passages(documents(*texts))
    assert kept.columns == documents("x").columns and kept.count() >= 5


def test_most_passages_of_sixty_words_are_cut_whole_and_short_repeats_stay(documents):
    sentences = lambda n, seed: " ".join(prose(6, 100 * seed + i) + (", " if i % 2 else ". ").rstrip() for i in range(n))
    passages = [sentences(10, 10 + i) for i in range(40)]
    short = prose(5, 7) + ", " + prose(5, 8) + "."
    around = lambda i, text: f"{sentences(8, 100 + i)} {short} {sentences(4, 300 + i)} {text} {sentences(8, 500 + i)}"
    got = by_id(line_chunks.remove_repeated_chunks(documents(*(around(i, passages[i % 40]) for i in range(80)))))
    assert all(got[i].n_removed == 0 for i in range(40))
    cut = [i for i in range(40, 80) if got[i].n_removed]
    assert len(cut) >= 36
    assert all(got[i].text == around(i, "").replace("  ", " ") for i in cut)


def test_passages_are_found_by_their_inner_lines_and_without_punctuation(documents):
    sentences = lambda n, seed: "".join(prose(6, 100 * seed + i) + ". " for i in range(n))
    around = lambda i, text: f"{sentences(8, 100 + i)}{text}{sentences(8, 500 + i)}"
    passages = [sentences(10, 10 + i) for i in range(40)]
    got = by_id(line_chunks.remove_repeated_chunks(documents(*(around(i, passages[i % 40]) for i in range(80)))))
    assert sum(got[i].text == around(i, "") for i in range(40, 80)) >= 36
    bare = [f"{prose(50, i)} {prose(120, 7)} {prose(50, 50 + i)}" for i in range(2)]
    got = by_id(line_chunks.remove_repeated_chunks(documents(*bare)))
    assert got[0].text == bare[0] and got[1].n_removed > len(prose(120, 7)) / 2
    assert got[1].text.startswith(prose(50, 1)) and got[1].text.endswith(prose(50, 51))


def test_languages_and_switches(spark):
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "eit", "ver"]}
    def text(lang, seed):
        r = random.Random(seed)
        return " ".join("".join(r.choices(syllables[lang], k=r.randint(1, 4))) for _ in range(30))
    rows = [(i, text("aa" if i % 2 else "bb", i), "aa" if i % 2 else "bb") for i in range(80)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(0, None), (1, ""), (2, "12 +-"), (3, text("aa", 900)), (4, text("bb", 901)), (5, text("aa", 902) + " " + text("bb", 903) * 3)]
    got = by_id(language.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model))
    assert [got[i].lang_pred for i in range(6)] == ["und", "und", "und", "aa", "bb", "bb"]
    assert got[2].score == 0 and got[3].score > 0.9 and got[5].score < 0.9


def test_clean_text_in_three_languages_is_kept(spark):
    syllables = [["ka", "to", "mi", "ra"], ["sch", "ung", "eit", "ver"], ["wyx", "zyl", "ypp", "wyk"]]
    def text(lang, seed):
        r = random.Random(seed)
        return " ".join("".join(r.choices(syllables[lang], k=r.randint(1, 4))) for _ in range(30))
    rows = [(i, text(i % 3, i), str(i % 3)) for i in range(120)]
    rows += [(200 + i, " ".join(text(k, 900 + 3 * i + k) for k in range(3)), None) for i in range(5)]
    rows += [(300, "12 +-", None), (301, " ".join("".join(random.Random(i).choices("абвгдежзик", k=5)) for i in range(90)), None)]
    kept = by_id(language.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert set(kept) == {r[0] for r in rows} - {300, 301}


# The credentials and personal data below are made up for the tests.
def test_personal_data_spans(documents):
    texts = ["mail é bob.a@mail.example.org, call +49 (30) 1234-5678 or 10.0.0.256 and 10.0.0.25", None, "",
             "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "1" * 9000, "a@b.c_d@e.f"]
    got = by_id(personal_data.find_personal_data(documents(*texts)))
    spans = lambda i, kind: [texts[i][s.start:s.end] for s in got[i][kind]]
    assert spans(0, "email") == ["bob.a@mail.example.org"] and spans(0, "phone") == ["+49 (30) 1234-5678"]
    assert spans(0, "ip") == ["10.0.0.25"] and spans(3, "card") == ["4111 1111 1111 1111"]
    assert not any(got[i][k] for i in (1, 2, 4) for k in ("email", "ip", "card", "phone"))
    assert spans(5, "email") == [m[0] for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[5])]


def test_linked_secrets(documents):
    texts = ["user=alice endpoint https://db.example.org/x key Zx81kQp0Lm3Nn7TtVv", "user=alice was here", None,
             "api_key: 'abcdefgh12' and token=short", "Zx81kQp0Lm3Nn7TtVv " + "a " * 300 + "user=alice"]
    got = by_id(secrets.find_secrets(documents(*texts)))
    assert len(got[0].linked) == 3
    assert [len(got[i].linked) for i in (1, 2, 3, 4)] == [0, 0, 0, 0]
    assert [texts[3][s.start:s.end] for s in got[3]["assign"]] == ["api_key: 'abcdefgh12"]


def test_long_parts_of_secrets_are_linked_whole(documents):
    key, link = "Zx81kQp0Lm3Nn7TtVv" * 30, "https://files.example.org/a?" + "part.of.path&" * 60
    texts = [f"user={'alice.' * 20} key {key}", f"{link} key Zx81kQp0Lm3Nn7TtVv", f"user=alice {'a ' * 101}{key}"]
    got = by_id(secrets.find_secrets(documents(*texts)))
    spans = lambda i: sorted(texts[i][s.start:s.end] for s in got[i].linked)
    assert spans(0) == [key, f"user={'alice.' * 20}"] and spans(1) == [link] and spans(2) == []


def test_page_text(spark):
    article = "<article><h1>Head &amp; tail</h1><p>One <b>two<br>three<p>4 &lt; 5</article>"
    pages = [(1, "u", f"<head><title>t</title></head><nav><a href='/'>Home</a></nav>{article}<footer>&copy; us</footer>"),
             (2, None, None), (3, "u", ""), (4, "u", f"<div class='cookie-notice'>We use cookies</div>{article}"
              "<section id='comments'><p>" + "great post " * 80 + "</p></section><script>var a='<p>x</p>'</script>")]
    got = by_id(extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert got[1].text == got[4].text == "Head & tail One two three 4 < 5"
    assert got[2].text == got[3].text == "" and got[1].n_chars == len(got[1].text)


LONG = " ".join(f"word{i}" for i in range(60))


@pytest.mark.parametrize("html, text", [
    # Pages that end with the article.
    ("<article><p>Only one paragraph here.</p></article>", "Only one paragraph here."),
    (f"<a href=x>Home</a><p>{LONG}", LONG),
    # A long paragraph before a very short last line, and one under a short subheading.
    (f"<div><a href=x>Home</a></div><p>{LONG}</p><h2>Part two</h2><p>{LONG}</p><p>The end</p>", f"{LONG} Part two {LONG}"),
    # Names that tell of the layout, or that belong to an element around the article.
    ("<div class='content no-sidebar'><article><p>Text</article></div><footer>x</footer>", "Text"),
    ("<article class='post has-comments'><h1>Head</h1><p>Text</article><footer>x</footer>", "Head Text"),
    ("<div class='sidebar'><main><p>Text</main></div>", "Text"),
    ("<article><p>Text</article><div id=comments><article class=comment><p>Nice one, thanks for this</article></div>", "Text"),
    # Paragraphs, items and cells end where the next one starts.
    ("<article><p class=ad>Buy<p>Text<ul><li class=ad>Buy<li>One<li>Two</ul></article>", "Text One Two"),
    ("<article><table><tr><td class=ad>Buy<td>One<tr><td>Two</table>Text</article>", "One Two Text"),
    ("<article><ul><li>One<ul><li class=ad>Buy</ul>Two</ul></article>", "One Two"),
    # Formulas are text, their source notation isn't.
    ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be</article>", "Let x=2 be"),
])
def test_page_text_cases(html, text, tree):
    assert extraction.main_text(html, tree) == text


@pytest.fixture(scope="module")
def tree(spark):
    return extraction.train_tree(spark)


def test_short_repeated_lines_go_together(documents):
    """Six short lines are a passage, wherever they stand."""
    passages = ["".join(prose(4, 900 + 10 * k + i) + ".\n" for i in range(6)) for k in range(40)]
    assert max(map(len, passages)) < line_chunks.LEAST_CHARS
    texts = [f"{prose(12, i)}.\n{prose(9, 100 + i)}.\n{passages[i % 40]}{prose(12, 200 + i)}.\n" for i in range(80)]
    got = by_id(line_chunks.remove_repeated_chunks(documents(*texts)))
    assert all(got[i].text == texts[i] for i in range(40))
    assert sum(got[i].text == texts[i].replace(passages[i % 40], "") for i in range(40, 80)) >= 36


def test_mixing_meets_targets(spark, documents):
    texts = [prose(40, i) + (" nastyword" * 3 if i % 5 == 0 else "") for i in range(100)] + [None, ""]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    rows = mixing.mix_to_targets(documents(*texts), labels, {"good": 0.95, "poor": 0.0, "toxic": 0.05}).collect()
    assert len(rows) == 102 and all(r.rate >= 0 for r in rows)
    total = sum(r.tokens for r in rows)
    assert sum(r.tokens * r.rate * r.p_toxic for r in rows) / total == pytest.approx(0.05, abs=0.02)


def test_mixed_documents_keep_their_columns(spark, documents):
    texts = [prose(40, i) + (" nastyword" * 3 if i % 5 == 0 else "") for i in range(100)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    docs, targets = documents(*texts), {"good": 1.0, "poor": 0.0, "toxic": 0.0}
    rates = {r.doc_id: r.rate for r in mixing.mix_to_targets(docs, labels, targets).collect() if r.rate > 0}
    mixed = mixing.mixed_documents(docs, labels, targets)
    assert mixed.columns == [*docs.columns, "rate"] and 0 < len(rates) < 100
    assert {r.doc_id: (r.text, r.rate) for r in mixed.collect()} == {i: (texts[i], rate) for i, rate in rates.items()}


@pytest.mark.parametrize("operator", [
    personal_data.find_personal_data, secrets.find_secrets, line_chunks.remove_repeated_chunks,
    repeated_bytes.remove_repeated_bytes, near_duplicates.near_duplicate_groups, line_chunks.drop_repeated_passages,
    language.keep_identified, near_duplicates.keep_first_of_near_duplicates])
def test_empty_table(documents, operator):
    assert operator(documents("x").limit(0)).count() == 0
