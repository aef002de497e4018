"""Spans of personal data and secrets against Python's re. All numbers, addresses and credentials are made up."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from ledgerkit.llm import personal_data, secrets

digits = lambda t: re.sub("[^0-9]", "", t)


def passes_luhn(number):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15)}
SECRET = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}


@pytest.mark.parametrize("operator, patterns, parts", [
    (personal_data.find_personal_data, PERSONAL,
     ["a.b", "@", "mail.", "org", ".", "-", " ", "+49", "(30)", "10.0.0.1", "256", "4111 1111 1111 1111", "0", "12", "é", "😀", "\n"]),
    (secrets.find_secrets, SECRET,
     ["password", "Token", "api_key", "API", '"', "'", " ", ": ", "=", "abcd", "xyz/+12", "AKIA", "AKIAABCDEFGH1234", "0f" * 9, "é", "😀", "G"])])
def test_certain_spans_equal_python_patterns(documents, operator, patterns, parts):
    choice = random.Random(8)
    texts = ["".join(choice.choice(parts) for _ in range(choice.randrange(40))) for _ in range(400)]
    found = 0
    for row in operator(documents(*texts)).collect():
        for kind, (pattern, passes) in patterns.items():
            want = [m.span() for m in re.finditer(pattern, texts[row.doc_id]) if passes(m)]
            assert [(s.start, s.end) for s in row[kind]] == want, (kind, texts[row.doc_id])
            found += len(want)
    assert found > 200


@pytest.mark.parametrize("operator, word, kind", [
    (personal_data.find_personal_data, "10.0.0.1 ", "ip"), (secrets.find_secrets, "token=abcdefgh12 ", "assign")])
def test_many_matches_in_one_text(documents, operator, word, kind):
    started = time.monotonic()
    row = operator(documents(word * 100_000)).select(F.size(kind).alias("n"), F.element_at(kind, -1)["end"].alias("last")).first()
    assert tuple(row) == (100_000, 100_000 * len(word) - 1)
    assert time.monotonic() - started < 60


def test_trees_add_what_patterns_miss(documents):
    texts = {"please call 555-123-4567 today": "555-123-4567", "order 555-123-4567 is late": None, "tel: 030 123 45 67": "030 123 45 67",
             "write to bob (at) mail (dot) org": "bob (at) mail (dot) org", "on 2024-10-05 12:30 it rained": None,
             "ISBN 978-3-16-148410-0": None, "we had 1 000 000 000 of them": None, "call +49 30 1234567": None}
    for row in personal_data.find_personal_data(documents(*texts)).collect():
        text, want = list(texts.items())[row.doc_id]
        assert [s.value for s in [*row.number, *row.address]] == ([want] if want else []), text


def test_redaction(documents):
    docs = documents("call 555-123-4567 or a@b.org, é", "nothing", None, "a@b.org")
    found = docs.join(personal_data.find_personal_data(docs), "doc_id").select("doc_id", personal_data.redact(
        F.coalesce("text", F.lit("")), F.concat("email", "ip", "card", "phone", "number", "address"), "*").alias("text"))
    assert [r.text for r in found.orderBy("doc_id").collect()] == ["call * or *, é", "nothing", "", "*"]
