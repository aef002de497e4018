"""Personal data in texts: broad candidate spans, scored by gradient-boosted trees.

Strict patterns with checks (number ranges, check digits) give the certain spans. Broader
generators propose further, overlapping candidates: numbers grouped in any way, such as national
phone numbers, and disguised mail addresses. Boosted trees score these by their format and
context. They learn from a small labelled table, in which order numbers, dates and the like stand
beside personal data. A threshold, calibrated on examples kept from training, selects the spans.
"""

from __future__ import annotations

import random

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.spans import CONTEXT, find_spans, joined
from ledgerkit.llm.tables import read_corpus_table

# A match starts where its run of characters starts, or where the last match ended. This finds
# the same matches as the bare pattern, without trying each character of a long run.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Candidates: seven or more digits in any grouping, and addresses with a written-out @ or dot.
NUMBER = r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+"
DISGUISED = (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]]|\x20at\x20)\x20?[a-z0-9-]++"
             r"\x20?(?:[(\[]dot[)\]]|\x20dot\x20)\x20?[a-z]{2,}+")
KEYWORDS = (r"(?i)(?<![a-z])(?:phone|tel|telephone|mobile|cell|fax|call|text|reach|card|visa|account|iban|ssn|passport|contact|mail|email"
            r"|write to|address)(?:\x20(?:me|us|him|her|them|number|no|at|on|is|to))*\W*$")
# What other long numbers are usually called.
OTHER_NUMBERS = (r"(?i)(?<![a-z])(?:order|invoice|ticket|ref|reference|isbn|issn|doi|part|serial|version|build|item|sku|model|tracking|date"
                 r"|on|from|since|until|total|about|page|pages|id|code|case|batch|figures?|population)(?:\x20(?:number|no|of))?\W*$")

# Formats (# is a digit) and contexts of made-up examples, and whether they are personal data.
_ASKED = ("call ", "phone: ", "tel. ", "mobile ", "reach me at ", "fax ", "contact us: ", "text ", "her cell is ")
_PLAIN = ("", "words ", "it was ", "(", "the ", "with ")
_NAMED = ("order ", "invoice no. ", "ticket ", "ref: ", "ISBN ", "part number ", "serial ", "tracking ", "id ", "case ", "batch ")
_NATIONAL = ("###-###-####", "(###) ###-####", "### ### ####", "###.###.####", "0## ### ## ##", "0##-####-####", "0#### ######", "0##/#######")
_OTHER = ("20##-0#-1# 1#:##", "20##-0#-1#", "978-#-##-######-#", "##########", "############", "# ### ### ###", "#.#.####.##", "1#/0#/20## 1#",
          "#######", "########-###", "##-#######-##", "#### #### #### ####")
NUMBER_EXAMPLES = [(_NATIONAL, _ASKED, 1.0), (_NATIONAL, _NAMED, 0.0), (_NATIONAL[:2], _PLAIN, 1.0), (_NATIONAL[2:], _PLAIN, 0.0),
                   (_OTHER, _PLAIN, 0.0), (_OTHER, _NAMED, 0.0), (("###-##-####",), ("SSN ", "ssn: ", "her SSN is "), 1.0)]
ADDRESS_EXAMPLES = [
    (("{name} (at) {host} (dot) org", "{name}[at]{host}[dot]com", "{name} at {host} dot net", "{name}@{host} dot org", "{name} (at) {host} dot com"),
     ("mail ", "write to ", "contact: ", "", "by "), 1.0),
    (("{name} at {host} dot it", "{name} at {host} dot the"), ("we met ", "look "), 0.0)]
NAMES = ("anna.b", "info", "j_doe", "sales", "mail.example", "example", "k-lee", "office")

# How precise the selected spans must be on held-out examples.
PRECISION = 0.95
TREES, DEPTH = 8, 3


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def strict_spans(text: Column) -> dict[str, Column]:
    """The certain spans by kind: matches whose check fails are dropped."""
    byte = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {
        "email": find_spans(text, EMAIL, "@"),
        "ip": F.filter(find_spans(text, IP, r"[0-9]\.[0-9]"), lambda s: s["value"].rlike(rf"^{byte}(?:\.{byte}){{3}}$")),
        "card": F.filter(find_spans(text, CARD, r"[0-9](?:[\x20-]?[0-9]){11}"), lambda s: F.length(
            digits(s["value"])).between(12, 19) & F.call_function("luhn_check", digits(s["value"]))),
        "phone": F.filter(find_spans(text, PHONE, r"\+[0-9]"), lambda s: F.length(digits(s["value"])).between(9, 15)),
    }


def _features(span: Column) -> dict[str, Column]:
    """Format and context of a candidate, as numbers."""
    value, count = span["value"], lambda pattern: F.regexp_count(span["value"], F.lit(pattern)).cast("double")
    return {
        "length": F.length(value).cast("double"), "digits": count("[0-9]"), "groups": count("[0-9]+"),
        "dots": count(r"\."), "hyphens": count("-"), "blanks": count(r"\x20"), "slashes": count("/"),
        "brackets": count(r"[()\[\]]"), "letters": count("[A-Za-z]"), "plus": value.startswith("+").cast("double"),
        "keyword": span["before"].rlike(KEYWORDS).cast("double"), "other": span["before"].rlike(OTHER_NUMBERS).cast("double"),
        "national": value.rlike(r"^(?:\(?[0-9]{3}\)?[\x20.-]|0[0-9]{1,4}[\x20/-])[0-9]{2,6}(?:[\x20.-][0-9]{2,4})*$").cast("double"),
        "date": value.rlike(r"(?:19|20)[0-9]{2}[-/.][01]?[0-9][-/.]|[-/.](?:19|20)[0-9]{2}(?![0-9])").cast("double"),
        "spaced": (span["before"].rlike(r"[\s:=]$") | (span["before"] == "")).cast("double"),
    }


def _score_expression(model, features: list[Column]) -> Column:
    """The trees' weighted sum, written with built-in functions."""
    def tree(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction())
        split = node.split()
        return F.when(features[split.featureIndex()] <= split.threshold(), tree(node.leftChild())).otherwise(
            tree(node.rightChild()))

    return sum((tree(t._java_obj.rootNode()) * w
                for t, w in zip(model.trees, model.treeWeights)), F.lit(0.0))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def labelled_examples() -> list[tuple[str, str, float]]:
    """Made-up candidates with what stands before them: (before, value, whether it is personal data).

    Digits are drawn at random for each format, so the trees can't learn particular numbers.
    """
    choice = random.Random(7)
    fill = lambda form: "".join(choice.choice("0123456789") if c == "#" else c for c in form)
    numbers = [(f"{text}{before}", fill(form), label) for forms, befores, label in NUMBER_EXAMPLES
               for form in forms for before in befores for text in ("", "and so on, ", "as said before\n")]
    addresses = [(before, form.format(name=choice.choice(NAMES), host=choice.choice(NAMES)), label)
                 for forms, befores, label in ADDRESS_EXAMPLES for form in forms for before in befores for _ in range(3)]
    return numbers + addresses


def train_selector(spark: SparkSession):
    """Fit the trees on the labelled examples; returns a function of a span that tells whether to redact it.

    A third of the examples is held out. The threshold is the lowest score from which on these are
    personal data often enough.
    """
    names = list(_features(F.col("s")))
    examples = spark.createDataFrame(labelled_examples(), "before string, value string, label double").select(
        "label", F.pmod(F.hash("before", "value"), F.lit(3)).alias("fold"), F.struct("value", F.right("before", F.lit(CONTEXT)).alias("before")).alias("s"))
    rows = examples.select("label", "fold", *(c.alias(n) for n, c in _features(F.col("s")).items())).coalesce(1)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("fold > 0")))
    score = lambda features: F.round(_score_expression(model, features), 6)
    steps = (rows.where("fold = 0").groupBy(score([F.col(n) for n in names]).alias("score"))
             .agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect())
    threshold, right, total = float("inf"), 0, 0
    for row in steps:
        right, total = right + row["right"], total + row["all"]
        if right >= PRECISION * total:
            threshold = row["score"]
    return lambda span: score(list(_features(span).values())) >= threshold


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each whole text.

    Returns doc_id and one array of spans per kind: email, ip, card, phone, and the trees'
    additions ``number`` and ``address``, which overlap no certain span. A null text counts as
    empty and has no spans. The work for a text grows in proportion to its length and matches.
    Other columns are ignored, repeated rows give repeated results.
    """
    text, selected = F.coalesce(F.col("text"), F.lit("")), train_selector(docs.sparkSession)
    found = docs.select("doc_id", *(c.alias(kind) for kind, c in strict_spans(text).items()),
                        find_spans(text, NUMBER, r"[0-9](?:[^0-9]{0,2}[0-9]){6}").alias("number"),
                        find_spans(text, DISGUISED, r"(?i)[@(\[\x20](?:at|dot)?[)\]\x20]").alias("address"))

    def added(kind: str) -> Column:
        """Selected candidates apart from the certain spans, whose positions are compared only if there are any."""
        certain = F.concat("email", "ip", "card", "phone")
        return F.filter(F.filter(kind, selected), lambda s: ~_overlaps(s, certain))

    return found.select("doc_id", "email", "ip", "card", "phone", added("number").alias("number"), added("address").alias("address"))


def redact(text: Column, spans: Column, mask: str = "[redacted]") -> Column:
    """The text with each span masked; of overlapping spans the first masks from its start to its end."""
    parts = F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda done, s: F.when(
        s["start"] < done["at"], done).otherwise(F.struct(s["end"].alias("at"), F.concat(
            done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)).alias("out"))))
    return F.concat(parts["out"], F.substring(text, parts["at"] + 1, F.length(text)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and positions."""
    found = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    certain = {k: F.col(k) for k in ("email", "ip", "card", "phone")}
    return found.select(
        "doc_id", *(F.size(c).cast("long").alias(f"n_{k}") for k, c in certain.items()),
        F.sha2(joined(certain), 256).alias("base_sha256"),
        joined(certain | {k: F.col(k) for k in ("number", "address")}).alias("spans"))
