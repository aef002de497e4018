"""Secrets in texts, with multipart credentials linked across their parts.

Strong patterns report a secret on their own. Weaker parts (an account name, a random-looking
value, an endpoint) are common in harmless text, so each is reported only when parts that
complete it lie near it in the same document. An interval join over short scopes finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.spans import find_spans, joined
from ledgerkit.llm.tables import read_corpus_table
from ledgerkit.sources.warehouse import ensure_checkpoint_dir

ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
ASSIGNED_VALUE = r"""^[A-Za-z_]+["']?\x20*+[:=]\x20*+["']?"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
# Weak parts of a credential.
IDENTIFIER = r"""(?i)(?<![a-z0-9_])(?:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20{0,4}[:=]\x20{0,4}["']?[a-z0-9._@+-]{3,}+"""
VALUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9a-z+/_=-]*+[A-Z])[A-Za-z0-9+/_=-]{16,}+(?![A-Za-z0-9+/_=-])"
ENDPOINT = r"(?<![a-z])(?:https?|jdbc:[a-z]{2,12}|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|s3)://[^\s\"'<>]{4,}+"

# Parts belong together when at most so many characters lie between them.
SCOPE = 200
# The roles that complete a part of each role.
COMPLETED_BY = {"identifier": ["value", "assign", "hex"], "value": ["identifier", "access"],
                "endpoint": ["value", "assign", "hex", "access"]}


def strong_spans(text: Column) -> dict[str, Column]:
    """Secrets that stand on their own, by kind; matches that are too short are dropped."""
    return {
        "assign": F.filter(find_spans(text, ASSIGN, "(?i)pass|secret|token|api"), lambda s: F.length(
            F.regexp_replace(s["value"], ASSIGNED_VALUE, "")) >= 8),
        "access": find_spans(text, ACCESS, "AKIA"),
        "hex": find_spans(text, HEX, "[0-9a-f]{32}"),
    }


def weak_spans(text: Column) -> dict[str, Column]:
    return {"identifier": find_spans(text, IDENTIFIER, "(?i)user|login|account|client|access"),
            "value": find_spans(text, VALUE, "[0-9]"), "endpoint": find_spans(text, ENDPOINT, "://")}


def link_parts(found: DataFrame) -> DataFrame:
    """Weak parts with a complementary part within ``SCOPE`` characters: doc_id, role, start, end.

    Parts are joined on the document and scopes of fixed width. Each stands in every scope that
    it covers, and is also offered to the scopes before and after. A scope has room for few
    parts, so pairs stay few.
    """
    def of_role(role: str) -> Column:
        return F.transform(role, lambda s: F.struct(F.lit(role).alias("role"), s["start"].alias("start"),
                                                    s["end"].alias("end")))

    roles = ("identifier", "value", "endpoint", "assign", "access", "hex")
    parts = found.select("doc_id", F.explode(F.concat(*map(of_role, roles))).alias("p")).select("doc_id", "p.*")
    first, last = F.floor(F.col("start") / SCOPE), F.floor((F.col("end") - 1) / SCOPE)
    weak = parts.where(F.col("role").isin(*COMPLETED_BY)).withColumn("scope", F.explode(F.sequence(first, last))).withColumn("needs", F.expr(
        "CASE role " + " ".join(f"WHEN '{r}' THEN array({', '.join(map(repr, c))})" for r, c in COMPLETED_BY.items())
        + " END"))
    others = parts.select("doc_id", F.col("role").alias("other"), F.col("start").alias("other_start"),
                          F.col("end").alias("other_end"), F.explode(F.sequence(first - 1, last + 1)).alias("scope"))
    near = (F.col("other_start") - F.col("end") <= SCOPE) & (F.col("start") - F.col("other_end") <= SCOPE) & F.array_contains("needs", F.col("other"))
    return weak.join(others.withColumnRenamed("doc_id", "other_doc").withColumnRenamed("scope", "other_scope"),
                     (F.col("doc_id") == F.col("other_doc")) & (F.col("scope") == F.col("other_scope")) & near,
                     "left_semi").select("doc_id", "role", "start", "end").distinct()


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each whole text: doc_id and an array of spans per kind.

    Kinds are assign, access, hex, and ``linked``: weak parts (identifier, value, endpoint) with
    their complement near them, outside the strong spans. A null text counts as empty and has no
    spans; other columns are ignored. Documents are told apart by doc_id. The work for a text grows in
    proportion to its length and matches.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = strong_spans(text) | weak_spans(text)
    found = docs.select("doc_id", *(F.transform(c, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
                                    .alias(k) for k, c in kinds.items())).checkpoint()
    several = F.size("identifier") + F.size("value") + F.size("endpoint") > 0
    linked = link_parts(found.where(several)).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("linked"))
    strong = F.concat("assign", "access", "hex")
    outside = lambda s: ~F.exists(strong, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return found.join(linked, "doc_id", "left").select(
        "doc_id", "assign", "access", "hex",
        F.coalesce(F.filter("linked", outside), F.array().cast("array<struct<start:int,end:int>>")).alias("linked"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and positions."""
    found = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    strong = {k: F.col(k) for k in ("assign", "access", "hex")}
    return found.select(
        "doc_id", *(F.size(c).cast("long").alias(f"n_{k}") for k, c in strong.items()),
        F.sha2(joined(strong), 256).alias("base_sha256"), joined(strong | {"linked": F.col("linked")}).alias("spans"))
