"""Removal of repeated passages by content-defined chunks of lines.

A text is cut into lines at line, sentence and clause ends, and what is still long between words.
A rolling hash over the hashes of neighbouring lines picks pairs of lines as boundaries, so a
passage has the same ones wherever it stands. A boundary that occurred before, anywhere in the
corpus, lines its document up with the first copy's. From there the bytes of the lines are compared
in both directions, as far as the boundaries beside it: equal lines that go on further hold these
too. Equal stretches of several lines are removed. All steps are built-in functions and joins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.tables import read_corpus_table
from ledgerkit.sources.warehouse import storage_root, write_table

LINE_END = r"(?<=\n)|(?<=[.!?,;]\x20)"
# Where long lines may be cut: after white space, or any letter of scripts without blanks.
WORD_END = r"(?<=\s)|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"
PIECE_WORDS = 8
# So many equal lines in a row are a passage, whatever their length. Two or three short ones, such
# as "Yes, of course.", also repeat by chance; they need so many characters.
LEAST_LINES, LEAST_CHARS = 4, 200
# A quarter of all hashes is below this.
VERY_SMALL = -2**62


def _let(value: Column, body) -> Column:
    """Compute ``value`` once for all its uses in ``body``."""
    return F.transform(F.array(value), body)[0]


def _pieces(line: Column) -> Column:
    """A long line in pieces of some words, which end where the hash of two neighbouring words says so."""
    def cut(words: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: (i == F.size(words)) | (
            F.pmod(F.xxhash64(F.get(words, i - 2), F.get(words, i - 1)), F.lit(PIECE_WORDS)) == 0))
        return _let(ends, lambda e: F.transform(e, lambda end, k: _let(F.coalesce(F.get(e, k - 1), F.lit(0)), lambda start: (
            F.array_join(F.slice(words, start + 1, end - start), "")))))

    return _let(F.split(line, WORD_END, -1), cut)


def lines_of(text: Column) -> Column:
    """The text's lines in order, long ones in pieces; joined, they give the text."""
    return F.flatten(F.transform(F.split(text, LINE_END, -1), lambda line: F.when(
        F.length(line) >= LEAST_CHARS, _pieces(line)).otherwise(F.array(line))))


def chunks_of(text: Column) -> Column:
    """The text's boundaries: first line, hash, and the lines ``low`` to ``high`` up to the boundaries beside it.

    A boundary is two lines whose rolling hash is smaller than those beside it, so it depends on
    few lines around it. Very small hashes always count, since at the ends of a passage the lines
    beside it differ. Blanks and line breaks after a line separate it and aren't part of it.
    """
    def smallest(rolled: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(rolled) - 1), lambda i: F.get(rolled, i).isNotNull() & (
            (F.get(rolled, i) < VERY_SMALL) | F.coalesce(F.get(rolled, i) < F.get(rolled, i - 1), F.lit(True)) & F.coalesce(
                F.get(rolled, i) <= F.get(rolled, i + 1), F.lit(True))))

    hashes = F.transform(lines_of(text), lambda line: F.xxhash64(F.rtrim(line, F.lit(" \n"))))
    return _let(_let(hashes, lambda h: F.transform(h, lambda x, i: x.bitwiseXOR(F.shiftleft(F.get(h, i - 1), 1)))),
                lambda rolled: _let(smallest(rolled), lambda found: F.transform(found, lambda i, k: F.struct(
                    (i - 1).alias("start"), F.get(rolled, i).alias("hash"), F.coalesce(F.get(found, k - 1) - 1, F.lit(0)).alias("low"),
                    F.coalesce(F.get(found, k + 1) + 1, F.size(rolled)).alias("high")))))


def find_repeated_chunks(docs: DataFrame, folder: str) -> DataFrame:
    """Boundaries whose hash occurred before: doc_id, start, low, high, and the first copy's first_doc and first_start.

    First copies are those with the smallest doc_id, then place. Counts combine before their
    shuffle, and the join can split a boundary that very many documents share. All boundaries are
    stored in ``folder`` first, so the texts are cut once.
    """
    docs.select("doc_id", F.explode(chunks_of(F.coalesce("text", F.lit("")))).alias("c")).select("doc_id", "c.*").write.parquet(folder)
    chunks = docs.sparkSession.read.parquet(folder)
    first = chunks.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    return chunks.join(first.where("n > 1"), "hash").where("struct(doc_id, start) > first").select(
        "doc_id", "start", "low", "high", F.col("first.doc_id").alias("first_doc"), F.col("first.start").alias("first_start"))


def line_up(repeated: DataFrame) -> DataFrame:
    """The stretches to compare: doc_id and its line ``at``, with first_doc's lines from ``start`` to ``end``.

    All boundaries that stand equally far from their first copies in one document share a stretch.
    """
    shift = F.col("start") - F.col("first_start")
    return repeated.groupBy("doc_id", "first_doc", shift.alias("shift")).agg(
        F.greatest(F.min("low") - F.col("shift"), F.lit(0)).alias("start"), (F.max("high") - F.col("shift")).alias("end")).select(
        "doc_id", (F.col("start") + F.col("shift")).alias("at"), "first_doc", "start", "end")


def equal_stretches(lines: Column, at: Column, others: Column) -> Column:
    """Where ``lines`` from ``at`` on equal ``others`` for long enough: first line and line after the last."""
    equal = F.zip_with(F.slice(lines, at + 1, F.size(others)), others,
                       lambda a, b: F.coalesce(F.rtrim(a, F.lit(" \n")) == F.rtrim(b, F.lit(" \n")), F.lit(False)))
    breaks = _let(equal, lambda e: F.filter(F.sequence(F.lit(0), F.size(e)), lambda i: ~F.coalesce(F.get(e, i), F.lit(False))))
    stretches = _let(breaks, lambda b: F.transform(b, lambda end, k: F.struct(
        (at + F.coalesce(F.get(b, k - 1) + 1, F.lit(0))).alias("start"), (at + end).alias("end"))))
    return F.filter(stretches, lambda s: (s["end"] - s["start"] >= LEAST_LINES) | (s["end"] - s["start"] > 1) & (
        F.length(F.array_join(F.slice(lines, s["start"] + 1, s["end"] - s["start"]), "")) >= LEAST_CHARS))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """doc_id, the text without repeated passages, and the number of removed characters.

    Null texts stay null and empty ones empty. Within one document later copies go too. Single
    lines, and two or three short ones, stay however often they occur. Of repeated rows the one with
    the smallest doc_id stays whole. Very long texts are cut like others. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    # An id that can't be null spares a filter, so both joins below share one shuffle of the texts.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), "text")
    stretches = write_table(line_up(find_repeated_chunks(docs, f"{folder}/boundaries")), f"{folder}/stretches")
    # The first copies' lines, for the comparison.
    wanted = stretches.groupBy(F.col("first_doc").alias("doc_id")).agg(F.collect_set(F.struct("start", "end")).alias("wanted"))
    firsts = docs.join(wanted, "doc_id").select(F.col("doc_id").alias("first_doc"), F.explode(_let(
        lines_of(F.col("text")), lambda lines: F.transform("wanted", lambda w: F.struct(
            w["start"].alias("start"), w["end"].alias("end"),
            F.slice(lines, w["start"] + 1, w["end"] - w["start"]).alias("lines"))))).alias("c")).select("first_doc", "c.*")
    suspects = stretches.join(firsts, ["first_doc", "start", "end"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "lines")).alias("copies"))
    kept = _let(lines_of(F.col("text")), lambda lines: _let(
        F.flatten(F.transform("copies", lambda c: equal_stretches(lines, c["at"], c["lines"]))),
        lambda gone: F.array_join(F.filter(lines, lambda _, i: ~F.exists(gone, lambda s: (s["start"] <= i) & (i < s["end"]))), "")))
    return docs.join(suspects, "doc_id", "left").select(
        "doc_id", F.when(F.col("copies").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
        F.col("text")).select("doc_id", F.col("kept_text").alias("text"), F.coalesce(
            F.length("text") - F.length("kept_text"), F.lit(0)).cast("long").alias("n_removed"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated chunks cut out; those that lose their whole text go."""
    cut = remove_repeated_chunks(docs).where("n_removed > 0").select(
        F.col("doc_id").alias("_cut"), F.col("text").alias("_text"))
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.col("_text"))
    columns = {"text": text, "n_chars": F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(F.length("_text"))
               } if "n_chars" in docs.columns else {"text": text}
    joined = docs.join(cut, docs["doc_id"] == cut["_cut"], "left").where("_cut IS NULL OR trim(_text) != ''")
    return joined.select(*(columns.get(c, F.col(c)).alias(c) for c in docs.columns))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after the removal of repeated passages."""
    return remove_repeated_chunks(read_corpus_table(spark, data_dir, "documents"))
