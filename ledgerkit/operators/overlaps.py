"""Statement files that repeat each other's transactions under other names.

People export the same weeks twice, with other file names and other line numbers. Lines are alike
when card or account, date, amount and texts are equal. Equal purchases also occur in earnest, so
a group of alike lines stands for as many transactions as the file with most of them holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALIKE = ["statement_kind", "source_name", "txn_date", "amount", "merchant_raw", "description_raw"]
# Neighbouring lines that must be alike in both files before these count as overlapping.
NEIGHBOURS = 2


def merged_transactions(rows: DataFrame) -> DataFrame:
    """Per group of alike rows: the transactions it stands for, its lines, its files and the fullest one.

    ``rows`` are parsed statement rows of all files, with ``statement_kind`` and ``file_name``. A copy
    of a file under a new name, or a file cut in two between days, changes no number of transactions.
    """
    per_file = rows.groupBy(*ALIKE, "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*ALIKE).agg(
        F.max("n").alias("transactions"), F.sum("n").alias("lines"), F.count(F.lit(1)).alias("files"),
        F.min_by("file_name", F.struct(-F.col("n"), "file_name")).alias("fullest_file"))


def once_each(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows that hold each transaction once: of alike ones those of the fullest file."""
    kept = merged.select(*(F.col(c).alias(f"_{c}") for c in ALIKE), "fullest_file")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ALIKE))
    return rows.join(kept, same & (F.col("file_name") == F.col("fullest_file")), "left_semi")


def overlapping_files(rows: DataFrame) -> DataFrame:
    """Runs of lines that a file shares with an earlier one (by name), with first and last lines.

    Files are aligned by their pairs of neighbouring lines: the n-th occurrence of a pair in a file
    matches the n-th in the first file that has as many. Matches at a constant distance form a run.
    Every file is compared with the first holder only, so a passage in many files isn't paired off
    among them. A single shared line, such as the same purchase twice, is no overlap.
    """
    file = ["statement_kind", "file_name"]
    in_file = Window.partitionBy(*file).orderBy("line_no")
    alike = F.sha2(F.to_json(F.struct(*(c for c in ALIKE if c != "statement_kind")), {"ignoreNullFields": "false"}), 256)
    lines = rows.select(*file, "line_no", alike.alias("alike")).withColumn("place", F.row_number().over(in_file)).withColumn(
        "run", F.concat_ws(",", F.collect_list("alike").over(in_file.rowsBetween(0, NEIGHBOURS - 1)))).withColumn(
        "end_line", F.lead("line_no", NEIGHBOURS - 1).over(in_file)).where("end_line IS NOT NULL")
    lines = lines.withColumn("nth", F.row_number().over(Window.partitionBy(*file, "run").orderBy("line_no")))
    pair = ["statement_kind", "run", "nth"]
    first = lines.groupBy(pair).agg(F.min(F.struct("file_name", "place", "line_no", "end_line")).alias("first"))
    found = lines.join(first, pair).where(F.col("file_name") != F.col("first.file_name")).select(
        *file, F.col("first.file_name").alias("repeats_file"), "line_no", "end_line", "place",
        F.col("first.line_no").alias("other_line"), F.col("first.end_line").alias("other_end"),
        (F.col("place") - F.col("first.place")).alias("distance"))
    aligned = [*file, "repeats_file", "distance"]
    found = found.withColumn("island", F.col("place") - F.row_number().over(Window.partitionBy(aligned).orderBy("place")))
    return found.groupBy(*aligned, "island").agg(
        F.min("line_no").alias("first_line"), F.max("end_line").alias("last_line"),
        F.min("other_line").alias("repeats_first_line"), F.max("other_end").alias("repeats_last_line"),
        (F.count(F.lit(1)) + NEIGHBOURS - 1).alias("lines")).drop("distance", "island")
