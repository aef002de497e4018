"""Column profile of a ledger load: NULL, empty and distinct counts per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, empty-or-space-only texts, distinct non-NULL values.

    The table is unpivoted to (column, value) pairs and counted per distinct pair first;
    that aggregation is combined map-side, so the shuffle carries distinct values per
    partition instead of all rows, and every column is profiled in the same pass.
    """
    text_cols = {f.name for f in ledger.schema.fields if isinstance(f.dataType, T.StringType)}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"),
                 F.lit(c in text_cols).alias("is_text"))
        for c in ledger.columns]))
    per_value = (ledger.select(pairs.alias("p")).select("p.*")
                 .groupBy("column_name", "v", "is_text").agg(F.count(F.lit(1)).alias("n")))
    blank = F.col("is_text") & (F.btrim(F.col("v"), F.lit(" ")) == "")
    counted = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("empty_count"),
        F.count("v").alias("distinct_count"))
    # An empty ledger still has its columns.
    names = ledger.sparkSession.createDataFrame([(c,) for c in ledger.columns], "column_name string")
    return names.join(counted, "column_name", "left").na.fill(0)
