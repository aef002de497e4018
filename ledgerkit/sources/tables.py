"""Reading input tables by name with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerkit import schema


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or holds it with another type."""


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    # Timestamps with and without a zone are both accepted as load times.
    ts = (T.TimestampType, T.TimestampNTZType)
    if isinstance(actual, ts) and isinstance(declared, ts):
        return True
    # Narrower integers widen losslessly.
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    return isinstance(actual, ints) and isinstance(declared, ints) and (
        ints.index(type(actual)) <= ints.index(type(declared)))


def conform(df: DataFrame, declared: T.StructType, name: str = "input") -> DataFrame:
    """Select the declared columns by name, in declared order, checking their types.

    Extra columns are ignored, so wider exports still load; a missing column or a column of
    an incompatible type raises :class:`SchemaMismatch` before any job runs.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif not _compatible(actual[f.name], f.dataType):
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.selectExpr(*[
        f"`{f.name}`" if actual[f.name] == f.dataType else f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in declared.fields
    ])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from ``<data_dir>/<name>.parquet``."""
    return conform(spark.read.parquet(table_path(data_dir, name)), schema.TABLES[name], name)


def read_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Read the 21 ledger columns from a catalog table name or a Parquet path."""
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return conform(df, schema.LEDGER, "ledger")
