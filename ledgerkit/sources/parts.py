"""Stored tables made of parts that can be replaced one by one.

A part is a month or a range of keys. Each change writes the parts it touches to folders of its
own and then a small list that says where every part now lies. The list is what counts: until it
is complete, readers see all parts as before; afterwards they see all changes at once. Folders are
never written again, so results that read earlier parts stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.sources.warehouse import complete_folders, folder_names, write_table

PART = "part"
LIST_SCHEMA = "stored_table string, part string, label string"


def parts(spark: SparkSession, root: str, before: str | None = None) -> dict[tuple[str, str], str]:
    """The label under which each (table, part) lies, after all changes or those before a label."""
    done = [label for label in complete_folders(spark, f"{root}/parts") if before is None or label < before]
    if not done:
        return {}
    # One row per part: parts are months or a set number of key ranges, not rows.
    rows = spark.read.schema(LIST_SCHEMA).parquet(f"{root}/parts/{done[-1]}").collect()
    return {(r["stored_table"], r["part"]): r["label"] for r in rows}


def write_parts(df: DataFrame, root: str, label: str, table: str, folders: bool = True,
                rebalance: bool = True) -> DataFrame:
    """Write the parts that ``df`` holds (column ``part``) and return them read back; not yet visible.

    Each part gets a folder, so others' files aren't opened to read it. Without ``folders`` all share
    files, which suits many small parts. Without ``rebalance`` tasks write the rows they have, which suits
    rows that already lie together by part.
    """
    path = f"{root}/rows/{label}/{table}"
    if folders:
        (df.hint("rebalance", PART) if rebalance else df).write.mode("overwrite").partitionBy(PART).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_parts(spark: SparkSession, root: str, label: str, table: str) -> set[str]:
    """Parts of a table that have a folder under ``label``."""
    return {name.removeprefix(f"{PART}=") for name in folder_names(spark, f"{root}/rows/{label}/{table}")
            if name.startswith(f"{PART}=")}


def show_parts(spark: SparkSession, root: str, label: str, touched: dict[str, set[str]]) -> None:
    """Make the parts written under ``label`` visible, all at once.

    ``touched`` names the changed parts of each table; one for which nothing was written is empty
    from now on.
    """
    shown = {k: v for k, v in parts(spark, root, label).items() if k[1] not in touched.get(k[0], ())}
    for table, changed in touched.items():
        folders = written_parts(spark, root, label, table)
        shown |= {(table, part): label for part in folders or changed}
    rows = [(table, part, where) for (table, part), where in shown.items()]
    write_table(spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1), f"{root}/parts/{label}")


def read_parts(spark: SparkSession, root: str, table: str, schema: T.StructType, only: set[str] | None = None,
               before: str | None = None) -> DataFrame:
    """The rows of a table, or of some of its parts; other parts' folders are not opened."""
    found: dict[str, list[str]] = {}
    for (name, part), label in parts(spark, root, before).items():
        if name == table and (only is None or part in only):
            found.setdefault(label, []).append(part)
    stored = T.StructType([*schema.fields, T.StructField(PART, T.StringType())])
    frames = [spark.read.schema(stored).parquet(f"{root}/rows/{label}/{table}").where(F.col(PART).isin(*some)).select(*schema.names)
              for label, some in found.items()]
    return reduce(DataFrame.unionAll, frames) if frames else spark.createDataFrame([], schema)
