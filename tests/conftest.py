"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["ledger_txns", "bank_statement_lines", "card_statement_lines", "source_specs",
          "category_rules", "review_decisions"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("ledgerkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Use the session's checkpoint folder when one is configured; only set our own if not.
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerkit-test-ckpt-"))
    # Reports written by the tests go to a fresh folder of this run.
    session.conf.set("ledgerkit.warehouse", tempfile.mkdtemp(prefix="ledgerkit-test-wh-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 4) if isinstance(x, float) else str(x))) for x in row)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, columns=None):
    """Compare a Spark result and a DuckDB result as multisets of rows (floats within rel)."""
    cols = columns or list(spark_df.columns)
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in row) for row in duck_df[cols].itertuples(index=False, name=None)]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, cols):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or (a is None and b is None), (c, g, w)
                if a is not None:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6), (c, g, w)
            elif hasattr(a, "isoformat") and isinstance(b, str):
                assert a.isoformat() == b, (c, g, w)
            else:
                if isinstance(a, (dt.date, dt.datetime)) and isinstance(b, (dt.date, dt.datetime)) \
                        and type(a) is not type(b):
                    a, b = str(a)[:10], str(b)[:10]
                assert a == b, (c, g, w)
