"""Where reports, gate rows, quarantines and stream state are stored.

Each build of a version goes to a new folder that is never written again, so results and
published reports that read an earlier build stay as they are. Everything lives under one root: by default ``<spark.checkpoint.dir>/ledgerkit``, which a
cluster points at shared storage, or the ``ledgerkit.warehouse`` setting when given. Tables
are Parquet directories written whole with ``mode("overwrite")`` so that a rerun replaces
rather than appends; versioned paths keep every build.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SETTING = "ledgerkit.warehouse"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, used to cut lineage with ``DataFrame.checkpoint``.

    On a cluster this must be shared storage named by ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh temporary folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="ledgerkit-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Root folder for the library's tables."""
    explicit = spark.conf.get(WAREHOUSE_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    base = _checkpoint_dir(spark)
    if not base:
        base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/ledgerkit"


def new_build(version: str) -> str:
    """A label for one more build of ``version``; labels sort by time and are never used again."""
    return f"{version}@{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def folder_names(spark: SparkSession, parent: str) -> list[str]:
    """Names of what lies in ``parent``, in order; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def complete_folders(spark: SparkSession, parent: str, prefix: str = "", table: str = "") -> list[str]:
    """Names of the folders in ``parent`` whose ``table`` (or own content) was written to its end, in order."""
    names = folder_names(spark, parent)
    done = lambda name: path_exists(spark, "/".join(x for x in (parent, name, table, "_SUCCESS") if x))
    return [name for name in names if name.startswith(prefix) and done(name)]


def latest_build(spark: SparkSession, root: str, version: str, table: str) -> str | None:
    """The last build of ``version`` that got as far as writing ``table``."""
    found = complete_folders(spark, f"{root.rstrip('/')}/versions", f"{version}@", table)
    return found[-1] if found else None


def version_path(root: str, version: str, name: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` in full and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_version_table(df: DataFrame, root: str, version: str, name: str) -> DataFrame:
    return write_table(df, version_path(root, version, name))


def read_version_table(spark: SparkSession, root: str, version: str, name: str) -> DataFrame:
    """A table of the version's last build that holds it."""
    build = latest_build(spark, root, version, name)
    if build is None:
        raise LookupError(f"version {version} has no stored {name}")
    return spark.read.parquet(version_path(root, build, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()
