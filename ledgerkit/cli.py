"""Command line: run the batch, publish a version, or run any job and store its result.

    python -m ledgerkit refresh --data-dir /data/ledger --version 2026-05-31
    python -m ledgerkit publish --version 2026-05-31 [--no-enforce] [--take-over]
    python -m ledgerkit rollback
    python -m ledgerkit job monthly_cashflow --data-dir /data/ledger --output /data/out/cashflow

The Spark session comes from the environment (``spark-submit`` settings or defaults); tables
are stored under the session's storage root (see ``sources.warehouse``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerkit.config import GateLimits, LedgerConfig
from ledgerkit.plans import batch, jobs
from ledgerkit.sources.tables import read_table
from ledgerkit.sources.warehouse import storage_root, write_table


def job_names() -> list[str]:
    """Public jobs of ``plans.jobs``: functions taking ``(spark, data_dir)``."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerkit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild, gate and publish one version")
    refresh.add_argument("--data-dir", required=True)
    refresh.add_argument("--version", required=True)
    refresh.add_argument("--window-start", default="2025-09-01")
    refresh.add_argument("--review-limit", type=int, default=GateLimits().review_volume)
    refresh.add_argument("--no-enforce", action="store_true")
    publish = sub.add_parser("publish", help="point the stable report names at a stored version")
    publish.add_argument("--version", required=True)
    publish.add_argument("--no-enforce", action="store_true")
    publish.add_argument("--take-over", action="store_true", help="set aside ordinary tables that hold the report names")
    sub.add_parser("rollback", help="show the version published before the current one")
    job = sub.add_parser("job", help="run one job and store its result as Parquet")
    job.add_argument("name", choices=job_names())
    job.add_argument("--data-dir", required=True)
    job.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerkit-{args.command}").getOrCreate()
    if args.command == "refresh":
        config = LedgerConfig(window_start=args.window_start,
                              limits=GateLimits(window_start=args.window_start, review_volume=args.review_limit))
        gate = batch.run_batch(read_table(spark, args.data_dir, "ledger_txns"), storage_root(spark), args.version,
                               config=config, enforce=not args.no_enforce)
        gate.show(truncate=False)
        return 1 if gate.where("status = 'FAIL'").count() and not args.no_enforce else 0
    if args.command == "publish":
        rows = batch.publish_report_versions(spark, storage_root(spark), args.version, enforce=not args.no_enforce,
                                             replace=args.take_over)
        rows.show(truncate=False)
        return 1 if rows.where("NOT published").count() else 0
    if args.command == "rollback":
        batch.roll_back_reports(spark, storage_root(spark)).show(truncate=False)
        return 0
    write_table(getattr(jobs, args.name)(spark, args.data_dir), args.output)
    return 0
