"""The command line runs jobs and the batch."""

from __future__ import annotations

import tempfile

from ledgerkit import cli, schema
from tests.conftest import data_dir


def test_every_listed_job_is_offered():
    names = cli.job_names()
    assert "monthly_cashflow" in names and "ledger_batch_refresh" in names and len(names) > 80


def shown_version(spark):
    """The version that the catalog's report names show, by the files they read."""
    return {part.split("@")[0] for name in schema.REPORT_NAMES for file in spark.table(name).inputFiles()
            for part in file.split("/") if part.startswith("cli_")}


def test_job_and_refresh_commands(spark):
    out = tempfile.mkdtemp(prefix="run-cli-") + "/cashflow"
    assert cli.main(["job", "monthly_cashflow", "--data-dir", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 8
    refresh = ["refresh", "--data-dir", data_dir("sf0.001"), "--review-limit", "1000", "--version"]
    assert cli.main([*refresh, "cli_v1"]) == cli.main([*refresh, "cli_v2"]) == 0
    assert cli.main(["rollback"]) == 0 and shown_version(spark) == {"cli_v1"}
    assert cli.main(["publish", "--version", "cli_v2", "--take-over"]) == 0 and shown_version(spark) == {"cli_v2"}
