"""Raw statement lines survive a CSV round trip and ingest to the same ledger rows."""

from __future__ import annotations

import tempfile

import pytest

from ledgerkit.sources import statements
from ledgerkit.sources.tables import read_table
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("kind", ["bank", "card"])
def test_csv_round_trip(spark, kind):
    folder = data_dir("odd")
    lines = read_table(spark, folder, f"{kind}_statement_lines")
    specs = read_table(spark, folder, "source_specs")
    path = tempfile.mkdtemp(prefix="run-csv-") + "/lines"
    statements.write_statement_csv(lines, path)
    back = statements.read_statement_csv(spark, path, kind)
    assert rows(back) == rows(lines)
    ingest = statements.ingest_bank_lines if kind == "bank" else statements.ingest_card_lines
    assert rows(ingest(back, specs)) == rows(ingest(lines, specs))


def test_reingesting_replaces_rows(spark):
    from ledgerkit.plans import jobs
    folder = data_dir("sf0.001")
    first_bank = rows(jobs.ingest_bank_statements(spark, folder))
    first_card = rows(jobs.ingest_card_statements(spark, folder))
    assert rows(jobs.ingest_bank_statements(spark, folder)) == first_bank
    assert rows(jobs.ingest_card_statements(spark, folder)) == first_card
    assert len(first_bank) == len({(r[0], r[1]) for r in first_bank})


def test_ingest_statements_unions_both_kinds(spark):
    folder = data_dir("sf0.001")
    bank = read_table(spark, folder, "bank_statement_lines")
    card = read_table(spark, folder, "card_statement_lines")
    specs = read_table(spark, folder, "source_specs")
    both = statements.ingest_statements(bank, card, specs)
    assert both.count() == statements.ingest_bank_lines(bank, specs).count() + \
        statements.ingest_card_lines(card, specs).count()
