"""Typing the loaded ledger: strict dates, window cut, month key and normalised amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.config import WINDOW_START
from ledgerkit.functions.dates import iso_date
from ledgerkit.functions.text import sql_literal

# txn_date written exactly yyyy-MM-dd as a date, else NULL (never an error in ANSI mode).
ISO_DATE_SQL = "CASE WHEN txn_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(txn_date, 'yyyy-MM-dd') END"
SIGNED_AMOUNT_SQL = ("CASE WHEN lower(direction) = 'inflow' THEN abs(amount_raw) "
                     "WHEN lower(direction) = 'outflow' THEN -abs(amount_raw) ELSE amount_raw END")


def cast_types(ledger: DataFrame) -> DataFrame:
    """``txn_date`` as a date (NULL unless written exactly ``yyyy-MM-dd``); ``amount`` renamed
    ``amount_raw``. Never raises on bad text: such rows get a NULL date and are quarantined by
    :func:`rejected_ledger_rows`."""
    return ledger.selectExpr(*[
        f"{ISO_DATE_SQL} AS txn_date" if c == "txn_date" else "amount AS amount_raw" if c == "amount" else f"`{c}`"
        for c in schema.LEDGER_COLUMNS])


def filter_window(typed: DataFrame, window_start: str = WINDOW_START) -> DataFrame:
    """Rows on or after the window start; NULL dates drop out. No upper bound."""
    return typed.where(f"txn_date >= CAST({sql_literal(window_start)} AS DATE)")


def add_month_key(typed: DataFrame) -> DataFrame:
    """``year_month`` as ``yyyy-MM`` from the transaction date (never the statement month)."""
    return typed.selectExpr("*", "date_format(txn_date, 'yyyy-MM') AS year_month")


def normalize_amounts(typed: DataFrame) -> DataFrame:
    """``amount_abs``, and ``amount_signed``: +abs for an inflow, -abs for an outflow and the raw
    amount for any other direction (lower-cased, not trimmed)."""
    return typed.selectExpr("*", "abs(amount_raw) AS amount_abs", SIGNED_AMOUNT_SQL + " AS amount_signed")


def typed_ledger(ledger: DataFrame, window_start: str = WINDOW_START) -> DataFrame:
    """Rows whose ``txn_date`` is a real ``yyyy-MM-dd`` date on or after ``window_start``.

    Adds ``year_month``, ``amount_abs`` and ``amount_signed``; renames ``amount`` to
    ``amount_raw``. Repeated rows are kept. Unreadable dates drop out here and are listed by
    :func:`rejected_ledger_rows` instead of failing the batch.
    """
    # The string comparison is implied by the date test (ISO text sorts like its date) and
    # lets the Parquet reader skip row groups by their min/max statistics.
    prefiltered = ledger.where(f"txn_date >= {sql_literal(window_start)}")
    return normalize_amounts(add_month_key(filter_window(cast_types(prefiltered), window_start)))


def date_rejection_reason(txn_date: Column) -> Column:
    """Why a ``txn_date`` cannot be read, or NULL when it is a real ``yyyy-MM-dd`` date."""
    return (F.when(txn_date.isNull(), "null_date")
             .when(F.btrim(txn_date, F.lit(" ")) == "", "empty_date")
             .when(iso_date(txn_date).isNull(), "bad_date_format"))


def rejected_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows quarantined for an unreadable ``txn_date``, with the reason."""
    reason = date_rejection_reason(F.col("txn_date"))
    return (ledger.select("txn_id", "run_id", "source_name", "txn_date", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))
