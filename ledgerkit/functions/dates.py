"""Strict date parsing and calendar-month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SLASH_DATE_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def _strict(col: Column, pattern: str, fmt: str) -> Column:
    # The pattern check rules out text the parser would accept loosely; try_to_date then
    # rejects impossible calendar dates (2025-02-30) without raising under ANSI mode.
    return F.when(col.rlike(pattern), F.try_to_date(col, fmt))


def iso_date(col: Column) -> Column:
    """The date written exactly ``yyyy-MM-dd``, else NULL (never an error)."""
    return _strict(col, ISO_DATE_PATTERN, "yyyy-MM-dd")


def slash_date(col: Column) -> Column:
    """The date written exactly ``yyyy/MM/dd``, else NULL."""
    return _strict(col, SLASH_DATE_PATTERN, "yyyy/MM/dd")


def iso_or_slash_date(col: Column) -> Column:
    return F.coalesce(iso_date(col), slash_date(col))


def month_index(year_month: Column) -> Column:
    """``yyyy-MM`` text to a month number (year * 12 + month - 1) for calendar arithmetic."""
    return (F.substring(year_month, 1, 4).cast("int") * 12
            + F.substring(year_month, 6, 2).cast("int") - 1)


def month_from_index(idx: Column) -> Column:
    """Inverse of :func:`month_index`."""
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))
