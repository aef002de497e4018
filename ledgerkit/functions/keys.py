"""Dedup keys and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Business key of a transaction without a source id, in hashing order.
BUSINESS_KEY = (
    "source_name", "txn_date", "amount_raw", "merchant_raw", "description_raw",
    "transaction_kind",
)
KEY_SEPARATOR = "||"


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(col, 256)


# The trimmed source id when non-empty, else the SHA-256 of the business key: each part as
# text (a date as yyyy-MM-dd, a double in Java's shortest round-trip form such as 1280.0 or
# 1.0E7, which is Spark's string cast), NULL as '', joined with '||'.
DEDUP_KEY_SQL = (
    "coalesce(nullif(btrim(txn_id, ' '), ''), sha2(concat_ws('" + KEY_SEPARATOR + "', "
    + ", ".join(f"coalesce(CAST(`{c}` AS STRING), '')" for c in BUSINESS_KEY) + "), 256))")


def dedup_key() -> Column:
    """``canonical_dedup_key`` of a typed row (see ``DEDUP_KEY_SQL``)."""
    return F.expr(DEDUP_KEY_SQL)


def plain_decimal(col: Column, scale: int = 18) -> Column:
    """A double as plain decimal text without exponent or trailing zeros (``0.108333``)."""
    fixed = col.cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")
