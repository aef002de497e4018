"""Column-expression helpers shared by the operators (all built-in Spark expressions)."""

from ledgerkit.functions.text import (
    contains_any,
    first_match,
    lower_eq,
    strip_ascii_spaces,
)
from ledgerkit.functions.dates import iso_date, month_index, month_from_index
from ledgerkit.functions.keys import dedup_key, sha256_hex, plain_decimal

__all__ = [
    "contains_any", "first_match", "lower_eq", "strip_ascii_spaces",
    "iso_date", "month_index", "month_from_index", "dedup_key", "sha256_hex", "plain_decimal",
]
