"""Text predicates: literal substring tests and ordered first-match rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(col: Column, keywords: Iterable[str]) -> Column:
    """True when ``col`` contains one of the keywords as a literal substring.

    The test is case- and width-sensitive and uses no regular expression, so characters
    such as ``)`` or ``.`` need no escaping. NULL text gives NULL (no match in a rule).
    """
    keywords = list(keywords)
    if not keywords:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [col.contains(F.lit(k)) for k in keywords])


def first_match(rules: Sequence[tuple[Column, Column | str]], otherwise: Column | str | None) -> Column:
    """Compile an ordered rule list into one ``CASE WHEN``; a NULL condition is no match."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if otherwise is None:
        return expr
    return expr.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))


def lower_eq(col: Column, value: str) -> Column:
    """``lower(col) = value``: case-folded but not trimmed."""
    return F.lower(col) == F.lit(value)


def strip_ascii_spaces(col: Column) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs and full-width spaces stay)."""
    return F.btrim(col, F.lit(" "))


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def contains_any_sql(column: str, keywords: Iterable[str]) -> str:
    """SQL text of :func:`contains_any`: a literal substring test per keyword, OR-ed."""
    tests = [f"contains({column}, {sql_literal(k)})" for k in keywords]
    return "(" + " OR ".join(tests) + ")" if tests else "false"


def first_match_sql(rules: Sequence[tuple[str, str]], otherwise: str | None) -> str:
    """SQL text of an ordered ``CASE WHEN`` (first match wins, NULL condition no match)."""
    branches = " ".join(f"WHEN {cond} THEN {value}" for cond, value in rules)
    tail = f" ELSE {otherwise}" if otherwise is not None else ""
    return f"CASE {branches}{tail} END"
