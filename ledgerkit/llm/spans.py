"""Spans of text as arrays of (start, end, value, before), found with built-in functions only.

Positions count code points, the end is exclusive. ``before`` holds the last characters in
front of a span, since its previous span of the same kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 24
# Matches whose positions are added up together.
BLOCK = 256
SPAN = "struct<start:int,end:int,value:string,before:string>"


def let(value: Column, body) -> Column:
    """Compute ``value`` once for all its uses in ``body``."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, pattern: str, only_if: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in order.

    The text between the matches gives their positions. They are added up within blocks of
    matches and over the blocks, so the work grows with the matches and not with their square.
    ``only_if`` is a cheap necessary condition (a pattern) that saves most texts the full search.
    """
    none = F.array().cast(f"array<{SPAN}>")
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"),
                                    value.alias("value")))
    blocks = let(pieces, lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / BLOCK).cast("int")), lambda b: F.slice(p, b * BLOCK + 1, BLOCK)))

    def length(block):
        return F.aggregate(block, F.lit(0), lambda n, x: n + x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0)))

    def step(done, piece):
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"),
                        piece["before"].alias("before"))
        return F.when(piece["value"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    def spans(blocks):
        starts = F.aggregate(F.transform(blocks, length), F.array(F.lit(0)),
                             lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
        return let(starts, lambda at: F.flatten(F.transform(blocks, lambda block, i: F.aggregate(
            block, F.struct(F.get(at, i).alias("at"), none.alias("spans")), step, lambda done: done["spans"]))))

    found = let(blocks, spans)
    return found if only_if is None else F.when(text.rlike(only_if), found).otherwise(none)


def joined(kinds: dict[str, Column]) -> Column:
    """All spans as ``kind:start:end``, by start and then in the order of ``kinds``, comma-joined."""
    def tagged(place: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    every = F.concat(*(tagged(i, kind, spans) for i, (kind, spans) in enumerate(kinds.items())))
    return F.array_join(F.transform(F.array_sort(every), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
