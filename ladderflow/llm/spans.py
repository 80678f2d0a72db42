"""Positions of pattern matches in texts, with built-in functions only.

A span is a struct of `kind`, `start`, `end` (code points, end exclusive) and
the matched `value`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"


#: Matches that are folded into one list at a time. Each step copies its list, so lists stay short.
STEPS = 512


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` takes it, also inside other functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost non-overlapping matches of a pattern, in order.

    The text between matches and the matches themselves add up to the text, so
    their lengths give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda part: F.length(part))
    none = F.array().cast(f"array<{SPAN}>")
    short, long = f"struct<at:int,spans:array<{SPAN}>>", f"struct<at:int,spans:array<array<{SPAN}>>>"

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + x["gap"]
        end = start + F.length(x["value"])
        return F.struct(end, F.concat(s["spans"], F.array(F.struct(F.lit(kind), start, end, x["value"]).cast(SPAN)))).cast(short)

    def some(pieces: Column) -> Callable[[Column, Column], Column]:
        def walk(s: Column, first: Column) -> Column:
            folded = F.aggregate(F.slice(pieces, first, F.lit(STEPS)), F.struct(s["at"], none).cast(short), step)
            return bound(folded, lambda done: F.struct(done["at"], F.concat(s["spans"], F.array(done["spans"]))).cast(long))

        return walk

    def all_of(pieces: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), F.lit(STEPS))
        return F.flatten(F.aggregate(starts, F.struct(F.lit(0), F.array().cast(f"array<array<{SPAN}>>")).cast(long), some(pieces), lambda s: s["spans"]))

    return F.when(text.rlike(pattern), bound(F.arrays_zip(found.alias("value"), between.alias("gap")), all_of)).otherwise(none)


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """`kind:start:end` of each span, by start and then in the order of `kinds`, joined by commas."""
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s.start.alias("start"), F.array_position(F.array(*map(F.lit, kinds)), s.kind).alias("rank"), s.end.alias("end"), s.kind.alias("kind")
        ),
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with each span, or run of overlapping spans, replaced by `mask`."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))))
    state = "struct<at:int,parts:array<string>>"

    def step(s: Column, x: Column) -> Column:
        before = F.substring(text, s["at"] + 1, x["start"] - s["at"])
        parts = F.when(x["start"] >= s["at"], F.concat(s["parts"], F.array(before, F.lit(mask)))).otherwise(s["parts"])
        return F.struct(F.greatest(s["at"], x["end"]), parts).cast(state)

    walked = F.aggregate(
        ordered,
        F.struct(F.lit(0), F.array().cast("array<string>")).cast(state),
        step,
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, walked).otherwise(text)
