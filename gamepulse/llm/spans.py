"""Places of regular-expression matches in texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start: int, order: int, end: int, kind: string>>"


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def found(text: Column, kind: str, order: int, pattern: str | Column,
          valid: Callable[[Column], Column] | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` that are ``valid``.

    Positions count code points from 0, the end exclusive. ``order`` ranks kinds that start
    at the same place. Texts between matches give the distances from one to the next. Matches
    are placed in blocks, so that a text with many of them isn't copied at each.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    gaps = F.transform(F.split(text, regex, -1), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"))
    none = F.expr(f"cast(array() as {SPAN})")

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind")))
        good = x["match"].isNotNull() if valid is None else x["match"].isNotNull() & valid(x["match"])
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def block(state: Column, part: Column) -> Column:
        placed = F.aggregate(part, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return once(placed, lambda x: F.struct(x["at"].alias("at"), F.concat(state["spans"], x["spans"]).alias("spans")))

    def blocks(every: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(every))).cast("int")
        parts = F.transform(F.sequence(F.lit(1), F.size(every), width), lambda i: F.slice(every, i, width))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), block, lambda s: s["spans"])

    return F.when(F.regexp_like(text, regex), once(steps, blocks)).otherwise(none)


def rendered(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start and then kind."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, labels: dict[str, str]) -> Column:
    """``text`` with each span replaced by its kind's label, or else by its kind in brackets.

    Of spans that overlap, the first by start counts and the later ones only hide more text.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    named = F.create_map(*[F.lit(x) for item in {"": "", **labels}.items() for x in item])

    def step(state: Column, s: Column) -> Column:
        label = F.coalesce(named[s["kind"]], F.concat(F.lit("["), s["kind"], F.lit("]")))
        new = F.concat(state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), label)
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], new).otherwise(state["text"]).alias("text"))

    return F.aggregate(F.array_sort(spans), start, step,
                       lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
