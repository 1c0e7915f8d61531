"""Places of pattern matches in texts, computed with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import let

FOUND = "array<struct<start:int,end:int>>"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def match_places(text: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Start and end (code points, end exclusive) of the leftmost non-overlapping matches that are ``valid``.

    What lies between matches and the matches themselves add up to the text, so their lengths give the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def places(gaps: Column) -> Column:
        sizes = F.transform(matches, lambda m, i: F.struct(
            F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("size"), valid(m).alias("valid")))

        def step(done: Column, x: Column) -> Column:
            start = done.at + x.gap
            found = F.array_append(done.found, F.struct(start.alias("start"), (start + x["size"]).alias("end")))
            return F.struct((start + x["size"]).alias("at"), F.when(x.valid, found).otherwise(done.found).alias("found"))

        return F.aggregate(sizes, F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found")), step).found

    return let(F.split(text, pattern), places)


def named_spans(kinds: list[tuple[str, Column]]) -> Column:
    """One array of the places of all kinds, by start, then in the order of ``kinds``."""

    def named(rank: int, kind: str, places: Column) -> Column:
        return F.transform(places, lambda p: F.struct(
            p.start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), p.end.alias("end")))

    return F.array_sort(F.concat(*(named(rank, *own) for rank, own in enumerate(kinds)))).cast(SPANS)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every span replaced by ``mask``; spans that overlap are replaced together."""
    merged = F.aggregate(spans, F.array().cast(FOUND), lambda done, s: F.when(
        F.coalesce(F.element_at(F.when(F.size(done) > 0, done), -1).end > s.start, F.lit(False)),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            F.element_at(F.when(F.size(done) > 0, done), -1).start.alias("start"),
            F.greatest(F.element_at(F.when(F.size(done) > 0, done), -1).end, s.end).alias("end"))))
    ).otherwise(F.array_append(done, F.struct(s.start.alias("start"), s.end.alias("end")))))

    def cut(places: Column) -> Column:
        kept = F.transform(places, lambda p, i: F.substring(
            text, F.coalesce(F.get(places, i - 1).end, F.lit(0)) + 1,
            p.start - F.coalesce(F.get(places, i - 1).end, F.lit(0))))
        rest = F.substring(text, F.element_at(places, -1).end + 1, F.length(text))
        return F.array_join(F.array_append(kept, rest), mask)

    return F.when(F.size(spans) > 0, let(merged, cut)).otherwise(text)
