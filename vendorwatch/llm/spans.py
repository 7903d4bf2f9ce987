"""Find, order and print spans of text with SQL functions. Places count code points; ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE, _OTHER = "￿", "￾"  # no characters; a text that holds the first is searched with the second instead
SPAN = "array<struct<start:int,kind:int,end:int,found:string>>"
CHUNK = 64  # parts of a text that are gone through together; an even number


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: str, pattern: str, kind: int, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in column ``text`` as (start, kind, end, found).

    Matches are enclosed in a mark and the text is split at the marks, so that
    every second part is a match and the parts' lengths give the places. Parts
    are gone through in chunks, so that a text may hold any number of matches.
    With ``context``, ``before`` holds up to so many characters before a match.
    """
    marked = F.regexp_replace(F.translate(text, _EDGE, _OTHER), pattern, f"{_EDGE}$0{_EDGE}")
    spans = SPAN.replace("found:string", "found:string,before:string") if context else SPAN

    def cut(parts: Column) -> Column:
        last = F.floor((F.size(parts) - 1) / CHUNK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda c: F.slice(parts, c * CHUNK + 1, F.lit(CHUNK)))

    def starts(chunks: Column) -> Column:
        sums = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda a, part: a + F.length(part)))
        return F.aggregate(sums, F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))

    def step(a: Column, part: Column) -> Column:
        end = a["at"] + F.length(part)
        fields = [a["at"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part.alias("found")]
        span = F.struct(*fields, *([a["before"].alias("before")] if context else []))
        found = F.when(a["inside"], F.concat(a["found"], F.array(span).cast(spans))).otherwise(a["found"])
        before = [F.right(F.concat(a["before"], part), F.lit(context)).alias("before")] if context else []
        return F.struct(end.alias("at"), (~a["inside"]).alias("inside"), found.alias("found"), *before)

    def within(chunks: Column, at: Column) -> Column:
        def found(chunk: Column, i: Column) -> Column:
            start = [F.get(at, i).alias("at"), F.lit(False).alias("inside"), F.array().cast(spans).alias("found")]
            if context:
                earlier = F.coalesce(F.array_join(F.get(chunks, i - 1), ""), F.lit(""))
                start.append(F.right(earlier, F.lit(context)).alias("before"))
            return F.aggregate(chunk, F.struct(*start), step, lambda a: a["found"])

        return F.flatten(F.transform(chunks, found))

    chunks = bound(F.split(marked, _EDGE), cut)
    return bound(chunks, lambda c: bound(starts(c), lambda at: within(c, at)))


def printed(spans: str | Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined with commas."""
    names = F.array(*map(F.lit, kinds))
    text = F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    )
    return F.array_join(text, ",")


def count_of(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart_from(spans: str | Column, others: str, kinds: int) -> Column:
    """Those of ``spans`` that overlap none of ``others``, whose kinds are 0 to ``kinds`` - 1.

    Spans of one kind are in order and don't overlap, so halving finds the first that ends after a span's start.
    """

    def overlaps(s: Column, same: Column) -> Column:
        def halve(a: Column, _: Column) -> Column:
            middle = F.floor((a["lo"] + a["hi"]) / 2).cast("int")
            later = F.coalesce(F.get(same, middle)["end"] > s["start"], F.lit(True))
            return F.struct(F.when(later, a["lo"]).otherwise(middle + 1).alias("lo"), F.when(later, middle).otherwise(a["hi"]).alias("hi"))

        whole = F.struct(F.lit(0).alias("lo"), F.size(same).alias("hi"))
        steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(same) + F.lit(1))).cast("int"))
        first = F.get(same, F.aggregate(steps, whole, halve, lambda a: a["lo"]))
        return F.coalesce(first["start"] < s["end"], F.lit(False))

    def of_kind(kind: int) -> Column:
        return F.filter(others, lambda o: o["kind"] == kind)

    by_kind = F.filter(F.array(*map(of_kind, range(kinds))), lambda same: F.size(same) > 0)
    return bound(by_kind, lambda kept: F.filter(spans, lambda s: ~F.exists(kept, lambda same: overlaps(s, same))))
