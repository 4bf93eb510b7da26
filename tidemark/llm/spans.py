"""Finds where a regular expression matches, with Spark's own string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:bigint,end:bigint,found:string>>"


def locate(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as (start, end, found), in code points, end exclusive.

    Splitting at the pattern gives the gaps between the matches; gaps and matches together give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(F.length(gap).cast("bigint").alias("gap"), match.alias("found")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["found"])
        span = F.struct(start.alias("start"), end.alias("end"), step["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(steps, begin, add, lambda done: done["spans"])).otherwise(F.array().cast(SPAN))


def labelled(spans: Column, rank: int, kind: str, score: Column | float = 1.0) -> Column:
    """The spans with a kind, its place in the list of kinds and a score, as ``FINDING`` structs."""
    return F.transform(spans, lambda s: F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                 s["end"].alias("end"), (F.lit(score) if isinstance(score, float) else score).alias("score")))


def joined(findings: Column, by_start: bool) -> Column:
    """``kind:start:end`` of all findings, comma-joined, ordered by start and kind or by kind and start."""
    keys = ("start", "rank") if by_start else ("rank", "start")
    ordered = F.array_sort(F.transform(findings, lambda s: F.struct(*(s[k] for k in (*keys, "end", "kind")))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda s: s["kind"] == kind)).cast("bigint")
