"""Positions of pattern matches in a text, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NONE = "array<struct<start:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """start, end (exclusive, in code points) and a group of every match.

    Splitting a text by the pattern gives what lies between the matches, so the
    running sum of both lengths gives the positions. A text without a match
    costs one search.
    """
    whole, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.slice(F.arrays_zip(between.alias("b"), whole.alias("w"), value.alias("v")),
                   F.lit(1), F.size(whole))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_NONE).alias("spans"))

    def add(found: Column, row: Column) -> Column:
        start = found["at"] + F.length(row["b"])
        end = start + F.length(row["w"])
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), row["v"].alias("value")))).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(rows, empty, add, lambda found: found["spans"])
                  ).otherwise(F.array().cast(_NONE))


def labelled(spans: Column, kind: str, order: int) -> Column:
    """The spans with their kind and the kind's place in the order of kinds."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value")))


def written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
