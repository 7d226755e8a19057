"""Where patterns match in a text, with SQL functions only.

``regexp_extract_all`` gives the matches and ``split`` by the same pattern the text between them; their lengths, summed
up, are the positions, in characters. Patterns are Java regular expressions that never match an empty text. They use
possessive quantifiers, so that long runs need no deep recursion, and a look-behind where a run could otherwise be
tried again from each of its characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of context kept before a match.
CONTEXT = 40


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches from left to right: an array of (``start``, ``end``, ``found``, ``part``, ``before``), end exclusive;
    ``part`` is the capture group ``group``, ``before`` the last CONTEXT characters between the match and the one before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    zipped = F.arrays_zip(found.alias("found"), parts.alias("part"), F.split(text, pattern, -1).alias("gap"))
    nothing = F.array().cast("array<struct<start:int,end:int,found:string,part:string,before:string>>")

    def step(done: Column, now: Column) -> Column:
        start = done["at"] + F.length(now["gap"])
        end = start + F.length(now["found"])
        row = F.struct(start.alias("start"), end.alias("end"), now["found"].alias("found"), now["part"].alias("part"),
                       F.substring(now["gap"], -CONTEXT, CONTEXT).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["rows"], F.array(row)).alias("rows"))

    placed = F.aggregate(F.filter(zipped, lambda x: x["found"].isNotNull()), F.struct(F.lit(0).alias("at"), nothing.alias("rows")), step, lambda x: x["rows"])
    return F.when(text.rlike(pattern), placed).otherwise(nothing)


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def labelled(rows: Column, kind: str) -> Column:
    """(``start``, ``end``, ``kind``) of each match."""
    return F.transform(rows, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def number_of(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def all_of(arrays: list[Column]) -> Column:
    return reduce(F.concat, arrays[1:], arrays[0])
