"""Places of a pattern in a text, by Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Numbers added up in a list of their own. Every step copies the list so far, so lists are kept short.
RUN = 256


def once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running_totals(number, n: Column) -> Column:
    """Array of the sums of ``number(1)`` up to ``number(i)`` for each i up to ``n``, in time in proportion to ``n``."""
    last = lambda sums: F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0).cast("bigint"))
    none = F.array().cast("array<bigint>")

    def run(i: Column) -> Column:
        places = F.sequence(i * RUN + 1, F.least(n.cast("bigint"), (i + 1) * RUN))
        return F.aggregate(places, none, lambda sums, place: F.array_append(sums, last(sums) + number(place.cast("int"))))

    def joined(runs: Column) -> Column:
        before = F.aggregate(runs, F.array(F.lit(0).cast("bigint")), lambda sums, run: F.array_append(sums, last(sums) + last(run)))
        return once(before, lambda before: F.flatten(F.transform(runs, lambda run, i: F.transform(run, lambda x: x + F.get(before, i)))))

    return once(F.transform(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / RUN)), run), joined)


def find_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """Array of (start, end, value, before) of all leftmost matches that don't overlap.

    Places are in code points, ends exclusive. ``before`` has up to ``context``
    characters in front of the match, none of which belong to another match.
    Matches and the gaps between them add up to the places. A null text gives
    null.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def placed(both: Column) -> Column:
        found, gaps = both["found"], both["gaps"]
        ends = _running_totals(lambda i: (F.length(F.get(found, i - 1)) + F.length(F.get(gaps, i - 1))).cast("bigint"), F.size(found))

        def span(end: Column, i: Column) -> Column:
            value = F.get(found, i)
            before = F.substring(F.get(gaps, i), -context, context) if context else F.lit("")
            return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"), before.alias("before"))

        return F.transform(ends, span)

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string>>")
    return F.when(text.rlike(pattern), once(F.struct(found.alias("found"), gaps.alias("gaps")), placed)).when(text.isNotNull(), none)
