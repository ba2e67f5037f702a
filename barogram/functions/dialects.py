"""The two ways the jobs read an observation line.

``strict`` is the stream job's parser. The whole line is trimmed and split at
commas (quotes are ordinary characters, trailing empty fields disappear as
with Java's ``String.split``). Fields 3, 4 and 5 are checked in turn: a field
that is absent makes the line ``malformed``, a field that is exactly ``NA``
after trimming makes it ``missing``. Otherwise every measure must be a number,
else the line is ``malformed``. A null line is ``malformed`` too.

``lenient`` is the delimited text table of the batch jobs. Fields are split at
commas and kept as they are; absent fields and ``\\N`` are null, measures that
are no number are null, and the empty string stays empty.

Both return plain column expressions, so they stay inside whole-stage code
generation and work on batch and streaming input alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barogram.functions.numbers import NUMBER_SYNTAX, cast_number, parse_padded_number
from barogram.functions.text import jtrim

OK = "ok"
MISSING = "missing"
MALFORMED = "malformed"

# Reasons a record cannot be applied by the stream job, in the order they are
# checked.
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
EMPTY_DATE = "empty_date"

MISSING_TOKEN = "NA"
HIVE_NULL = "\\N"

MEASURES = ("min_temp", "max_temp", "rainfall")
OBSERVATION_FIELDS = ("date", "location") + MEASURES


# Patterns of the strict dialect, applied to the first five fields of the
# trimmed line (trailing commas removed); later fields never matter. A line
# is missing when field 3, 4 or 5 exists and is NA after trimming: the fields
# before it then exist too and are not NA, so this is the same as checking
# fields 3 to 5 in turn. A line is ok when fields 3 to 5 all exist and are
# numbers.
_WS = r"[\x00-\x20]*"
MISSING_LINE = rf"^[^,]*,[^,]*,([^,]*,){{0,2}}{_WS}NA{_WS}(,|\z)"
OK_LINE = rf"^[^,]*,[^,]*,{_WS}{NUMBER_SYNTAX}{_WS},{_WS}{NUMBER_SYNTAX}{_WS},{_WS}{NUMBER_SYNTAX}{_WS}\z"


def strict_parse(df: DataFrame, line: Column, keep: Sequence[str] = (), with_reason: bool = False) -> DataFrame:
    """Strict parse of ``line`` over ``df``: status, (reason,) and five fields.

    The status comes from two patterns over the first five fields. They run
    once per line, however many filters on the status and the fields follow.
    The fields are read from the split only for ok lines. ``keep`` names input
    columns carried in front.
    """
    carried = [F.col(c) for c in keep]
    names = list(keep)
    # Only the first five fields matter to the strict parse; cutting the line
    # there keeps long trailing notes out of the regular expressions and the
    # split.
    head = F.substring_index(F.rtrim(jtrim(line), F.lit(",")), ",", 5)
    trimmed = df.select(*carried, head.alias("_h"))
    h = F.col("_h")
    status = (
        F.when(h.isNull(), F.lit(MALFORMED))
        .when(h.rlike(MISSING_LINE), F.lit(MISSING))
        .when(h.rlike(OK_LINE), F.lit(OK))
        .otherwise(F.lit(MALFORMED))
    )
    staged = trimmed.select(*names, "_h", status.alias("status"))
    parts = F.split(F.col("_h"), ",")
    found = [F.col("status")]
    if with_reason:
        reason = (
            F.when(F.col("_h").isNull(), F.lit(NULL_VALUE))
            .when(F.col("status") != MALFORMED, F.lit(None).cast("string"))
            .when(F.size(parts) < 5, F.lit(TOO_FEW_FIELDS))
            .otherwise(F.lit(BAD_NUMBER))
        )
        found.append(reason.alias("reason"))
    out = [*names, "status", *(["reason"] if with_reason else [])]
    # One row in, one row out. Spark moves filters below plain columns and then
    # parses the line again for each mention of a field; it can't move them
    # below rows made from an array.
    split = staged.select(*names, F.inline(F.array(F.struct(*found, F.when(F.col("status") == OK, parts).alias("_p")))))
    p = F.col("_p")
    fields = [
        jtrim(F.get(p, 0)).alias("date"),
        jtrim(F.get(p, 1)).alias("location"),
        cast_number(jtrim(F.get(p, 2))).alias("min_temp"),
        cast_number(jtrim(F.get(p, 3))).alias("max_temp"),
        cast_number(jtrim(F.get(p, 4))).alias("rainfall"),
    ]
    return split.select(*out, *fields)


def lenient_parse(df: DataFrame, line: Column, keep: Sequence[str] = ()) -> DataFrame:
    """The five typed columns of the batch jobs' delimited text table.

    One output row per input row; ``keep`` names input columns carried in
    front. The split is its own projection so it runs once per line.
    """
    names = list(keep)
    split = df.select(*[F.col(c) for c in keep], F.split(line, ",").alias("_p"))

    def text(i: int) -> Column:
        raw = F.get(F.col("_p"), i - 1)
        return F.when(raw != F.lit(HIVE_NULL), raw)

    def measure(i: int) -> Column:
        return parse_padded_number(F.get(F.col("_p"), i - 1))

    return split.select(
        *names,
        text(1).alias("date"),
        text(2).alias("location"),
        measure(3).alias("min_temp"),
        measure(4).alias("max_temp"),
        measure(5).alias("rainfall"),
    )
