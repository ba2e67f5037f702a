"""Parsing and row filters: strict status, missing and incomplete rows, year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barogram.functions.dialects import EMPTY_DATE, MALFORMED, MEASURES, OK, strict_parse
from barogram.functions.text import first_chars


def parse_observations(
    df: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("partition", "offset"),
    with_reason: bool = False,
) -> DataFrame:
    """Strict parse of a line column into status and typed observation fields.

    Non-ok rows keep their status but carry null fields. ``keep`` names input
    columns carried in front of the parsed ones.
    """
    return strict_parse(df, F.col(line_col), keep=keep, with_reason=with_reason)


def parse_records(records: DataFrame, keep: Sequence[str] = ("partition", "offset"), with_reason: bool = False) -> DataFrame:
    """Strict parse of topic records, decoding each value as UTF-8 first."""
    from barogram.sources.topic import line_of

    return strict_parse(records, line_of(F.col("value")), keep=keep, with_reason=with_reason)


class MalformedRecordError(RuntimeError):
    """Raised when a record cannot be parsed and the job is set to fail."""


def malformed_guard(status_col: str = "status", where: Sequence[str] = ("partition", "offset")):
    """A column that raises an error naming the position of a malformed row."""
    detail = [F.lit("malformed record at")]
    for c in where:
        detail += [F.lit(f" {c} "), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
    return F.when(F.col(status_col) == MALFORMED, F.raise_error(F.concat(*detail)))


def drop_missing(parsed: DataFrame, on_malformed: str = "fail", position: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Keep ok rows; drop missing ones; fail on (or drop) malformed ones.

    With ``fail`` the check runs inside the same scan as the filter, so the
    job ends with an error naming the record's position on the first
    malformed row any task meets.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    if on_malformed == "fail":
        # The guard sits inside the status expression, so no optimizer rewrite
        # of the filter can skip it.
        parsed = parsed.withColumn("status", F.coalesce(malformed_guard("status", position), F.col("status")))
    return parsed.filter(F.col("status") == OK).drop("status")


def drop_incomplete(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Keep rows whose measures are all non-null. NaN is a value and passes.

    This is deliberately not ``dropna``, which also drops NaN.
    """
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.col(m).isNotNull()
    return df.filter(cond)


def with_year(df: DataFrame, column: str = "date", measures: Sequence[str] = MEASURES) -> DataFrame:
    """Project to year (the date's first four characters), location and measures."""
    return df.select(first_chars(F.col(column), 4).alias("year"), "location", *measures)


def with_month(df: DataFrame, column: str = "date", measures: Sequence[str] = MEASURES) -> DataFrame:
    """Project to month (the date's first seven characters), location and measures."""
    return df.select(first_chars(F.col(column), 7).alias("month"), "location", *measures)


def quarantine(parsed_with_reason: DataFrame) -> DataFrame:
    """Rows the date-keyed stream cannot apply: malformed, or ok with an empty date.

    The reason is the first that applies: null_value, too_few_fields,
    bad_number, empty_date.
    """
    reason = F.when(
        (F.col("status") == OK) & (F.col("date") == ""), F.lit(EMPTY_DATE)
    ).when(F.col("status") == MALFORMED, F.col("reason"))
    return parsed_with_reason.withColumn("reason", reason).filter(F.col("reason").isNotNull())
