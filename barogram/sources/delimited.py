"""Delimited text tables of observations (the batch jobs' input).

The batch jobs read a directory of comma-delimited text as a five-column
table in the lenient dialect (see :mod:`barogram.functions.dialects`). The
parse is built from ``text`` + ``split`` rather than the CSV reader, which
treats quotes specially, turns empty strings into null and skips blank lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.functions.dialects import lenient_parse


def lenient_rows(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a DataFrame of lines into date, location and the three measures.

    One output row per input row. ``keep`` names input columns to carry along
    in front (for example the file path and line number).
    """
    return lenient_parse(lines, F.col(line_col), keep=keep)


def delimited_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the text files under ``path`` as a lenient row."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return lenient_rows(lines)


@contextmanager
def external_table(spark: SparkSession, rows: DataFrame, name: str = "weather") -> Iterator[str]:
    """Name ``rows`` as a table for the duration of one job.

    Any earlier table or view of that name is dropped first and the name is
    dropped on exit; the data the rows come from is never touched.
    """
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} `{name}`")
    rows.createOrReplaceTempView(name)
    try:
        yield name
    finally:
        spark.catalog.dropTempView(name)
