"""One clean daily observation table from the topic and the export files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.functions.dates import calendar_date
from barogram.functions.dialects import HIVE_NULL, MEASURES, MISSING_TOKEN, OK
from barogram.operators.aggregates import latest_by_key
from barogram.operators.cleaning import parse_observations, parse_records
from barogram.session import Tables, new_run_dir

TOPIC_ORDER = ("timestamp", "offset", "partition", "topic")
FILE_ORDER = ("path", "line_no")


def merge_observations(topic: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (date, location), all measures from the same line.

    The newest topic record wins; a file line, the last by path and number,
    counts only where the topic has none. Lines without a calendar date, a
    location or three numbers are left out.
    """
    records = parse_records(topic, keep=TOPIC_ORDER).withColumn("from_topic", F.lit(True))
    lines = parse_observations(files, keep=FILE_ORDER).withColumn("from_topic", F.lit(False))
    both = records.unionByName(lines, allowMissingColumns=True).filter((F.col("status") == OK) & ~F.col("location").isin("", MISSING_TOKEN, HIVE_NULL))
    dated = both.withColumn("date", calendar_date(F.col("date"))).filter("date is not null")
    latest = latest_by_key(dated, ["date", "location"], ["from_topic", *TOPIC_ORDER, *FILE_ORDER], fields=MEASURES)
    return latest.select("date", "location", *MEASURES, F.when(F.col("from_topic"), "topic").otherwise("file").alias("source"))


def merged_observations(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the merged table to ``out``, a new folder by default, and return it read back."""
    t = Tables(spark, tables_dir)
    out = out or posixpath.join(new_run_dir(spark, "merged"), "observations")
    merge_observations(t.topic(), t.files()).write.parquet(out)
    return spark.read.parquet(out)
