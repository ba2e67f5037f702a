"""Schemas of the records the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# A message topic record, with the columns Spark's Kafka source produces.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One physical line of an export file.
FILE_LINE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

OBSERVATION = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("min_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("rainfall", T.DoubleType()),
    ]
)

YEARLY_STAT = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("avg_min_temp", T.DoubleType()),
        T.StructField("avg_max_temp", T.DoubleType()),
        T.StructField("avg_rainfall", T.DoubleType()),
    ]
)

KEYED_STAT = T.StructType([T.StructField("row_key", T.StringType())] + YEARLY_STAT.fields)

KEYED_OBSERVATION = T.StructType([T.StructField("row_key", T.StringType())] + OBSERVATION.fields)

# A wide-column cell as stored by the keyed tables.
CELL = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Running totals per (year, location) from which the yearly means are built.
GROUP_TOTALS = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("sum_min_temp", T.DoubleType()),
        T.StructField("sum_max_temp", T.DoubleType()),
        T.StructField("sum_rainfall", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)

COMMITTED_OFFSET = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

YEAR_STAT_FIELDS = tuple(YEARLY_STAT.fieldNames())
