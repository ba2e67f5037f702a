"""Message topics of observation lines.

A topic is read either from a broker through Spark's Kafka source, or from its
file-backed form: Parquet files with the Kafka source's columns. Code after
the source cannot tell the two apart.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.functions.text import utf8
from barogram.schemas import TOPIC_RECORD

POSITION = ("topic", "partition", "offset")


def read_topic(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Bounded read of a file-backed topic; ``topic`` filters by topic name."""
    records = spark.read.schema(TOPIC_RECORD).parquet(path)
    return records if topic is None else records.filter(F.col("topic") == topic)


def read_kafka(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Bounded read of a broker topic from ``starting_offsets`` to its end."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", "latest")
        .load()
    )


def topic_stream(
    spark: SparkSession,
    location: str,
    topic: str | None = None,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the records of a file-backed topic from the earliest record.

    ``location`` is a directory of Parquet files; ``file_pattern`` restricts
    the file names (for a topic stored as one named file among others).
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if file_pattern is not None:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(location)
    return records if topic is None else records.filter(F.col("topic") == topic)


def topic_stream_at(
    spark: SparkSession, path: str, topic: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a file-backed topic stored at ``path``, a folder or a single file.

    The file source watches folders; a topic kept as one file is streamed
    from its folder with a file-name filter.
    """
    files = spark.read.schema(TOPIC_RECORD).parquet(path).inputFiles()
    name = posixpath.basename(path.rstrip("/"))
    if len(files) == 1 and posixpath.basename(files[0].rstrip("/")) == name:
        return topic_stream(spark, posixpath.dirname(path.rstrip("/")), topic, name, max_files_per_trigger)
    return topic_stream(spark, path, topic, None, max_files_per_trigger)


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a broker topic from ``starting_offsets`` (earliest by default).

    Offsets are tracked by the query's checkpoint, not committed to the
    broker, which is how Structured Streaming keeps its exactly-once progress.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): records captured twice count once."""
    return records.dropDuplicates(list(POSITION))


def line_of(value: Column) -> Column:
    return utf8(value)


def decode_values(records: DataFrame) -> DataFrame:
    """Record values as UTF-8 text lines; keys are dropped, positions kept."""
    return records.select("topic", "partition", "offset", line_of(F.col("value")).alias("line"))


def topic_replay(records: DataFrame) -> DataFrame:
    """Everything in a topic as text, once per (partition, offset)."""
    return distinct_records(records).select(
        "partition", "offset", "timestamp", line_of(F.col("value")).alias("line")
    )
