"""Bounded runs of the continuous jobs over the file-backed topic.

Each function streams the topic from its earliest record (available-now),
writes under a new folder in the shared checkpoint folder and returns what
the job wrote, read back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barogram.plans.ingest import DAILY, FILES_PER_BATCH
from barogram.plans.stats import yearly_stats_to_documents
from barogram.schemas import TOPIC_RECORD
from barogram.session import Tables, new_run_dir
from barogram.sinks.external import ParquetStore, Store
from barogram.sinks.keyed import read_keyed
from barogram.sources.topic import topic_stream_at
from barogram.streaming import jobs
from barogram.streaming.column_store import POSITIONED_CELL, start_cell_ingest
from barogram.streaming.runner import AVAILABLE_NOW, run_to_end
from barogram.streaming.silence import read_silences, silence_stream


def _records(spark: SparkSession, tables_dir: str, topic: str | None) -> DataFrame:
    return topic_stream_at(spark, Tables(spark, tables_dir).path("weather_topic"), topic, FILES_PER_BATCH)


def streaming_yearly_stats(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """Yearly means per location maintained by a stream over the topic."""
    run = new_run_dir(spark, "yearly-stream")
    result = posixpath.join(run, "stats")
    run_to_end(jobs.yearly_stats_stream(_records(spark, tables_dir, topic), result, posixpath.join(run, "checkpoint"), AVAILABLE_NOW))
    return jobs.read_latest_version(spark.read.parquet(result))


ARRIVALS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("ok", T.LongType()),
        T.StructField("malformed", T.LongType()),
        T.StructField("_seq", T.IntegerType()),
    ]
)


def stream_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and hour of record time, ok and malformed, from a stream."""
    run = new_run_dir(spark, "arrivals")
    table = posixpath.join(run, "arrivals")
    run_to_end(jobs.arrival_counts_stream(_records(spark, tables_dir, None), table, posixpath.join(run, "checkpoint"), AVAILABLE_NOW))
    return read_keyed(spark, table, ARRIVALS, ["topic", "window_start"], ["_seq"]).drop("_seq")


def stream_distinct_lines(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """Each distinct observation line of the topic, passed on once."""
    run = new_run_dir(spark, "distinct-lines")
    sink = posixpath.join(run, "lines")
    run_to_end(jobs.distinct_lines_stream(_records(spark, tables_dir, topic), sink, posixpath.join(run, "checkpoint"), AVAILABLE_NOW))
    return spark.read.schema("line string").parquet(sink)


STATUS = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("min_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("rainfall", T.DoubleType()),
        T.StructField("topic", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
    ]
)


def stream_latest_per_location(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """Station status table: the latest observation per location, from a stream."""
    run = new_run_dir(spark, "station-status")
    table = posixpath.join(run, "status")
    run_to_end(jobs.latest_per_location_stream(_records(spark, tables_dir, topic), table, posixpath.join(run, "checkpoint"), AVAILABLE_NOW))
    current = read_keyed(spark, table, STATUS, ["location"], ["date", "offset", "partition"])
    return current.select("date", "location", "min_temp", "max_temp", "rainfall")


DAILY_COUNTS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("observations", T.LongType()),
        T.StructField("_seq", T.IntegerType()),
    ]
)


def stream_watermark_daily_counts(spark: SparkSession, tables_dir: str, topic: str = DAILY, lateness: str = "30 days") -> DataFrame:
    """Observations per date with an event-time watermark; too-late records dropped.

    Records with a date after their own time go to a table beside the counts.
    """
    run = new_run_dir(spark, "daily-counts")
    table = posixpath.join(run, "counts")
    run_to_end(jobs.wrong_dates_stream(_records(spark, tables_dir, topic), posixpath.join(run, "wrong-dates"), posixpath.join(run, "checkpoint-wrong"), AVAILABLE_NOW))
    run_to_end(jobs.daily_counts_stream(_records(spark, tables_dir, topic), table, posixpath.join(run, "checkpoint"), AVAILABLE_NOW, lateness))
    return read_keyed(spark, table, DAILY_COUNTS, ["date"], ["_seq"]).drop("_seq")


def archive_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics archived once per record, partitioned by topic and arrival day."""
    run = new_run_dir(spark, "archive")
    archive = posixpath.join(run, "archive")
    run_to_end(jobs.archive_stream(_records(spark, tables_dir, None), archive, posixpath.join(run, "checkpoint"), AVAILABLE_NOW))
    schema = T.StructType([f for f in TOPIC_RECORD.fields if f.name != "topic"] + [T.StructField("topic", T.StringType()), T.StructField("day", T.DateType())])
    rows = spark.read.schema(schema).parquet(archive)
    return rows.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "day")


def stream_to_batch_input(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """Ok topic lines written as delimited text into a batch input folder."""
    run = new_run_dir(spark, "batch-input")
    folder = posixpath.join(run, "input")
    manifest = posixpath.join(run, "manifest")
    run_to_end(jobs.batch_input_stream(_records(spark, tables_dir, topic), folder, manifest, posixpath.join(run, "checkpoint"), AVAILABLE_NOW))
    return spark.read.schema(jobs.MANIFEST).parquet(manifest).drop("batch_id")


def topic_to_search_index(spark: SparkSession, tables_dir: str, topic: str = DAILY, search: Store | None = None) -> DataFrame:
    """Land the topic as text files, then index the yearly means of that folder.

    Records that the text files can't hold go to a reject table. The documents
    also go to ``search``, if given.
    """
    run = new_run_dir(spark, "topic-index")
    folder, manifest, rejects = (posixpath.join(run, name) for name in ("input", "manifest", "rejects"))
    run_to_end(jobs.batch_input_stream(_records(spark, tables_dir, topic), folder, manifest, posixpath.join(run, "checkpoint"), AVAILABLE_NOW, rejects))
    return yearly_stats_to_documents(spark, tables_dir, posixpath.join(run, "index"), text_folder=folder, search=search)


def ingest_to_column_store(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """The cells that the ingest service hands to a wide-column store for the whole topic."""
    run = new_run_dir(spark, "cell-ingest")
    cells, rejected = posixpath.join(run, "cells"), posixpath.join(run, "rejected")
    records = _records(spark, tables_dir, topic)
    run_to_end(start_cell_ingest(records, ParquetStore(cells), ParquetStore(rejected), posixpath.join(run, "checkpoint"), AVAILABLE_NOW))
    return spark.read.schema(POSITIONED_CELL).parquet(cells).select(*POSITIONED_CELL.fieldNames())


def station_silence_alerts(spark: SparkSession, tables_dir: str, topic: str = DAILY, silence_s: int = 24 * 3600) -> DataFrame:
    """Silences of more than a day of every location in the topic, and when each ended, from a stream."""
    run = new_run_dir(spark, "silences")
    table = posixpath.join(run, "silences")
    run_to_end(silence_stream(_records(spark, tables_dir, topic), table, posixpath.join(run, "checkpoint"), AVAILABLE_NOW, silence_s))
    return read_silences(spark, table, silence_s)
