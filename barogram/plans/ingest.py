"""Runs of the observation ingest over the file-backed topic.

Each run reads the topic from its earliest record as a stream (bounded:
available-now), writes its keyed table under a new folder in the shared
checkpoint folder and returns the table read back. In production the same
``start_ingest`` call runs on a broker topic with the two-second trigger.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.operators.cleaning import MalformedRecordError
from barogram.operators.offsets import resume_positions
from barogram.operators.cells import newest_cells
from barogram.session import Tables, new_run_dir
from barogram.sources.topic import topic_stream_at
from barogram.streaming.ingest import IngestSpec, read_ingested, seed_table, start_ingest
from barogram.streaming.runner import AVAILABLE_NOW, run_to_end, stop_after

DAILY = "wx.obs.daily"
# Files of a file-backed topic taken per micro-batch: a large backlog is
# worked off in bounded batches instead of one batch holding everything.
FILES_PER_BATCH = 1000


def _records(spark: SparkSession, tables_dir: str, topic: str = DAILY, max_files: int = FILES_PER_BATCH) -> DataFrame:
    return topic_stream_at(spark, Tables(spark, tables_dir).path("weather_topic"), topic, max_files)


def _run(records: DataFrame, spec: IngestSpec, checkpoint: str, reset: bool) -> None:
    query = start_ingest(records, spec, checkpoint, trigger=AVAILABLE_NOW, reset=reset)
    try:
        run_to_end(query)
    except StreamingQueryException as error:
        text = str(error)
        marker = text.find("malformed record at")
        if marker >= 0:
            raise MalformedRecordError(text[marker:].split("SQLSTATE")[0].strip()) from error
        raise


def _result(spark: SparkSession, spec: IngestSpec) -> DataFrame:
    return read_ingested(spark, spec).select("row_key", "date", "location", "min_temp", "max_temp", "rainfall")


def ingest_observations(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """The date-keyed ingest as the stream job runs it: the first malformed record stops it.

    Raises :class:`MalformedRecordError` naming the record's partition and
    offset when the topic holds one.
    """
    run = new_run_dir(spark, "ingest")
    spec = IngestSpec(table=posixpath.join(run, "weather"), keys=("date",), on_malformed="fail")
    _run(_records(spark, tables_dir, topic), spec, posixpath.join(run, "checkpoint"), reset=True)
    return _result(spark, spec)


def ingest_observations_quarantine(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """The date-keyed ingest that sets unusable records aside instead of stopping."""
    run = new_run_dir(spark, "ingest")
    spec = IngestSpec(
        table=posixpath.join(run, "weather"), keys=("date",), on_malformed="quarantine",
        quarantine=posixpath.join(run, "quarantine"),
    )
    _run(_records(spark, tables_dir, topic), spec, posixpath.join(run, "checkpoint"), reset=True)
    return _result(spark, spec)


def ingest_by_station_date(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """Ingest keyed by (date, location), so locations no longer overwrite each other."""
    run = new_run_dir(spark, "ingest")
    spec = IngestSpec(table=posixpath.join(run, "weather"), keys=("date", "location"), on_malformed="drop")
    _run(_records(spark, tables_dir, topic), spec, posixpath.join(run, "checkpoint"), reset=True)
    return _result(spark, spec).select("date", "location", "min_temp", "max_temp", "rainfall")


def ingest_restart_replay(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """Stop the date-keyed ingest, then restart it the stream job's way.

    The first run stops after its first micro-batch. The restart empties
    the table and discards the old progress (a new checkpoint), so it
    replays the topic from the earliest record.
    """
    run = new_run_dir(spark, "ingest")
    spec = IngestSpec(table=posixpath.join(run, "weather"), keys=("date",), on_malformed="drop")
    first = start_ingest(
        _records(spark, tables_dir, topic, max_files=1), spec, posixpath.join(run, "checkpoint-1"),
        trigger={"processingTime": "1 hour"}, reset=True,
    )
    stop_after(first, 1)
    _run(_records(spark, tables_dir, topic), spec, posixpath.join(run, "checkpoint-2"), reset=True)
    return _result(spark, spec)


def ingest_resume_from_offsets(
    spark: SparkSession, tables_dir: str, topic: str = DAILY, group: str = "wx-ingest"
) -> DataFrame:
    """Resume the date-keyed ingest from the group's committed offsets.

    The existing keyed table (the stored cells, newest cell per column) is
    kept. Each partition starts at the group's latest usable commit, else at
    its earliest record; new offsets are committed after every micro-batch.
    """
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "ingest")
    spec = IngestSpec(
        table=posixpath.join(run, "weather"), keys=("date",), on_malformed="drop",
        commits=posixpath.join(run, "commits"), group_id=group,
    )
    existing = newest_cells(t.cells())
    seed_table(existing, spec)
    log = t.topic().filter(F.col("topic") == topic)
    starts = resume_positions(t.offsets(), log, group).select("topic", "partition", "start_offset")
    # Found once, not in every micro-batch. A partition created later has no row and starts at its first record.
    starts.write.parquet(posixpath.join(run, "starts"))
    starts = spark.read.parquet(posixpath.join(run, "starts"))
    records = _records(spark, tables_dir, topic).join(starts, ["topic", "partition"], "left")
    records = records.filter(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).drop("start_offset")
    _run(records, spec, posixpath.join(run, "checkpoint"), reset=False)
    return _result(spark, spec)
