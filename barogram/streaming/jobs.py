"""Continuous jobs over the observation topic.

Records captured twice carry the same (topic, partition, offset). The positions
seen so far are kept as state without a time limit, so a record is neither lost
nor repeated however far record times lie apart. Long-running jobs should keep
that state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barogram.functions.dates import calendar_date
from barogram.functions.dialects import HIVE_NULL, MALFORMED, OK
from barogram.functions.text import jtrim, utf8
from barogram.operators.cleaning import parse_records
from barogram.sinks.keyed import BATCH, upsert_batch
from barogram.streaming.runner import start

POSITION = ["topic", "partition", "offset"]


def once_per_position(records: DataFrame) -> DataFrame:
    """Drop repeated captures of a record, however late they come."""
    return records.dropDuplicates(POSITION)


def _ok(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    return parse_records(records, keep=keep).filter(F.col("status") == OK).drop("status")


def _write_versioned(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def yearly_stats_stream(records: DataFrame, result: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Yearly means per location, kept up to date as records arrive.

    The running sums and counts live in Spark's state store (checkpointed,
    so they survive restarts); after each micro-batch the complete result is
    written as a new version of ``result``.
    """
    ok = _ok(once_per_position(records))
    means = ok.groupBy(F.substring("date", 1, 4).alias("year"), "location").agg(
        F.avg("min_temp").alias("avg_min_temp"),
        F.avg("max_temp").alias("avg_max_temp"),
        F.avg("rainfall").alias("avg_rainfall"),
    )
    writer = means.writeStream.outputMode("complete").foreachBatch(
        lambda batch, batch_id: _write_versioned(batch, result, batch_id)
    )
    return start(writer, checkpoint, trigger)


def read_latest_version(df: DataFrame) -> DataFrame:
    """Rows of the newest version of a versioned result."""
    newest = df.agg(F.max(BATCH)).scalar()
    return df.filter(F.col(BATCH) == newest).drop(BATCH)


def arrival_counts_stream(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Records per topic and hour of record time, parsable or not.

    Window counts are emitted in update mode and upserted by (topic,
    window_start); the watermark bounds the state to open windows.
    """
    parsed = parse_records(once_per_position(records), keep=("topic", "timestamp"))
    counts = parsed.groupBy("topic", F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("status") == OK, 1).otherwise(0)).cast("bigint").alias("ok"),
        F.sum(F.when(F.col("status") == MALFORMED, 1).otherwise(0)).cast("bigint").alias("malformed"),
    ).select("topic", F.col("window.start").alias("window_start"), "records", "ok", "malformed")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.withColumn("_seq", F.lit(batch_id)), batch_id, table, ["topic", "window_start"], ["_seq"])

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint, trigger)


def distinct_lines_stream(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass each distinct line on once, across restarts."""
    lines = (
        records.filter(F.col("value").isNotNull())
        .dropDuplicates(["value"])
        .select(utf8(F.col("value")).alias("line"))
    )
    return start(lines.writeStream.format("parquet").option("path", sink), checkpoint, trigger)


def latest_per_location_stream(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Station status: per location the record with the greatest date, then offset, partition."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("topic", "partition", "offset", "value")
        ok = _ok(rows).filter(calendar_date(F.col("date")).isNotNull())
        upsert_batch(ok, batch_id, table, ["location"], ["date", "offset", "partition"])

    return start(records.writeStream.foreachBatch(upsert), checkpoint, trigger)


def _dated(records: DataFrame) -> DataFrame:
    """Ok records with a calendar date as ``obs_time``; ``too_new`` if that is over a day after the record's own time."""
    ok = _ok(records, keep=("topic", "partition", "offset", "timestamp"))
    dated = ok.withColumn("obs_time", calendar_date(F.col("date")).cast("timestamp")).filter("obs_time is not null")
    return dated.withColumn("too_new", F.coalesce(F.col("obs_time") > F.col("timestamp") + F.expr("INTERVAL 1 DAY"), F.lit(False)))


def wrong_dates_stream(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the records that the daily counts leave out for a date after their own time, once each."""
    wrong = once_per_position(_dated(records).filter("too_new").drop("too_new", "obs_time"))
    return start(wrong.writeStream.format("parquet").option("path", table), checkpoint, trigger)


def daily_counts_stream(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, lateness: str = "30 days") -> StreamingQuery:
    """Observations per observation date, with an event-time watermark on the date.

    A record whose date is more than ``lateness`` behind the newest date seen
    is dropped as too late; counts are upserted per date after each batch.
    Records captured twice count once. A date more than a day after the record's
    own time is wrong; it isn't counted, so that it can't move the watermark.
    :func:`wrong_dates_stream` keeps such records.
    """
    dated = _dated(records).filter("not too_new")
    # One watermark per query: copies share their date, so they are dropped
    # under the same event-time watermark that bounds the counts.
    once = dated.withWatermark("obs_time", lateness).dropDuplicatesWithinWatermark(POSITION)
    counts = once.groupBy(F.window("obs_time", "1 day")).agg(
        F.count(F.lit(1)).alias("observations")
    ).select(F.date_format(F.col("window.start"), "yyyy-MM-dd").alias("date"), "observations")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.withColumn("_seq", F.lit(batch_id)), batch_id, table, ["date"], ["_seq"])

    return start(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def archive_stream(records: DataFrame, archive: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land raw records once each, partitioned by topic and arrival day.

    The file sink commits each micro-batch once through its own log, so a
    restart from the checkpoint neither skips nor repeats records.
    """
    rows = once_per_position(records).withColumn("day", F.to_date("timestamp"))
    writer = rows.writeStream.format("parquet").option("path", archive).partitionBy("topic", "day")
    return start(writer, checkpoint, trigger)


def batch_input_stream(
    records: DataFrame, folder: str, manifest: str, checkpoint: str, trigger: dict | None = None, rejects: str | None = None
) -> StreamingQuery:
    """Write ok records as delimited text lines where the batch jobs read them.

    Each line is the record's five stripped fields joined by commas, numbers
    spelled as received. Every micro-batch rewrites only its own folder, so a
    retried batch is written once; a manifest keeps each line's position.
    With ``rejects``, records whose date or location the batch jobs would read
    as null, or as two lines, go to that table instead.
    """
    parsed = parse_records(once_per_position(records), keep=("partition", "offset", "value"))
    ok = parsed.filter(F.col("status") == OK)
    fields = F.slice(F.split(F.rtrim(jtrim(utf8(F.col("value"))), F.lit(",")), ","), 1, 5)
    unreadable = [(F.col(c) == HIVE_NULL) | F.col(c).rlike(r"[\r\n]") for c in ("date", "location")]
    lines = ok.select("partition", "offset", F.array_join(F.transform(fields, jtrim), ",").alias("line"), (unreadable[0] | unreadable[1]).alias("unreadable"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows = batch.drop("unreadable")
        if rejects is not None:
            _write_versioned(batch.filter("unreadable").drop("unreadable"), rejects, batch_id)
            rows = batch.filter("not unreadable").drop("unreadable")
        rows.select("line").write.mode("overwrite").text(f"{folder}/{BATCH}={batch_id}")
        _write_versioned(rows, manifest, batch_id)
        batch.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


MANIFEST = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField(BATCH, T.LongType()),
    ]
)
