"""Alerts for locations that stop sending, raised while the stream runs.

What has to be remembered of a location is small: the stretches of time in
which it was never silent. A record extends a stretch, begins one, or joins two
when it arrives late. The order in which records arrive, the micro-batches
they come in and copies of them don't change the stretches.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barogram.functions.dialects import MISSING_TOKEN
from barogram.functions.numbers import NUMBER_SYNTAX
from barogram.functions.text import jtrim, utf8
from barogram.sinks.keyed import BATCH
from barogram.streaming.runner import start

STRETCH = "location string, first timestamp, last timestamp"
#: Stretches are written in turn to one of two parts, so a batch that is retried still finds what it began with.
STATE = f"{STRETCH}, {BATCH} bigint, part int"
ALERT = f"location string, last_seen timestamp, alert_at timestamp, {BATCH} bigint"


def sign_of_life(value: Column) -> Column:
    """The location of a line whose three measures are each a number or marked as missing; else null."""
    fields = F.transform(F.split(F.substring_index(utf8(value), ",", 5), ","), jtrim)
    measures = F.slice(fields, 3, 3)
    whole = (F.size(measures) == 3) & F.forall(measures, lambda m: (m == MISSING_TOKEN) | m.rlike(rf"\A{NUMBER_SYNTAX}\z"))
    return F.when(whole & (F.get(fields, 1) != ""), F.get(fields, 1))


def stretches(signs: DataFrame, silence_s: int) -> DataFrame:
    """Join stretches (location, first, last) of a location that are at most ``silence_s`` seconds apart."""
    in_time = Window.partitionBy("location").orderBy("first", "last")
    before = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("first") - F.unix_micros(before) > silence_s * 1_000_000
    numbered = signs.withColumn("gap", F.when(gap, 1).otherwise(0)).withColumn("stretch", F.sum("gap").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("location", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch")


def _seen(records: DataFrame, silence_s: int) -> DataFrame:
    """The stretches in a batch of records; those without a location hold the times of all other records.

    Signs of life in one period of ``silence_s`` belong together, so every task
    reduces a busy location to a row per period before anything moves.
    """
    period = F.floor(F.unix_micros("timestamp") / (silence_s * 1_000_000))
    seen = records.select(sign_of_life(F.col("value")).alias("location"), "timestamp", period.alias("period"))
    return seen.groupBy("location", "period").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).drop("period")


def silences(held: DataFrame, silence_s: int) -> DataFrame:
    """Each silence in the stretches ``held``: location, last_seen, alert_at and resumed_at.

    The present is the newest time of any record. A silence that lasts has no
    ``resumed_at``; it counts once the present is later than ``alert_at``.
    """
    present = held.agg(F.max("last").alias("present"))
    following = F.lead("first").over(Window.partitionBy("location").orderBy("first"))
    ends = held.filter("location is not null").select("location", F.col("last").alias("last_seen"), following.alias("resumed_at"))
    alert_at = F.col("last_seen") + F.make_dt_interval(secs=F.lit(silence_s))
    # One row, the present.
    due = ends.withColumn("alert_at", alert_at).join(F.broadcast(present), F.col("resumed_at").isNotNull() | (F.col("alert_at") < F.col("present")))
    return due.select("location", "last_seen", "alert_at", "resumed_at")


def _state(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(STATE).parquet(posixpath.join(table, "stretches"))


def silence_stream(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, silence_s: int = 24 * 3600) -> StreamingQuery:
    """Watch ``records`` for locations without a sign of life for more than ``silence_s`` seconds.

    Every silence is written once to ``alerts`` under ``table`` as soon as a
    record shows that it is due, also if the stream was stopped in between. A
    late record may prove an alert wrong: :func:`read_silences` gives the
    silences that stand, and when they ended.
    """
    spark = records.sparkSession
    spark.createDataFrame([], STATE).write.mode("ignore").partitionBy("part").parquet(posixpath.join(table, "stretches"))
    spark.createDataFrame([], ALERT).write.mode("ignore").partitionBy(BATCH).parquet(posixpath.join(table, "alerts"))

    def watch(batch: DataFrame, batch_id: int) -> None:
        part = batch_id % 2
        old = _state(spark, table).filter((F.col("part") == 1 - part) & (F.col(BATCH) < batch_id)).drop(BATCH, "part")
        new = stretches(old.unionByName(_seen(batch, silence_s)), silence_s).persist()
        replace = lambda rows, by, name: rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(posixpath.join(table, name))
        due = silences(new, silence_s).join(silences(old, silence_s), ["location", "last_seen"], "left_anti")
        replace(due.select("location", "last_seen", "alert_at", F.lit(batch_id).cast("bigint").alias(BATCH)), BATCH, "alerts")
        replace(new.select("*", F.lit(batch_id).cast("bigint").alias(BATCH), F.lit(part).alias("part")), "part", "stretches")
        new.unpersist()

    return start(records.writeStream.foreachBatch(watch), checkpoint, trigger)


def read_silences(spark: SparkSession, table: str, silence_s: int = 24 * 3600) -> DataFrame:
    """All silences as the records up to now show them."""
    state = _state(spark, table)
    newest = state.agg(F.max(BATCH)).scalar()
    return silences(state.filter(F.col(BATCH) == newest).drop(BATCH, "part"), silence_s)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts raised so far, with the micro-batch that raised each."""
    return spark.read.schema(ALERT).parquet(posixpath.join(table, "alerts"))
