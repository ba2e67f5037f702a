"""Reports and batch reads over the observation topic.

Topic records are parsed in the strict dialect of the stream job. Where a
report says records captured twice count once, rows are reduced to one per
(topic, partition, offset) first.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.functions.dates import calendar_date, is_calendar_date
from barogram.functions.dialects import OK
from barogram.functions.text import utf8
from barogram.operators.aggregates import group_means, latest_by_key
from barogram.operators.cells import OBSERVATION_QUALIFIERS, to_cells
from barogram.operators.cleaning import drop_missing, parse_records, quarantine
from barogram.operators.topics import late_records, offset_gaps, partition_skew, repeated_values, topic_counts
from barogram.session import Tables, new_run_dir
from barogram.sources.topic import decode_values, distinct_records, topic_replay

DAILY = "wx.obs.daily"


def _topic(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    records = Tables(spark, tables_dir).topic()
    return records if topic is None else records.filter(F.col("topic") == topic)


def _parsed(spark: SparkSession, tables_dir: str, topic: str | None, keep=("topic", "partition", "offset"), with_reason: bool = False) -> DataFrame:
    """Topic records parsed strictly; only the columns the parse needs are read."""
    records = _topic(spark, tables_dir, topic).select(*dict.fromkeys([*keep, "value"]))
    return parse_records(records, keep=keep, with_reason=with_reason)


def _ok_records(spark: SparkSession, tables_dir: str, topic: str | None, distinct: bool = True) -> DataFrame:
    """Ok records parsed strictly, with their positions.

    Copies of a record parse alike, so the copies are dropped after the
    parse and the filter: the shuffle then moves the narrow parsed rows of
    ok records only, not the raw values.
    """
    parsed = _parsed(spark, tables_dir, topic)
    ok = parsed.filter(F.col("status") == OK).drop("status")
    return distinct_records(ok) if distinct else ok


def decode_topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record as a text line with its position; keys dropped."""
    return decode_values(_topic(spark, tables_dir))


def parse_topic_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record parsed strictly, with status ok, missing or malformed."""
    return _parsed(spark, tables_dir, None, keep=("partition", "offset"))


def drop_missing_records(spark: SparkSession, tables_dir: str, on_malformed: str = "fail") -> DataFrame:
    """Ok topic records; NA records dropped; malformed ones fail (or drop)."""
    return drop_missing(_parsed(spark, tables_dir, None, keep=("partition", "offset")), on_malformed=on_malformed)


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last ok observation per (date, location), by offset then partition."""
    ok = _ok_records(spark, tables_dir, None, distinct=False).filter(F.col("date") != "")
    latest = latest_by_key(ok, ["date", "location"], ["offset", "partition"],
                           fields=["min_temp", "max_temp", "rainfall"])
    return latest.select("date", "location", "min_temp", "max_temp", "rainfall", "partition", "offset")


def replay_topic(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """A bounded read of a whole topic as text, once per (partition, offset)."""
    return topic_replay(_topic(spark, tables_dir, topic))


def count_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End offset and records present per topic partition."""
    return topic_counts(_topic(spark, tables_dir))


def line_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per (topic, partition, strict status)."""
    parsed = _parsed(spark, tables_dir, None)
    once = distinct_records(parsed.select("topic", "partition", "offset", "status"))
    return once.groupBy("topic", "partition", "status").agg(F.count(F.lit(1)).alias("records"))


QUARANTINE_COLUMNS = "topic string, partition int, offset bigint, line string, reason string"


def quarantine_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Set aside the records the stream job cannot apply, with the first reason that applies.

    The records are written to their own table (``target``, or a new folder
    in the shared checkpoint folder) and returned read back.
    """
    target = target or posixpath.join(new_run_dir(spark, "quarantine"), "quarantine")
    parsed = _parsed(spark, tables_dir, None, keep=("topic", "partition", "offset", "value"), with_reason=True)
    rows = distinct_records(quarantine(parsed)).select("topic", "partition", "offset", utf8(F.col("value")).alias("line"), "reason")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(QUARANTINE_COLUMNS).parquet(target)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines published at two or more positions of the topics."""
    values = _topic(spark, tables_dir).select("topic", "partition", "offset", "value").filter(F.col("value").isNotNull())
    return repeated_values(distinct_records(values))


def late_arrivals(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Daily-topic records more than ``days`` older than the newest date before them."""
    ok = _ok_records(spark, tables_dir, DAILY, distinct=False).filter(is_calendar_date(F.col("date")))
    # Copies don't change the newest date seen, so only the late ones are dropped.
    return late_records(ok, days=days).distinct()


def date_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose ok records come from two or more locations, and who wins the key."""
    ok = _ok_records(spark, tables_dir, DAILY).filter(F.col("date") != "")
    return (
        ok.groupBy("date")
        .agg(
            F.count_distinct("location").alias("locations"),
            F.count(F.lit(1)).alias("records"),
            F.max_by("location", F.struct("offset", "partition")).alias("kept_location"),
        )
        .filter(F.col("locations") >= 2)
    )


def implausible_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok records with a non-finite measure, minimum above maximum, or negative rain."""
    ok = _ok_records(spark, tables_dir, None)

    def non_finite(c: str):
        return F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))

    reason = (
        F.when(non_finite("min_temp") | non_finite("max_temp") | non_finite("rainfall"), F.lit("non_finite"))
        .when(F.col("min_temp") > F.col("max_temp"), F.lit("min_above_max"))
        .when(F.col("rainfall") < 0, F.lit("negative_rain"))
    )
    return ok.select("topic", "partition", "offset", "date", "location", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def topic_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How records spread over partitions, and each partition's dominant key."""
    keys = _topic(spark, tables_dir).select("topic", "partition", "offset", "key")
    return partition_skew(distinct_records(keys))


def heavy_hitter_locations(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Locations with at least ``support`` of the ok records.

    Counts are exact (a partial then final count per location), which meets
    any error bound; only locations at or above the support are returned.
    """
    ok = _ok_records(spark, tables_dir, None)
    counts = ok.groupBy("location").agg(F.count(F.lit(1)).alias("est_records"))
    total = counts.agg(F.sum("est_records")).scalar()
    return counts.filter(F.col("est_records") >= F.lit(support) * total)


def yearly_stats_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means over the latest ok reading per (date, location) of both topics."""
    ok = _ok_records(spark, tables_dir, None).filter(F.col("date") != "")
    latest = latest_by_key(ok, ["date", "location"], ["offset", "partition"],
                           fields=["min_temp", "max_temp", "rainfall"])
    yearly = latest.select(F.substring("date", 1, 4).alias("year"), "location", "min_temp", "max_temp", "rainfall")
    return group_means(yearly, with_count=True).withColumnRenamed("n", "readings")


def latest_per_date(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """The date-keyed table a full ingest of ``topic`` leaves (malformed records skipped)."""
    ok = _ok_records(spark, tables_dir, topic, distinct=False).filter(F.col("date") != "")
    latest = latest_by_key(ok, ["date"], ["offset", "partition"], fields=["location", "min_temp", "max_temp", "rainfall"])
    return latest.select(F.col("date").alias("row_key"), "date", "location", "min_temp", "max_temp", "rainfall")


def observations_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five cells of family ``info`` per row of the date-keyed observation table."""
    return to_cells(latest_per_date(spark, tables_dir), "info", OBSERVATION_QUALIFIERS)


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of offsets missing inside each topic partition's retained span."""
    return offset_gaps(_topic(spark, tables_dir))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """How long observations take to reach the topic, per topic partition.

    The delay is the number of days from an ok record's observation date to
    the date of its record time. Approximate 50th, 90th and 99th percentiles
    come from a mergeable quantile summary (rank error 1/accuracy), so the
    busiest partition is summarised in every task before the shuffle.
    """
    ok = _parsed(spark, tables_dir, None, keep=("topic", "partition", "offset", "timestamp"))
    ok = distinct_records(ok.filter(F.col("status") == OK))
    delays = ok.select(
        "topic", "partition",
        F.datediff(F.to_date("timestamp"), calendar_date(F.col("date"))).alias("delay_days"),
    ).filter(F.col("delay_days").isNotNull())
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "topic", "partition", "records",
        F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"), F.col("q")[2].alias("p99_days"),
    )
