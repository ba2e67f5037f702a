"""Consumer offsets against the topic log: lag, resume points and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_PARTITION = ("group_id", "topic", "partition")


def log_bounds(records: DataFrame) -> DataFrame:
    """Smallest offset and end offset (largest + 1) per (topic, partition)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition) the newest commit, ties to the greater offset."""
    newest = F.max(F.struct("commit_time", "committed_offset"))
    return commits.groupBy(*GROUP_PARTITION).agg(newest["committed_offset"].alias("committed_offset"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group's latest commit trails its partition's end offset."""
    bounds = log_bounds(records).select("topic", "partition", "end_offset")
    joined = latest_commits(commits).join(bounds, ["topic", "partition"], "left")
    return joined.select(
        *GROUP_PARTITION,
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def resume_positions(commits: DataFrame, records: DataFrame, group: str) -> DataFrame:
    """Where ``group`` resumes in every partition of the log.

    A commit inside [smallest offset, largest offset + 1] is used as it is;
    outside that range, or without a commit, the group starts at the smallest
    offset.
    """
    mine = latest_commits(commits.filter(F.col("group_id") == group)).drop("group_id")
    joined = log_bounds(records).join(mine, ["topic", "partition"], "left")
    inside = (F.col("committed_offset") >= F.col("start_offset")) & (F.col("committed_offset") <= F.col("end_offset"))
    reason = (
        F.when(F.col("committed_offset").isNull(), F.lit("no_commit"))
        .when(inside, F.lit("committed"))
        .otherwise(F.lit("out_of_range"))
    )
    start = F.when(reason == "committed", F.col("committed_offset")).otherwise(F.col("start_offset"))
    return joined.select("topic", "partition", start.alias("start_offset"), reason.alias("reason"))


def _minute(column: str) -> Column:
    return F.unix_seconds(F.date_trunc("minute", F.col(column))).alias("minute")


def lag_by_commit(commits: DataFrame, records: DataFrame) -> DataFrame:
    """For each commit, the log end at its time and how far the commit trailed it.

    The log end is the greatest offset recorded up to the commit, plus one;
    null before the first record. Whole minutes before the commit are read
    from one maximum per partition and minute, so no task sorts a partition's
    records; only the commit's own minute is compared record by record.
    """
    place = ["topic", "partition"]
    marks = commits.select(*GROUP_PARTITION, "commit_time", "committed_offset").distinct()
    times = marks.select(*place, "commit_time", _minute("commit_time")).distinct()
    log = records.select(*place, "offset", "timestamp", _minute("timestamp"))
    newest = log.groupBy(*place, "minute").agg(F.max("offset").alias("newest"))
    earlier = Window.partitionBy(*place).orderBy("minute").rangeBetween(Window.unboundedPreceding, -1)
    before = (
        newest.unionByName(times, allowMissingColumns=True)
        .withColumn("newest", F.max("newest").over(earlier))
        .filter("commit_time is not null")
    )
    during = (
        log.join(times, [*place, "minute"]).filter("timestamp <= commit_time")
        .groupBy(*place, "commit_time").agg(F.max("offset").alias("last"))
    )
    ends = before.join(during, [*place, "commit_time"], "left").select(*place, "commit_time", (F.greatest("newest", "last") + 1).alias("end_offset"))
    return marks.join(ends, [*place, "commit_time"], "left").select(
        *GROUP_PARTITION, "commit_time", "committed_offset", "end_offset", (F.col("end_offset") - F.col("committed_offset")).alias("lag")
    )


def commit_anomalies(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Commits that cannot be resumed from cleanly.

    First that applies: beyond_end (past the log end), before_start (before
    the first retained offset), backwards (below the previous commit of the
    same group and partition, commits ordered by time then offset).
    """
    distinct = commits.dropDuplicates()
    ordered = Window.partitionBy(*GROUP_PARTITION).orderBy("commit_time", "committed_offset")
    with_prev = distinct.select(
        *GROUP_PARTITION, "commit_time", "committed_offset",
        F.lag("committed_offset").over(ordered).alias("previous"),
    )
    joined = with_prev.join(log_bounds(records), ["topic", "partition"], "left")
    c = F.col("committed_offset")
    anomaly = (
        F.when(c > F.col("end_offset"), F.lit("beyond_end"))
        .when(c < F.col("start_offset"), F.lit("before_start"))
        .when(c < F.col("previous"), F.lit("backwards"))
    )
    return joined.select(
        *GROUP_PARTITION, "commit_time", "committed_offset", anomaly.alias("anomaly")
    ).filter(F.col("anomaly").isNotNull())
