"""Consumer-group reports: lag, resume positions and offset anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barogram.operators.offsets import commit_anomalies, consumer_lag, lag_by_commit, resume_positions
from barogram.session import Tables


def consumer_group_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's latest commit per partition against the partition's end offset."""
    t = Tables(spark, tables_dir)
    return consumer_lag(t.offsets(), t.topic())


def group_resume_positions(spark: SparkSession, tables_dir: str, group: str = "wx-ingest") -> DataFrame:
    """The offset a restarted ``group`` starts from in every topic partition."""
    t = Tables(spark, tables_dir)
    return resume_positions(t.offsets(), t.topic(), group)


def offset_commit_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits beyond the log end, before its start, or going backwards."""
    t = Tables(spark, tables_dir)
    return commit_anomalies(t.offsets(), t.topic())


def stream_offset_lag_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each partition trailed the log end after every committed micro-batch."""
    t = Tables(spark, tables_dir)
    return lag_by_commit(t.offsets(), t.topic())
