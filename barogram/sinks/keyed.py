"""Keyed tables stored as Parquet.

A keyed table holds one row per row key. A batch job replaces it whole
(:func:`reset_table` then :func:`write_keyed`). A stream upserts into it: each
micro-batch writes only its own rows, already reduced to the latest per key,
into the partition ``batch_id=<id>`` (the store has no in-place merge). Rewriting a partition is idempotent, so
a retried micro-batch is harmless, and a write costs only the batch. Readers
(:func:`read_keyed`) take the latest row per key across batches; the order
columns are stored for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barogram.operators.aggregates import latest_by_key

BATCH = "batch_id"


def reset_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Replace whatever is at ``path`` with an empty table of ``schema``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def write_keyed(df: DataFrame, path: str, key: str = "row_key", mode: str = "overwrite") -> None:
    """Write a result that is unique on ``key``, sorted by key within files."""
    df.sortWithinPartitions(key).write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def batched_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])


def reset_batched(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Replace the table at ``path`` with an empty batched table."""
    spark.createDataFrame([], batched_schema(schema)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BATCH).parquet(path)


def upsert_batch(
    batch: DataFrame,
    batch_id: int,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Upsert one micro-batch: its latest row per key, into its own partition."""
    latest = latest_by_key(batch, keys, order_by)
    (
        latest.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_keyed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """The current table: latest row per key over all upserted batches.

    The order columns decide across batches too, so the result does not
    depend on how the input was split into micro-batches; the batch id only
    breaks exact ties.
    """
    rows = spark.read.schema(batched_schema(schema)).parquet(path)
    latest = latest_by_key(rows, keys, [*order_by, BATCH])
    return latest.drop(BATCH)
