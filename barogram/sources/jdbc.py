"""Copying a relational table into the search index, one document per row.

The source is read with Spark's JDBC source in parallel ranges of a numeric
column, so each task runs its own bounded query. Each row becomes a JSON
document with all columns under their own names (nulls omitted), appended
without ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barogram.sinks.documents import append_documents, read_index


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC, split into ``num_partitions`` ranges of a column."""
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties or {},
    )


def rows_as_documents(rows: DataFrame) -> DataFrame:
    """One JSON document per row with every column under its own name."""
    return rows.select(F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("document"))


def documents_as_rows(documents: DataFrame, schema: T.StructType) -> DataFrame:
    """Read documents back as rows of ``schema`` (absent fields are null)."""
    parsed = documents.select(F.from_json(F.col("source"), schema).alias("_r"))
    return parsed.select(*[F.col("_r")[f.name].alias(f.name) for f in schema.fields])


def copy_rows_to_index(rows: DataFrame, index: str, index_name: str) -> DataFrame:
    """Append ``rows`` to the index as documents; return this run's documents as rows."""
    run = append_documents(rows_as_documents(rows), index, index_name)
    written = read_index(rows.sparkSession, index).filter(F.col("run") == run)
    return documents_as_rows(written, rows.schema)


def jdbc_to_documents(
    spark: SparkSession,
    url: str,
    table: str,
    index: str,
    index_name: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy a relational table into the search index, one document per row."""
    rows = read_table_in_ranges(spark, url, table, partition_column, lower_bound, upper_bound, num_partitions, properties)
    return copy_rows_to_index(rows, index, index_name)
