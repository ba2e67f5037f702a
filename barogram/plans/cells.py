"""Reads and checks of the keyed observation table from its stored cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.functions.dialects import MEASURES, OK
from barogram.operators.aggregates import latest_by_key
from barogram.operators.cells import cell_history, cells_to_rows, newest_cells
from barogram.operators.cleaning import parse_records
from barogram.plans.ingest import DAILY
from barogram.session import Tables

DEFAULT_AS_OF = "2025-09-01 00:00:00"


def decode_keyed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation row per (row key, version) of the stored cells."""
    return cells_to_rows(Tables(spark, tables_dir).cells())


def keyed_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table's current state: per row key the newest cell of each column."""
    return newest_cells(Tables(spark, tables_dir).cells())


def keyed_table_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The table as it stood at ``as_of``, from cell versions."""
    return newest_cells(Tables(spark, tables_dir).cells(), as_of=F.to_timestamp(F.lit(as_of)))


def keyed_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All writes to the table's cells in time order, to audit what was overwritten."""
    return cell_history(Tables(spark, tables_dir).cells())


def reconcile_keyed_table(spark: SparkSession, tables_dir: str, topic: str = DAILY) -> DataFrame:
    """Dates on which the stored table isn't what a replay of the topic would leave.

    ``status`` is only_table, only_topic or differs. NaN equals NaN; a missing
    or damaged cell always differs.
    """
    t = Tables(spark, tables_dir)
    columns = ("location", *MEASURES)
    cells = t.cells().withColumn("qualifier", F.when(F.col("family") == "info", F.col("qualifier")))
    table = newest_cells(cells, strings=("location",)).select("row_key", F.struct(*columns).alias("stored"))
    ok = parse_records(t.topic().filter(F.col("topic") == topic)).filter((F.col("status") == OK) & (F.col("date") != ""))
    replay = latest_by_key(ok, ["date"], ["offset", "partition"]).select(F.col("date").alias("row_key"), F.struct(*columns).alias("replayed"))
    same = F.lit(True)
    for c in columns:
        same = same & F.coalesce(F.col("stored")[c] == F.col("replayed")[c], F.lit(False))
    status = F.when(F.col("replayed").isNull(), "only_table").when(F.col("stored").isNull(), "only_topic").when(~same, "differs")
    return table.join(replay, "row_key", "full_outer").select("row_key", status.alias("status")).filter("status is not null")
