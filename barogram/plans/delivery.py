"""Jobs that bring outside stores up to date: publish statistics, repair an index, move a table to other keys.

Stores are given as in :mod:`barogram.sinks.external`. Without them the rows
go to Parquet folders under the session's shared folder.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.functions.dialects import MEASURES, OK
from barogram.operators.aggregates import latest_by_key
from barogram.operators.cells import STAT_QUALIFIERS, cells_to_rows, row_key, to_cells, with_row_key
from barogram.operators.cleaning import parse_records
from barogram.operators.documents import DOCUMENT_SCHEMA, document, index_repairs, parse_documents
from barogram.plans.stats import STAT_COLUMNS, STATS_INDEX, export_rows, yearly_means_of
from barogram.schemas import CELL, YEAR_STAT_FIELDS
from barogram.session import Tables, new_run_dir
from barogram.sinks.external import ParquetStore, Store
from barogram.sinks.keyed import write_keyed


def publish_yearly_stats(
    spark: SparkSession, tables_dir: str, store: Store | None = None, search: Store | None = None, text_folder: str | None = None, rejected: Store | None = None
) -> DataFrame:
    """Compute the yearly means once and deliver them to the column store and the search index.

    The store's table is emptied first and gets five cells per statistic; the
    index gets one document for each. Groups without a year or location can't
    be addressed in either, so they go to ``rejected``. Returns what was
    handed over, decoded: a row per target and group.
    """
    run = new_run_dir(spark, "publish-stats")
    store = store or ParquetStore(posixpath.join(run, "cells"))
    search = search or ParquetStore(posixpath.join(run, "documents"))
    rejected = rejected or ParquetStore(posixpath.join(run, "rejected"))
    # Both deliveries read the stored means, so they agree even if an executor is lost in between.
    means = yearly_means_of(export_rows(spark, tables_dir, text_folder)).checkpoint()
    addressed = F.col("year").isNotNull() & F.col("location").isNotNull()
    good = means.filter(addressed)

    # Each write has a number, as two groups may share a row key ("a-b" and "c", "a" and "b-c").
    numbered = with_row_key(good).withColumn("write", F.monotonically_increasing_id())
    cells = to_cells(numbered, "data", STAT_QUALIFIERS, keep=["write"])
    store.replace(spark, CELL)
    store.put(cells.drop("write"))
    documents = good.select(*YEAR_STAT_FIELDS, document().alias("document"))
    search.put(documents)
    rejected.put(means.filter(~addressed))

    stored = cells_to_rows(cells, ["row_key", "write"], ("year", "location"), STAT_COLUMNS)
    indexed = documents.select(F.lit(None).cast("string").alias("row_key"), F.from_json("document", DOCUMENT_SCHEMA).alias("d")).select("row_key", "d.*")
    target = lambda rows, name: rows.select(F.lit(name).alias("target"), "row_key", *YEAR_STAT_FIELDS)
    return target(stored, "column_store").unionByName(target(indexed, "search_index"))


def repair_search_index(spark: SparkSession, tables_dir: str, index_name: str = STATS_INDEX, search: Mapping[str, Store] | None = None) -> DataFrame:
    """Remove duplicate documents of the index, correct wrong ones and add missing ones.

    ``search`` names a store for each action: ``delete``, ``replace`` and
    ``create``. An index connector takes each as a write of its own, with an
    option that says what to do with the ids. Returns the changes.
    """
    run = new_run_dir(spark, "repair-index")
    docs = parse_documents(Tables(spark, tables_dir).documents().filter(F.col("index_name") == index_name))
    changes = index_repairs(docs, yearly_means_of(export_rows(spark, tables_dir))).checkpoint()
    for action in ("delete", "replace", "create"):
        target = search[action] if search else ParquetStore(posixpath.join(run, action))
        target.put(changes.filter(F.col("action") == action).drop("action"))
    return changes


def rekey_observation_table(spark: SparkSession, tables_dir: str, topic: str = "wx.obs.daily", target: str | None = None) -> DataFrame:
    """Build the observation table anew with one row per date and location.

    Under the old key, the date, locations overwrote each other. Older cell
    versions still hold some of the lost observations, and the topic holds
    others; where both have one, the topic's last record counts. The old table
    is only read. Returns the new one.
    """
    target = target or posixpath.join(new_run_dir(spark, "rekeyed"), "observations")
    tables = Tables(spark, tables_dir)
    # A write is all cells of one row key and version; one that is incomplete or damaged is left out.
    writes = cells_to_rows(tables.cells().filter("family = 'info'"), ["row_key", "version"], ("location",), MEASURES)
    for c in ("location", *MEASURES):
        writes = writes.filter(F.col(c).isNotNull())
    held = writes.select(F.col("row_key").alias("date"), "location", *MEASURES, F.lit("table").alias("source"), F.unix_micros(F.col("version").cast("timestamp")).alias("at"), F.lit(0).alias("partition"))
    records = parse_records(tables.topic().filter(F.col("topic") == topic), keep=["partition", "offset"]).filter((F.col("status") == OK) & (F.col("date") != ""))
    sent = records.select("date", "location", *MEASURES, F.lit("topic").alias("source"), F.col("offset").alias("at"), "partition")
    # "topic" comes after "table", so a record wins over any write.
    latest = latest_by_key(held.unionByName(sent), ["date", "location"], ["source", "at", "partition"], fields=list(MEASURES))
    write_keyed(latest.select(row_key(["date", "location"]).alias("row_key"), "date", "location", *MEASURES, "source"), target)
    return spark.read.parquet(target).drop("row_key")
