"""Yearly statistics of the export files: the batch jobs and their steps.

The export files are one delimited text table in the lenient dialect. The
flagship answers: what were the mean minimum temperature, maximum temperature
and rainfall per location and year? Rows missing any measure count towards
none of the means; NaN is a value and makes its group's mean NaN.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barogram.operators.aggregates import (
    latest_by_key,
    group_means,
    group_totals,
    means_from_totals,
    merge_totals,
)
from barogram.operators.cells import STAT_QUALIFIERS, to_cells, with_row_key
from barogram.operators.cleaning import drop_incomplete, with_year
from barogram.operators.exact import exact_totals
from barogram.operators.documents import document, parse_documents, to_documents
from barogram.functions.codec import bytes_to_double
from barogram.schemas import GROUP_TOTALS, KEYED_STAT, YEAR_STAT_FIELDS
from barogram.session import Tables, new_run_dir
from barogram.sinks.documents import append_documents, read_index, read_upserted, upsert_documents
from barogram.sinks.keyed import read_table, reset_table, write_keyed
from barogram.sinks.external import Store
from barogram.sources.delimited import delimited_scan as scan_text
from barogram.sources.delimited import external_table, lenient_rows

STATS_INDEX = "weather-stats"
STAT_COLUMNS = ("avg_min_temp", "avg_max_temp", "avg_rainfall")


def export_rows(spark: SparkSession, tables_dir: str, text_folder: str | None = None) -> DataFrame:
    """The export files as the five-column lenient table, one row per line.

    They come from the export-file table, or from the text files in ``text_folder``.
    """
    if text_folder is not None:
        return scan_text(spark, text_folder)
    return lenient_rows(Tables(spark, tables_dir).files().select("line"))


def yearly_means_of(rows: DataFrame) -> DataFrame:
    """Complete rows → year → mean of each measure per (year, location)."""
    return group_means(with_year(drop_incomplete(rows)))


# Steps of the batch jobs, each on its own.

def delimited_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line as date, location and three measures (lenient)."""
    return export_rows(spark, tables_dir)


def register_external_table(spark: SparkSession, tables_dir: str, name: str = "weather") -> DataFrame:
    """Name the export lines as a table for one query, then drop the name."""
    with external_table(spark, export_rows(spark, tables_dir), name) as table:
        result = spark.sql(f"SELECT * FROM `{table}`")
    return result


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient rows whose three measures are all present (NaN included)."""
    return drop_incomplete(export_rows(spark, tables_dir))


def with_year_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows projected to year, location and the measures."""
    return with_year(drop_incomplete(export_rows(spark, tables_dir)))


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums and 64-bit counts of complete rows per (year, location)."""
    return group_totals(with_year(drop_incomplete(export_rows(spark, tables_dir))))


def exact_group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums and means per (year, location) whose last digit doesn't depend on the order of the rows."""
    return exact_totals(with_year(drop_incomplete(export_rows(spark, tables_dir))))


def yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means per location; null years and locations are groups too."""
    return yearly_means_of(export_rows(spark, tables_dir))


def keyed_yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means with row key ``year-location``; a null part fails the job."""
    return with_row_key(yearly_means(spark, tables_dir))


def stats_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each yearly statistic with its flat JSON search document."""
    stats = yearly_means(spark, tables_dir)
    return stats.select(*stats.columns, document().alias("document"))


def stats_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five cells of family ``data`` per yearly statistic, keyed year-location."""
    keyed = with_row_key(yearly_means(spark, tables_dir), fail_on_null=False)
    cells = to_cells(keyed, "data", STAT_QUALIFIERS)
    measure = F.col("qualifier").startswith("avg_")
    return cells.select("*", F.when(measure, bytes_to_double(F.col("value"))).alias("decoded"))


# The two batch jobs.

def yearly_stats_to_table(spark: SparkSession, tables_dir: str, target: str | None = None, text_folder: str | None = None) -> DataFrame:
    """Yearly means from the export files, written as the keyed table ``stats``.

    The target is emptied first, the lines are named as table ``weather``
    for the query and the name is dropped afterwards. A null year or location
    fails the write, and the target stays empty. Returns the table read back.
    """
    target = target or posixpath.join(new_run_dir(spark, "stats"), "stats")
    reset_table(spark, target, KEYED_STAT)
    with external_table(spark, export_rows(spark, tables_dir, text_folder), "weather") as table:
        stats = yearly_means_of(spark.table(table))
        write_keyed(with_row_key(stats), target)
    return read_table(spark, target, KEYED_STAT)


def yearly_stats_to_documents(
    spark: SparkSession, tables_dir: str, index: str | None = None, text_folder: str | None = None, search: Store | None = None
) -> DataFrame:
    """Yearly means from the export files, appended as JSON search documents.

    The index is created when absent and neither cleared nor deduplicated; no
    ids are set, so a rerun adds the same documents again. Returns this run's
    documents read back. They are also handed to ``search``, an index outside
    Spark, if given.
    """
    index = index or posixpath.join(new_run_dir(spark, "index"), "weather-stats")
    documents = _index_once(spark, export_rows(spark, tables_dir, text_folder), index)
    if search is not None:
        search.put(documents)
    return documents


def _index_once(spark: SparkSession, rows: DataFrame, index: str, fail_on_null_key: bool = True) -> DataFrame:
    with external_table(spark, rows, "weather") as table:
        docs = to_documents(yearly_means_of(spark.table(table)), fail_on_null_key=fail_on_null_key)
        run = append_documents(docs, index, STATS_INDEX)
    written = read_index(spark, index).filter(F.col("run") == run)
    return parse_documents(written).select(*YEAR_STAT_FIELDS)


def append_documents_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the documents job twice into a new index and count copies per group.

    Without document ids every run appends a full copy: each (year, location)
    ends up with two documents under two generated ids. A group with a null
    year or location is indexed without that field and so is not found by
    year and location.
    """
    index = posixpath.join(new_run_dir(spark, "index"), "weather-stats")
    _index_once(spark, export_rows(spark, tables_dir), index, fail_on_null_key=False)
    _index_once(spark, export_rows(spark, tables_dir), index, fail_on_null_key=False)
    docs = parse_documents(read_index(spark, index))
    return docs.groupBy("year", "location").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("doc_id").alias("distinct_ids")
    )


def documents_upsert(spark: SparkSession, tables_dir: str, index: str | None = None, runs: int = 2) -> DataFrame:
    """Index yearly statistics under the stable id ``year-location``, ``runs`` times.

    A rerun replaces each document instead of adding a copy. Returns the
    index as searchers see it.
    """
    index = index or posixpath.join(new_run_dir(spark, "index"), "weather-stats")
    for _ in range(runs):
        with external_table(spark, export_rows(spark, tables_dir), "weather") as table:
            keyed = with_row_key(yearly_means_of(spark.table(table)))
            docs = to_documents(keyed.withColumnRenamed("row_key", "doc_id"))
            upsert_documents(docs, index, STATS_INDEX)
    current = parse_documents(read_upserted(spark, index))
    return current.select("doc_id", *YEAR_STAT_FIELDS)


def _totals_of(lines: DataFrame) -> DataFrame:
    return group_totals(with_year(drop_incomplete(lenient_rows(lines))))


def _stored_totals(totals: DataFrame, out: str) -> DataFrame:
    totals.write.mode("overwrite").parquet(out)
    return totals.sparkSession.read.schema(GROUP_TOTALS).parquet(out)


def changed_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored and new totals added up, for the groups that ``new`` has."""
    touched = new.select(F.col("year").alias("t_year"), F.col("location").alias("t_location"))
    same_group = F.col("year").eqNullSafe(F.col("t_year")) & F.col("location").eqNullSafe(F.col("t_location"))
    return merge_totals(stored.join(touched, same_group, "left_semi"), new)


def yearly_stats_incremental(
    spark: SparkSession, tables_dir: str, boundary: str = "exports/batch-000-0002.csv", work: str | None = None
) -> DataFrame:
    """Refresh the yearly statistics table from new export files only.

    Files up to ``boundary`` (in path order) were processed by an earlier
    run, which stored their per-group sums and counts. This run adds the
    totals of the later files to the stored ones and rewrites only the rows
    of groups the new files touch; the result equals a full recompute.
    """
    work = work or new_run_dir(spark, "incremental")
    files = Tables(spark, tables_dir).files()
    old_lines = files.filter(F.col("path") <= boundary)
    new_lines = files.filter(F.col("path") > boundary)
    # The earlier run: totals of the old files and the table built from them.
    stored = _stored_totals(_totals_of(old_lines), posixpath.join(work, "totals", "v1"))
    table = posixpath.join(work, "stats")
    first = with_row_key(means_from_totals(stored), fail_on_null=False)
    first.withColumn("version", F.lit(1)).write.mode("overwrite").partitionBy("version").parquet(table)
    # This run: the totals and means of the changed groups are written as version 2.
    new = _stored_totals(_totals_of(new_lines), posixpath.join(work, "totals", "new"))
    changed = _stored_totals(changed_totals(stored, new), posixpath.join(work, "totals", "v2"))
    update = with_row_key(means_from_totals(changed), fail_on_null=False)
    update.withColumn("version", F.lit(2)).write.mode("append").partitionBy("version").parquet(table)
    versioned = T.StructType(list(KEYED_STAT.fields) + [T.StructField("version", T.IntegerType())])
    rows = spark.read.schema(versioned).parquet(table)
    # Groups are matched on (year, location): a group with a null part has a
    # null row key, and null keys must not merge different groups.
    current = latest_by_key(rows, ["year", "location"], ["version"], fields=["row_key", *STAT_COLUMNS])
    return current.select(*KEYED_STAT.fieldNames())
