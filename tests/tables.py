"""Writing small hand-made raw tables for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from barogram.schemas import COMMITTED_OFFSET, FILE_LINE, TOPIC_RECORD

# Seven observation lines, made up for the tests, at offsets 0 to 6.
GOLDEN_LINES = [
    "2019-12-31,North,1.0,10.0,0.0",
    "2020-01-01,North,2.0,20.0,1.0",
    "2020-01-01,South,8.0,30.0,4.0",
    "2020-01-02,North,4.0,22.0,2.0",
    "2020-01-02,South,9.0,NA,6.0",
    "2020-01-03,East,NA,15.0,0.0",
    "2020-01-01,South,6.0,28.0,5.0",
]

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def topic_rows(lines, topic="wx.obs.daily", partition=0, first_offset=0, minutes=1):
    rows = []
    for i, line in enumerate(lines):
        value = None if line is None else bytearray(line.encode("utf-8"))
        rows.append((None, value, topic, partition, first_offset + i, T0 + dt.timedelta(minutes=minutes * i), 0))
    return rows


def new_dir() -> str:
    """A new folder for one test's tables, under the session's checkpoint folder."""
    spark = SparkSession.getActiveSession()
    base = spark.conf.get("spark.checkpoint.dir", None) if spark is not None else None
    if base and "://" not in base.replace("file://", ""):
        root = os.path.join(base.replace("file://", "").replace("file:", ""), "barogram-tests")
        os.makedirs(root, exist_ok=True)
        return tempfile.mkdtemp(prefix="run-", dir=root)
    return tempfile.mkdtemp(prefix="barogram-test-")


def write_tables(spark: SparkSession, root: str | None = None, files=None, topic=None, offsets=None, cells=None, documents=None) -> str:
    """Write the given rows as the raw tables under a new folder and return it."""
    root = root or new_dir()
    if files is not None:
        spark.createDataFrame(files, FILE_LINE).write.mode("overwrite").parquet(os.path.join(root, "weather_files.parquet"))
    if topic is not None:
        spark.createDataFrame(topic, TOPIC_RECORD).write.mode("overwrite").parquet(os.path.join(root, "weather_topic.parquet"))
    if offsets is not None:
        spark.createDataFrame(offsets, COMMITTED_OFFSET).write.mode("overwrite").parquet(os.path.join(root, "consumer_offsets.parquet"))
    if cells is not None:
        spark.createDataFrame(
            cells, "row_key binary, family string, qualifier string, value binary, version timestamp"
        ).write.mode("overwrite").parquet(os.path.join(root, "weather_cells.parquet"))
    if documents is not None:
        spark.createDataFrame(
            documents, "doc_id string, index_name string, source string, indexed_at timestamp"
        ).write.mode("overwrite").parquet(os.path.join(root, "stats_documents.parquet"))
    return root


def file_rows(lines, path="exports/batch-000-0000.csv"):
    return [(path, i + 1, line) for i, line in enumerate(lines)]
