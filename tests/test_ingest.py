"""The streaming ingest: any micro-batch split, restarts, repeats and bad records.

Every topic record and stored cell in this module is made up for the test.
"""

from __future__ import annotations

import os

import pytest

from barogram.operators.cleaning import MalformedRecordError
from barogram.plans import ingest as ingest_plans
from barogram.schemas import TOPIC_RECORD
from barogram.sources.topic import topic_stream
from tests.tables import GOLDEN_LINES, new_dir, topic_rows, write_tables

BY_DATE = {
    "2019-12-31": ("North", 1.0, 10.0, 0.0),
    "2020-01-01": ("South", 6.0, 28.0, 5.0),
    "2020-01-02": ("North", 4.0, 22.0, 2.0),
}


def write_topic_files(spark, rows, per_file):
    """One Parquet file per ``per_file`` records, in order, as a topic folder."""
    folder = new_dir()
    for i in range(0, len(rows), per_file):
        chunk = rows[i:i + per_file]
        spark.createDataFrame(chunk, TOPIC_RECORD).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:05d}"))
    return folder


def test_resume_from_committed_offsets(spark):
    # Made-up history: the table holds an old row for 2019-12-31, and the
    # group committed offset 2, so offsets 0 and 1 are not replayed.
    old = [(bytearray(b"2019-12-31"), "info", q, v, __import__("datetime").datetime(2025, 6, 1))
           for q, v in [("date", bytearray(b"2019-12-31")), ("location", bytearray(b"Old")),
                        ("min_temp", bytearray(bytes.fromhex("0000000000000000"))),
                        ("max_temp", bytearray(bytes.fromhex("4000000000000000"))),
                        ("rainfall", bytearray(bytes.fromhex("0000000000000000")))]]
    commits = [("wx-ingest", "wx.obs.daily", 0, 2, __import__("datetime").datetime(2026, 3, 3), None)]
    root = write_tables(spark, topic=topic_rows(GOLDEN_LINES), offsets=commits, cells=old)
    table = {r.row_key: (r.location, r.min_temp, r.max_temp, r.rainfall) for r in ingest_plans.ingest_resume_from_offsets(spark, root).collect()}
    assert table["2019-12-31"] == ("Old", 0.0, 2.0, 0.0)
    assert table["2020-01-01"] == ("South", 6.0, 28.0, 5.0)
    assert table["2020-01-02"] == ("North", 4.0, 22.0, 2.0)


def test_stop_at_first_malformed_raises(spark):
    root = write_tables(spark, topic=topic_rows(GOLDEN_LINES + ["2020-01-10,North,na,2,3"]))
    with pytest.raises(MalformedRecordError):
        ingest_plans.ingest_observations(spark, root)


def test_stream_source_reads_single_file_topic(spark):
    root = write_tables(spark, topic=topic_rows(GOLDEN_LINES))
    stream = topic_stream(spark, root, "wx.obs.daily", file_pattern="weather_topic.parquet")
    assert stream.isStreaming
