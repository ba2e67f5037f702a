"""The merged table, the table check, and the jobs that feed stores outside Spark.

The lines and cells built inside the tests are made up for them.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import struct
from unittest.mock import MagicMock

import pandas as pd
import pytest

from barogram import cli
from barogram.operators.offsets import lag_by_commit
from barogram.plans import cells, merged, stats, streams
from barogram.schemas import TOPIC_RECORD
from barogram.streaming import jobs
from barogram.streaming.runner import AVAILABLE_NOW, run_to_end
from tests.python_parse import decode, strict
from tests.tables import GOLDEN_LINES, T0, file_rows, new_dir, topic_rows, write_tables


@pytest.fixture(scope="module")
def daily(scale_dir):
    """Strictly parsed records of the daily topic, one per position."""
    d = pd.read_parquet(f"{scale_dir}/weather_topic.parquet")
    d = d[d.topic == "wx.obs.daily"].drop_duplicates(["partition", "offset"]).reset_index(drop=True)
    names = ["status", "reason", "date", "location", "min_temp", "max_temp", "rainfall"]
    return d.join(pd.DataFrame([strict(decode(v)) for v in d.value], columns=names))


def _same(a, b):
    return a == b or (a is not None and b is not None and math.isnan(a) and math.isnan(b)) or abs(a - b) < 1e-9


def test_column_store_gets_five_cells_of_every_complete_record(spark, scale_dir, daily):
    got = {(r.partition, r.offset, r.row_key, r.qualifier): bytes(r.value) for r in streams.ingest_to_column_store(spark, scale_dir).collect()}
    want = {}
    for r in daily[(daily.status == "ok") & (daily.date != "")].itertuples():
        for q in ("date", "location"):
            want[r.partition, r.offset, r.date, q] = getattr(r, q).encode()
        for q in ("min_temp", "max_temp", "rainfall"):
            want[r.partition, r.offset, r.date, q] = struct.pack(">d", getattr(r, q))
    assert got == want


def test_topic_is_indexed_through_its_text_folder(spark, scale_dir, daily):
    search = MagicMock()
    got = {(r.year, r.location): r for r in streams.topic_to_search_index(spark, scale_dir, search=search).collect()}
    ok = daily[(daily.status == "ok") & (daily.date != r"\N") & (daily.location != r"\N")]
    ok = ok[~ok.date.str.contains("[\r\n]") & ~ok.location.str.contains("[\r\n]")]
    groups = ok.assign(year=ok.date.str[:4]).groupby(["year", "location"])
    assert set(got) == set(groups.groups)
    for key, rows in groups:
        for m in ("min_temp", "max_temp", "rainfall"):
            assert _same(got[key][f"avg_{m}"], rows[m].mean(skipna=False))
    assert search.put.call_args.args[0].columns == ["year", "location", "avg_min_temp", "avg_max_temp", "avg_rainfall"]


def test_landing_sets_unreadable_keys_aside_and_restarts(spark):
    rows = topic_rows(["2020-01-01,A,1,2,3", r"\N,A,1,2,3", "2020-01-01,A\nB,1,2,3", "2020-01-02,A, 3 ,4,5"])
    root = new_dir()
    folder, manifest, rejects = (os.path.join(root, n) for n in ("input", "manifest", "rejects"))
    for part in (rows[:2], rows[2:], rows[:1]):
        spark.createDataFrame(part, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(os.path.join(root, "topic"))
        source = spark.readStream.schema(TOPIC_RECORD).parquet(os.path.join(root, "topic"))
        run_to_end(jobs.batch_input_stream(source, folder, manifest, os.path.join(root, "checkpoint"), AVAILABLE_NOW, rejects))
    assert sorted(r.value for r in spark.read.text(folder).collect()) == ["2020-01-01,A,1,2,3", "2020-01-02,A,3,4,5"]
    assert sorted(r.offset for r in spark.read.parquet(rejects).collect()) == [1, 2]
    # Both yearly jobs read that folder.
    out = os.path.join(root, "out")
    cli.main(["yearly_stats_to_table", root, "--text", folder, "--out", out])
    assert [(r.row_key, r.avg_min_temp) for r in spark.read.parquet(out).collect()] == [("2020-A", 2.0)]
    assert stats.yearly_stats_to_documents(spark, root, text_folder=folder).count() == 1


def test_merged_takes_the_newest_record_then_the_last_file_line(spark):
    topic = topic_rows([*GOLDEN_LINES, "2020-02-30,North,1,1,1", "2020-03-01,NA,1,1,1"])
    files = file_rows(["2020-01-01,South,0,0,0", "2021-01-01,South,1,1,1", "2021-01-01,South,2,NaN,2", "2021-01-01,,2,2,2"])
    rows = merged.merged_observations(spark, write_tables(spark, topic=topic + topic[:1], files=files)).collect()
    got = {(str(r.date), r.location): (r.min_temp, r.source) for r in rows}
    assert got == {
        ("2019-12-31", "North"): (1.0, "topic"), ("2020-01-01", "North"): (2.0, "topic"), ("2020-01-02", "North"): (4.0, "topic"),
        ("2020-01-01", "South"): (6.0, "topic"), ("2021-01-01", "South"): (2.0, "file"),
    }


def test_table_check_lists_dates_that_differ(spark):
    def row(date, location, *measures, version=T0):
        values = [("location", location.encode()), *zip(("min_temp", "max_temp", "rainfall"), (struct.pack(">d", m) for m in measures))]
        return [(bytearray(date.encode()), "info", q, bytearray(v), version) for q, v in values]

    stored = row("2020-01-01", "A", 1, 2, math.nan) + row("2020-01-02", "A", 1, 2, 3) + row("2020-01-03", "A", 1, 2, 3)[:3] + row("2020-01-04", "A", 1, 2, 3)
    topic = topic_rows(["2020-01-01,B,0,0,0", "2020-01-01,A,1,2,NaN", "2020-01-02,A,1,2,4", "2020-01-03,A,1,2,3", "2020-01-05,A,1,2,3"])
    got = {r.row_key: r.status for r in cells.reconcile_keyed_table(spark, write_tables(spark, topic=topic, cells=stored)).collect()}
    assert got == {"2020-01-02": "differs", "2020-01-03": "differs", "2020-01-04": "only_table", "2020-01-05": "only_topic"}


def test_lag_counts_records_of_the_commits_own_minute(spark):
    records = spark.createDataFrame(topic_rows(["x"] * 5, minutes=0.5), TOPIC_RECORD)
    times = [T0 - dt.timedelta(seconds=1), T0, T0 + dt.timedelta(seconds=89), T0 + dt.timedelta(seconds=90), T0 + dt.timedelta(days=1)]
    commits = spark.createDataFrame([("g", "wx.obs.daily", 0, 3, t) for t in times], "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp")
    got = lag_by_commit(commits, records).orderBy("commit_time").collect()
    assert [(r.end_offset, r.lag) for r in got] == [(None, None), (1, -2), (3, 0), (4, 1), (5, 2)]
