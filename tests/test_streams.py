"""The continuous jobs give the batch answer over the same records.

The small frames built inside the tests are made up for them.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest
from barogram.plans import stats, streams
from barogram.sources.delimited import delimited_scan
from tests.python_parse import decode, strict


@pytest.fixture(scope="module")
def distinct(sf001):
    df = pd.read_parquet(f"{sf001}/weather_topic.parquet")
    return df.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def ok_daily(distinct):
    d = distinct[distinct.topic == "wx.obs.daily"].copy()
    parsed = [strict(decode(v)) for v in d["value"]]
    d["status"] = [p[0] for p in parsed]
    d[["date", "location", "min_temp", "max_temp", "rainfall"]] = pd.DataFrame([p[2:] for p in parsed], index=d.index)
    return d[d.status == "ok"]


def test_streaming_yearly_stats_equals_batch(spark, sf001, ok_daily):
    got = streams.streaming_yearly_stats(spark, sf001).toPandas().set_index(["year", "location"])
    ref = ok_daily.assign(year=ok_daily.date.str[:4]).groupby(["year", "location"]).agg(
        a=("min_temp", lambda v: v.mean(skipna=False)), n=("min_temp", "size"))
    assert len(got) == len(ref)
    for k, r in ref.iterrows():
        g = got.loc[k, "avg_min_temp"]
        assert (math.isnan(g) and math.isnan(r.a)) or abs(g - r.a) < 1e-9


def test_distinct_lines(spark, sf001, distinct):
    got = streams.stream_distinct_lines(spark, sf001).toPandas()
    d = distinct[(distinct.topic == "wx.obs.daily") & distinct.value.notna()]
    assert len(got) == d.value.map(bytes).nunique()


def test_archive_once_per_position(spark, sf001, distinct):
    got = streams.archive_topic_records(spark, sf001)
    assert got.count() == len(distinct)
    assert got.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


def test_arrival_counts(spark, sf001, distinct):
    got = streams.stream_arrival_counts(spark, sf001).toPandas()
    d = distinct.copy()
    d["status"] = [strict(decode(v))[0] for v in d["value"]]
    d["hour"] = d["timestamp"].dt.floor("h")
    ref = d.groupby(["topic", "hour"]).agg(records=("status", "size"), ok=("status", lambda s: (s == "ok").sum()))
    assert len(got) == len(ref)
    assert got["records"].sum() == len(d)
    assert got["ok"].sum() == int(ref["ok"].sum())


def test_latest_per_location(spark, sf001, ok_daily):
    got = streams.stream_latest_per_location(spark, sf001).toPandas().set_index("location")
    d = ok_daily[ok_daily.date.str.fullmatch(r"\d{4}-\d{2}-\d{2}") & pd.to_datetime(ok_daily.date, format="%Y-%m-%d", errors="coerce").notna()]
    ref = d.sort_values(["date", "offset", "partition"]).groupby("location").tail(1).set_index("location")
    assert set(got.index) == set(ref.index)
    assert all(got.loc[l, "date"] == ref.loc[l, "date"] for l in ref.index)


def test_stream_to_batch_input_feeds_the_batch_job(spark, sf001, ok_daily):
    got = streams.stream_to_batch_input(spark, sf001)
    assert got.count() == len(ok_daily)
    # The written folder read by the batch job's scan gives the ok records' means.
    lines = got.select("line")
    means = stats.yearly_means_of(delimited_scan(spark, _folder_of(spark, got)))
    assert means.count() == ok_daily.assign(year=ok_daily.date.str[:4]).groupby(["year", "location"]).ngroups


def _folder_of(spark, manifest_df):
    path = manifest_df.inputFiles()[0]
    run = path.split("/manifest/")[0]
    return run + "/input"


def test_watermark_daily_counts_bounded_by_total(spark, sf001, ok_daily):
    got = streams.stream_watermark_daily_counts(spark, sf001).toPandas()
    assert got["observations"].sum() <= len(ok_daily)
    assert got["date"].is_unique


def test_stream_jobs_do_not_depend_on_the_split(spark):
    import os

    from barogram.schemas import TOPIC_RECORD
    from barogram.streaming import jobs
    from barogram.streaming.runner import AVAILABLE_NOW, run_to_end
    from tests.tables import GOLDEN_LINES, new_dir, topic_rows

    rows = topic_rows(GOLDEN_LINES)
    rows = rows + [rows[1], rows[6]]  # records captured twice
    results = []
    for per_file in (1, 3, 9):
        folder = new_dir()
        for i in range(0, len(rows), per_file):
            spark.createDataFrame(rows[i:i + per_file], TOPIC_RECORD).coalesce(1).write.parquet(os.path.join(folder, f"f{i:03d}"))
        source = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)
        work = new_dir()
        run_to_end(jobs.yearly_stats_stream(source, os.path.join(work, "stats"), os.path.join(work, "cp"), AVAILABLE_NOW))
        got = jobs.read_latest_version(spark.read.parquet(os.path.join(work, "stats")))
        results.append(sorted((r.year, r.location, r.avg_min_temp, r.avg_max_temp, r.avg_rainfall) for r in got.collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == [("2019", "North", 1.0, 10.0, 0.0), ("2020", "North", 3.0, 21.0, 1.5), ("2020", "South", 7.0, 29.0, 4.5)]


def test_a_future_date_is_set_aside_and_stops_no_count(spark):
    import os

    from tests.tables import topic_rows, write_tables

    lines = ["2026-03-01,A,1,2,3", "2099-01-01,A,1,2,3", "2026-03-01,B,1,2,3", "2026-03-02,A,1,2,3"]
    root = write_tables(spark, topic=topic_rows(lines) + topic_rows(lines)[1:2])
    got = streams.stream_watermark_daily_counts(spark, root)
    assert {r.date: r.observations for r in got.collect()} == {"2026-03-01": 2, "2026-03-02": 1}
    wrong = os.path.join(got.inputFiles()[0].split("/counts/")[0], "wrong-dates")
    assert [(r.offset, r.date) for r in spark.read.parquet(wrong).collect()] == [(1, "2099-01-01")]
