"""The registered single steps return the right rows, or say what is wrong."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from barogram.plans import stats, topic
from tests.python_parse import decode, strict
from tests.tables import file_rows, topic_rows, write_tables


def test_decoded_values(spark, scale_dir):
    rows = pd.read_parquet(f"{scale_dir}/weather_topic.parquet")
    key = lambda r: (r[0], r[1], r[2], r[3] is None, r[3] or "")
    want = sorted(((r.topic, r.partition, r.offset, decode(r.value)) for r in rows.itertuples()), key=key)
    assert sorted((tuple(r) for r in topic.decode_topic_values(spark, scale_dir).collect()), key=key) == want


def test_drop_missing_keeps_complete_records_and_names_the_first_bad_one(spark):
    lines = ["2020-01-01,A,1,2,3", "2020-01-02,A,NA,2,3", "2020-01-03,B,4,5,6"]
    root = write_tables(spark, topic=topic_rows(lines))
    rows = topic.drop_missing_records(spark, root).collect()
    assert sorted((r.offset, r.date, r.location, r.min_temp, r.max_temp, r.rainfall) for r in rows) == [(0, "2020-01-01", "A", 1, 2, 3), (2, "2020-01-03", "B", 4, 5, 6)]
    assert all(strict(lines[r.offset])[0] == "ok" for r in rows)
    bad = write_tables(spark, topic=topic_rows(["2020-01-01,A,1,2,x"], partition=3, first_offset=8))
    with pytest.raises(PySparkException, match="partition 3 offset 8"):
        topic.drop_missing_records(spark, bad).collect()


def test_row_keys_and_the_group_without_one(spark):
    root = write_tables(spark, files=file_rows(["2020-01-01,A b,1,2,3", "2020-02-01,A b,3,4,5", "2021-01-01,,1,1,1"]))
    assert {(r.row_key, r.avg_min_temp) for r in stats.keyed_yearly_means(spark, root).collect()} == {("2020-A b", 2.0), ("2021-", 1.0)}
    bad = write_tables(spark, files=file_rows(["2020-01-01,\\N,1,2,3"]))
    with pytest.raises(PySparkException, match="row key part is null: year=2020 location=null"):
        stats.keyed_yearly_means(spark, bad).collect()


def test_late_arrivals_scan_the_topic_once(spark, sf0001):
    plan = topic.late_arrivals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "ExistingRDD" in plan
