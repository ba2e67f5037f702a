"""Cell history, monthly anomalies, and yearly means at several levels."""

from __future__ import annotations

import datetime as dt
import struct

import pytest

from barogram.plans.analytics import monthly_anomalies, yearly_stats_rollup
from barogram.plans.cells import keyed_table_history
from barogram.plans.topic import heavy_hitter_locations, late_arrivals
from tests.tables import T0, file_rows, topic_rows, write_tables


def test_history_tells_which_writes_changed_a_cell(spark):
    def cell(qualifier, value, hour):
        return (bytearray(b"2020-01-01"), "info", qualifier, bytearray(value), T0 + dt.timedelta(hours=hour))

    one, two = struct.pack(">d", 1.5), struct.pack(">d", 2.5)
    cells = [cell("rainfall", two, 3), cell("rainfall", one, 0), cell("rainfall", one, 1), cell("rainfall", b"x", 4), cell("location", b"North", 0)]
    rows = keyed_table_history(spark, write_tables(spark, cells=cells)).orderBy("qualifier", "version").collect()
    assert [(r.qualifier, r.write_no, r.text, r.number, r.changed) for r in rows] == [
        ("location", 1, "North", None, None),
        ("rainfall", 1, None, 1.5, None),
        ("rainfall", 2, None, 1.5, False),
        ("rainfall", 3, None, 2.5, True),
        ("rainfall", 4, None, None, True),
    ]


def test_anomalies_weigh_each_year_the_same(spark):
    lines = ["2020-01-01,N,1,10,0", "2020-01-02,N,3,10,0", "2021-01-01,N,6,20,3", "2021-02-01,N,5,5,5"]
    odd = ["2021-02-30,N,9,9,9", "2021-01-01,\\N,9,9,9", "2021-01-01,N,NaN,9,9", "2021-01-01,N,9,Infinity,9", "2021-01-01,N,9,NA,9"]
    rows = monthly_anomalies(spark, write_tables(spark, files=file_rows(lines + odd))).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [
        ("N", "2020-01", -2.0, -5.0, -1.5, 2),
        ("N", "2021-01", 2.0, 5.0, 1.5, 2),
        ("N", "2021-02", 0.0, 0.0, 0.0, 1),
    ]


def test_rollup_weighs_rows_and_repeats_only_totals(spark):
    rows = yearly_stats_rollup(spark, write_tables(spark, files=file_rows(["2020-01-01,N,1,1,1", "2020-01-02,N,1,1,1", "2020-01-01,S,4,4,4"])))
    assert {(r.level, r.location): (r.avg_rainfall, r.n) for r in rows.collect()} == {
        ("year_location", "N"): (1.0, 2), ("year_location", "S"): (4.0, 1), ("year", None): (2.0, 3), ("all", None): (2.0, 3),
    }
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.rindex("Aggregate")


@pytest.mark.parametrize("copies", [1, 3])
def test_copies_of_late_records_count_once(spark, copies):
    lines = ["2020-01-20,N,1,1,1", "2020-01-01,S,1,1,1", "2020-01-19,N,1,1,1"]
    tables = write_tables(spark, topic=topic_rows(lines) * copies)
    assert [tuple(r) for r in late_arrivals(spark, tables).collect()] == [(0, 1, "2020-01-01", "2020-01-20", 19)]
    assert {tuple(r) for r in heavy_hitter_locations(spark, tables).collect()} == {("N", 2), ("S", 1)}
