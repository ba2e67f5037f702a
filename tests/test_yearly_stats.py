"""The batch jobs on the seven-line example and their rerun behaviour.

Every export line in this module is made up for the test.
"""

from __future__ import annotations

import json
import math

import pytest
from pyspark.errors import PySparkException

from barogram.plans import stats
from barogram.schemas import KEYED_STAT
from tests.tables import GOLDEN_LINES, file_rows, write_tables

EXPECTED = {
    ("2019", "North"): (1.0, 10.0, 0.0),
    ("2020", "North"): (3.0, 21.0, 1.5),
    ("2020", "South"): (7.0, 29.0, 4.5),
}


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(spark, files=file_rows(GOLDEN_LINES))


def _means(rows):
    return {(r.year, r.location): (r.avg_min_temp, r.avg_max_temp, r.avg_rainfall) for r in rows}


def test_yearly_means(spark, golden):
    assert _means(stats.yearly_means(spark, golden).collect()) == EXPECTED


def test_totals(spark, golden):
    rows = {(r.year, r.location): (r.sum_min_temp, r.n) for r in stats.yearly_totals(spark, golden).collect()}
    assert rows[("2020", "South")] == (14.0, 2)
    assert rows[("2020", "North")] == (6.0, 2)


def test_table_job_and_rerun(spark, golden, tmp_path):
    target = str(tmp_path / "stats")
    first = stats.yearly_stats_to_table(spark, golden, target=target).collect()
    again = stats.yearly_stats_to_table(spark, golden, target=target).collect()
    assert len(first) == len(again) == 3
    keys = {r.row_key: (r.year, r.location) for r in again}
    assert keys == {"2019-North": ("2019", "North"), "2020-North": ("2020", "North"), "2020-South": ("2020", "South")}
    # The name used for the query is dropped afterwards.
    assert not spark.catalog.tableExists("weather")


def test_table_job_fails_on_null_key_and_leaves_target_empty(spark, tmp_path):
    # A made-up line whose location is the text-table null marker.
    root = write_tables(spark, files=file_rows(GOLDEN_LINES + ["2020-02-01,\\N,1,2,3"]))
    target = str(tmp_path / "stats")
    with pytest.raises(PySparkException):
        stats.yearly_stats_to_table(spark, root, target=target)
    assert spark.read.schema(KEYED_STAT).parquet(target).count() == 0


def test_documents_job_appends(spark, golden, tmp_path):
    index = str(tmp_path / "index")
    run1 = stats.yearly_stats_to_documents(spark, golden, index=index).collect()
    run2 = stats.yearly_stats_to_documents(spark, golden, index=index).collect()
    assert _means(run1) == EXPECTED == _means(run2)
    assert spark.read.parquet(index).count() == 6


def test_rerun_report(spark, golden):
    rows = stats.append_documents_rerun(spark, golden).collect()
    assert len(rows) == 3
    assert all(r.copies == 2 and r.distinct_ids == 2 for r in rows)


def test_upsert_replaces(spark, golden):
    rows = stats.documents_upsert(spark, golden).collect()
    assert sorted(r.doc_id for r in rows) == ["2019-North", "2020-North", "2020-South"]


def test_documents_are_flat_json(spark):
    # Made-up lines: one group whose rainfall mean is NaN.
    root = write_tables(spark, files=file_rows(["2021-01-01,West,1,2,NaN", "2021-01-02,West,3,4,1"]))
    row = stats.stats_as_json(spark, root).collect()[0]
    doc = json.loads(row.document)
    assert set(doc) == {"year", "location", "avg_min_temp", "avg_max_temp", "avg_rainfall"}
    assert doc["avg_rainfall"] == "NaN" and doc["avg_min_temp"] == 2.0
    assert math.isnan(row.avg_rainfall)


def test_stat_cells(spark, golden):
    cells = stats.stats_to_cells(spark, golden).collect()
    assert len(cells) == 15
    by = {(c.row_key, c.qualifier): c for c in cells}
    assert bytes(by[("2020-North", "location")].value) == b"North"
    assert bytes(by[("2020-North", "avg_max_temp")].value).hex().upper() == "4035000000000000"
    assert by[("2020-South", "avg_rainfall")].decoded == 4.5
    assert by[("2020-South", "year")].decoded is None
    assert {c.family for c in cells} == {"data"}


def test_incremental_equals_full(spark, golden):
    # Two made-up export files: the second one arrives later.
    later = file_rows(["header", "2020-01-05,North,5.0,23.0,3.0", "2021-01-01,East,1,2,3"], path="exports/batch-000-0001.csv")
    root = write_tables(spark, files=file_rows(GOLDEN_LINES) + later)
    got = {r.row_key: (r.avg_min_temp, r.avg_max_temp, r.avg_rainfall) for r in
           stats.yearly_stats_incremental(spark, root, boundary="exports/batch-000-0000.csv").collect()}
    full = {f"{r.year}-{r.location}": (r.avg_min_temp, r.avg_max_temp, r.avg_rainfall) for r in stats.yearly_means(spark, root).collect()}
    assert got == full
    assert got["2020-North"] == (11.0 / 3, 65.0 / 3, 2.0)


def test_incremental_keeps_null_key_groups_apart(spark):
    # Made-up lines with a null location and a null date in different groups.
    old = file_rows(["2020-01-01,\\N,1,2,3", "\\N,North,1,2,3"])
    new = file_rows(["2020-01-02,\\N,3,4,5"], path="exports/batch-000-0001.csv")
    root = write_tables(spark, files=old + new)
    got = stats.yearly_stats_incremental(spark, root, boundary="exports/batch-000-0000.csv").collect()
    assert {(r.year, r.location): r.avg_min_temp for r in got} == {(None, "North"): 1.0, ("2020", None): 2.0}
