"""The strict and lenient line dialects on hand-written lines.

The lines below are made up for the test; they cover the edge cases of both
parsers (trimming, NA placement, trailing fields, quoting, number syntax).
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barogram.functions.dialects import lenient_parse, strict_parse

# (line, strict status, lenient keeps it)
CASES = [
    ("2020-01-01,North,1.5,10.0,0.0", "ok", True),
    (" 2020-01-02 , North ,\t2.5 ,11.0,0.5", "ok", True),
    ("2020-01-03,North,1,2,3,NA,x", "ok", True),
    ("2020-01-04,North,NA,2,3", "missing", False),
    ("2020-01-05,North,1,2, NA ", "missing", False),
    ("2020-01-06,North,NA", "missing", False),
    ("2020-01-07,North,abc,NA,3", "missing", False),
    ("2020-01-08,North,1,2", "malformed", False),
    ("2020-01-09,North,1,2,", "malformed", False),
    ("2020-01-10,North,na,2,3", "malformed", False),
    ("Date,Location,MinTemp,MaxTemp,Rainfall", "malformed", False),
    ("", "malformed", False),
    ('2020-01-13,"North,East",1,2,3', "malformed", False),
    ("2020-01-14,,1,2,3", "ok", True),
    ("2020-01-15,NA,1,2,3", "ok", True),
    ("2020-01-16,North,NaN,1e1,3d", "ok", True),
    ("2020-01-17,North,nan,2,3", "malformed", False),
    (",North,1,2,3", "ok", True),
    ("\\N,\\N,1,2,3", "ok", True),
    ("2020-01-18,North,1_0,2,3", "malformed", False),
    ("2020-01-19,North,0x1p3,2,3", "malformed", False),
    ("2020-01-20,North,+4.5,-Infinity,.5f", "ok", True),
    ("2020-01-21,North,1,2,3\r", "ok", True),
    ("2020-01-22,North,1,,3", "malformed", False),
    ("2020-01-23,North,1,NA,,", "missing", False),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, line) for i, line in enumerate(CASES and [c[0] for c in CASES])]
    rows.append((len(rows), None))
    return spark.createDataFrame(rows, "i int, line string")


def test_strict_status(spark, lines):
    got = {r.i: r.status for r in strict_parse(lines, F.col("line"), keep=["i"]).collect()}
    for i, (_, status, _) in enumerate(CASES):
        assert got[i] == status, CASES[i][0]
    assert got[len(CASES)] == "malformed"


def test_strict_values(spark, lines):
    rows = {r.i: r for r in strict_parse(lines, F.col("line"), keep=["i"]).collect()}
    trimmed = rows[1]
    assert (trimmed.date, trimmed.location, trimmed.min_temp) == ("2020-01-02", "North", 2.5)
    special = rows[15]
    assert math.isnan(special.min_temp) and special.max_temp == 10.0 and special.rainfall == 3.0
    assert rows[13].location == "" and rows[14].location == "NA"
    assert rows[18].date == "\\N"
    assert rows[21].max_temp == float("-inf") and rows[21].rainfall == 0.5
    assert rows[3].date is None and rows[3].min_temp is None


def test_strict_reasons(spark, lines):
    got = {r.i: r.reason for r in strict_parse(lines, F.col("line"), keep=["i"], with_reason=True).collect()}
    assert got[7] == "too_few_fields"
    assert got[8] == "too_few_fields"
    assert got[9] == "bad_number"
    assert got[11] == "too_few_fields"
    assert got[len(CASES)] == "null_value"
    assert got[0] is None and got[3] is None


def test_lenient_keeps(spark, lines):
    parsed = lenient_parse(lines, F.col("line"), keep=["i"]).collect()
    rows = {r.i: r for r in parsed}
    for i, (_, _, kept) in enumerate(CASES):
        r = rows[i]
        complete = r.min_temp is not None and r.max_temp is not None and r.rainfall is not None
        assert complete == kept, CASES[i][0]
    assert rows[1].date == " 2020-01-02 " and rows[1].location == " North "
    assert rows[18].date is None and rows[18].location is None
    assert rows[13].location == ""
    assert rows[11].date == "" and rows[11].location is None
    assert len(parsed) == len(CASES) + 1


def test_filters_on_the_fields_do_not_parse_a_line_again(spark):
    lines = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    kept = strict_parse(lines, F.col("line")).filter("status = 'ok' and date != '' and date > '2020' and location is not null")
    # Each of the three measures of the pattern for a good line names Infinity once.
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Infinity") == 3
    assert kept.count() == len([c for c in CASES if c[1] == "ok" and c[0].strip()[:4] >= "2020"])
