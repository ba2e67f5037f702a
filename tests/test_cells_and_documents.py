"""Keyed-table cells and search documents, against pandas versions over sf0.01.

The small frames built inside the tests are made up for them.
"""

from __future__ import annotations

import json
import math
import struct

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barogram.functions.codec import bytes_to_double, double_to_bytes
from barogram.plans import cells, topic

MEASURES = ("min_temp", "max_temp", "rainfall")


def decode_cell(q, v):
    if v is None:
        return None
    b = bytes(v)
    if q in MEASURES:
        return struct.unpack(">d", b)[0] if len(b) == 8 else None
    return b.decode("utf-8", errors="replace")


@pytest.fixture(scope="module")
def stored(sf001):
    return pd.read_parquet(f"{sf001}/weather_cells.parquet")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if a is None or (isinstance(a, float) and pd.isna(a)):
        return b is None or (isinstance(b, float) and pd.isna(b))
    return a == b


def test_codec_known_values(spark):
    df = spark.createDataFrame([(13.4,), (-2.5,), (float("nan"),), (None,)], "x double")
    rows = df.select(F.hex(double_to_bytes(F.col("x"))).alias("h"), bytes_to_double(double_to_bytes(F.col("x"))).alias("back")).collect()
    assert [r.h for r in rows] == ["402ACCCCCCCCCCCD", "C004000000000000", "7FF8000000000000", None]
    assert rows[0].back == 13.4 and rows[1].back == -2.5 and math.isnan(rows[2].back)


def test_seven_byte_value_is_null(spark):
    df = spark.createDataFrame([(bytearray(b"\x01" * 7),)], "v binary")
    assert df.select(bytes_to_double(F.col("v")).alias("d")).first().d is None


def test_decode_cells(spark, sf001, stored):
    got = cells.decode_keyed_cells(spark, sf001).toPandas()
    five = stored[stored.qualifier.isin(["date", "location", *MEASURES])]
    ref = {}
    for r in five.itertuples():
        ref.setdefault((bytes(r.row_key).decode(), r.version), {})[r.qualifier] = decode_cell(r.qualifier, r.value)
    assert len(got) == stored.groupby([stored.row_key.map(bytes), "version"]).ngroups
    for r in got.itertuples():
        exp = ref.get((r.row_key, r.version.to_pydatetime() if hasattr(r.version, "to_pydatetime") else r.version), {})
        for q in ("date", "location", *MEASURES):
            assert _same(getattr(r, q), exp.get(q)), (r.row_key, q)


@pytest.mark.parametrize("as_of", [None, "2025-09-01 00:00:00"])
def test_snapshot_and_as_of(spark, sf001, stored, as_of):
    got = (cells.keyed_table_snapshot(spark, sf001) if as_of is None else cells.keyed_table_as_of(spark, sf001, as_of)).toPandas()
    s = stored if as_of is None else stored[stored.version <= pd.Timestamp(as_of)]
    s = s.assign(rk=s.row_key.map(lambda b: bytes(b).decode()))
    newest = s[s.qualifier.isin(["date", "location", *MEASURES])].sort_values("version").groupby(["rk", "qualifier"]).tail(1)
    ref = {}
    for r in newest.itertuples():
        ref.setdefault(r.rk, {})[r.qualifier] = decode_cell(r.qualifier, r.value)
    assert set(got.row_key) == set(s.rk)
    for r in got.itertuples():
        for q in ("date", "location", *MEASURES):
            assert _same(getattr(r, q), ref.get(r.row_key, {}).get(q))


def _docs(sf001):
    d = pd.read_parquet(f"{sf001}/stats_documents.parquet")
    out = []
    for r in d.itertuples():
        try:
            j = json.loads(r.source)
        except ValueError:
            continue
        if not isinstance(j, dict) or not isinstance(j.get("year"), str) or not isinstance(j.get("location"), str):
            continue
        vals = tuple(float(j[k]) if k in j and j[k] is not None else None for k in ("avg_min_temp", "avg_max_temp", "avg_rainfall"))
        out.append((r.index_name, j["year"], j["location"], r.doc_id, r.indexed_at, vals))
    return out


def test_observation_cells(spark, sf001):
    table = topic.latest_per_date(spark, sf001)
    got = topic.observations_to_cells(spark, sf001)
    assert got.count() == 5 * table.count()
    assert got.groupBy("row_key", "qualifier").count().filter("count > 1").count() == 0
