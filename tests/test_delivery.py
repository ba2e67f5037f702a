"""Publishing, index repair and rekeying against plain Python versions."""

from __future__ import annotations

import json
import math
import os
import struct
from collections import defaultdict

import pandas as pd
import pytest

from barogram.cli import main
from barogram.plans import delivery
from barogram.plans.stats import yearly_means
from tests.python_parse import decode, strict
from tests.tables import file_rows, new_dir, write_tables

AVERAGES = ("avg_min_temp", "avg_max_temp", "avg_rainfall")


def equal(a, b, rel=1e-12):
    return a == b or (math.isnan(a) and math.isnan(b)) or abs(a - b) <= rel * max(abs(a), abs(b)) < math.inf


def test_command_line_names_both_stores(spark):
    root, out = write_tables(spark, files=file_rows(["2020-01-01,A,1,2,3", "\\N,A,1,2,3"])), new_dir()
    main(["publish_yearly_stats", root, "--store", f"parquet,path={out}/cells", "--search", f"parquet,path={out}/docs", "--out", f"{out}/result"])
    assert spark.read.parquet(f"{out}/cells").count() == 5 and spark.read.parquet(f"{out}/docs").count() == 1
    with pytest.raises(SystemExit):
        main(["topic_counts", root, "--store", "parquet,path=x"])


def test_repairs_equal_plain_python(spark, scale_dir):
    means = {(r.year, r.location): [r[a] for a in AVERAGES] for r in yearly_means(spark, scale_dir).collect() if r.year is not None and r.location is not None}
    groups = defaultdict(list)
    for r in pd.read_parquet(f"{scale_dir}/stats_documents.parquet").itertuples():
        try:
            doc = json.loads(r.source)
        except ValueError:
            continue
        if r.index_name == "weather-stats" and isinstance(doc, dict) and doc.get("year") is not None and doc.get("location") is not None:
            values = [doc.get(a) if doc.get(a) is None else float(doc[a]) for a in AVERAGES]
            groups[doc["year"], doc["location"]].append(((-1 if pd.isna(r.indexed_at) else r.indexed_at.value, r.doc_id), values))
    expected = {("create", None, *k) for k in means if k not in groups}
    for key, docs in groups.items():
        (_, kept), values = max(docs, key=lambda d: d[0])
        expected |= {("delete", d, *key) for (_, d), _ in docs if d != kept}
        if key in means and not all(v is not None and equal(v, m, 1e-6) for v, m in zip(values, means[key])):
            expected.add(("replace", kept, *key))
    rows = delivery.repair_search_index(spark, scale_dir).collect()
    assert {(r.action, r.doc_id, r.year, r.location) for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        want = [None] * 3 if r.action == "delete" else means[r.year, r.location]
        assert all(g is w if w is None else equal(g, w) for g, w in zip((r[a] for a in AVERAGES), want))


def test_rekeyed_table_equals_plain_python(spark, scale_dir):
    writes = defaultdict(dict)
    for r in pd.read_parquet(f"{scale_dir}/weather_cells.parquet").itertuples():
        if r.family == "info":
            writes[decode(r.row_key), r.version][r.qualifier] = bytes(r.value)
    found = {}
    for (date, version), cells in writes.items():
        measures = [cells.get(m, b"") for m in ("min_temp", "max_temp", "rainfall")]
        if "location" in cells and all(len(m) == 8 for m in measures):
            key = date, decode(cells["location"])
            found[key] = max(found.get(key, (("", 0, 0),)), (("table", version.value, 0), [struct.unpack(">d", m)[0] for m in measures]), key=lambda x: x[0])
    for r in pd.read_parquet(f"{scale_dir}/weather_topic.parquet").itertuples():
        status, _, date, location, *measures = strict(decode(r.value))
        if r.topic == "wx.obs.daily" and status == "ok" and date:
            found[date, location] = max(found.get((date, location), (("", 0, 0),)), (("topic", r.offset, r.partition), measures), key=lambda x: x[0])
    got = {(r.date, r.location): r for r in delivery.rekey_observation_table(spark, scale_dir).collect()}
    assert set(got) == set(found)
    assert all(got[k].source == order[0] and all(map(equal, got[k][2:5], values)) for k, (order, values) in found.items())
