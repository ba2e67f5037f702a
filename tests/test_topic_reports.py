"""Topic reports checked against brute-force pandas versions over sf0.01."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from barogram.plans import offsets, topic
from tests.python_parse import decode, strict


@pytest.fixture(scope="module")
def records(scale_dir):
    df = pd.read_parquet(f"{scale_dir}/weather_topic.parquet")
    return df


@pytest.fixture(scope="module")
def distinct(records):
    return records.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def parsed(distinct):
    out = distinct.copy()
    cols = ["status", "reason", "date", "location", "min_temp", "max_temp", "rainfall"]
    rows = [strict(decode(v)) for v in out["value"]]
    out[cols] = pd.DataFrame(rows, index=out.index)
    return out


def _same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_parse_matches_python(spark, scale_dir, records):
    got = topic.parse_topic_observations(spark, scale_dir).toPandas()
    assert len(got) == len(records)
    ref = [strict(decode(v)) for v in records["value"]]
    ref_df = pd.DataFrame(ref, columns=["status", "reason", "date", "location", "min_temp", "max_temp", "rainfall"])
    ref_df["partition"] = records["partition"].values
    ref_df["offset"] = records["offset"].values
    key = ["partition", "offset", "status", "date", "location"]
    a = got[key].fillna("<null>").value_counts().sort_index()
    b = ref_df[key].fillna("<null>").value_counts().sort_index()
    assert a.equals(b)


def test_line_status_report(spark, scale_dir, parsed):
    got = topic.line_status_report(spark, scale_dir).toPandas().set_index(["topic", "partition", "status"])["records"]
    ref = parsed.groupby(["topic", "partition", "status"]).size()
    assert got.sort_index().to_dict() == ref.sort_index().to_dict()


def test_quarantine_reasons(spark, scale_dir, parsed):
    got = topic.quarantine_records(spark, scale_dir).toPandas()
    bad = parsed[(parsed.status == "malformed") | ((parsed.status == "ok") & (parsed.date == ""))]
    ref = {(r.topic, r.partition, r.offset): (r.reason if r.status == "malformed" else "empty_date") for r in bad.itertuples()}
    assert {(r.topic, r.partition, r.offset): r.reason for r in got.itertuples()} == ref


def test_topic_counts(spark, scale_dir, records):
    got = topic.count_topic_messages(spark, scale_dir).toPandas().set_index(["topic", "partition"])
    g = records.groupby(["topic", "partition"])["offset"]
    got = got.reindex(g.max().index)
    assert got["end_offset"].tolist() == (g.max() + 1).tolist()
    assert got["messages"].tolist() == g.nunique().tolist()


def test_latest_by_key(spark, scale_dir, parsed):
    got = topic.latest_observations(spark, scale_dir).toPandas()
    ok = parsed[(parsed.status == "ok") & (parsed.date != "")]
    ref = ok.sort_values(["offset", "partition"]).groupby(["date", "location"]).tail(1)
    assert len(got) == len(ref)
    merged = got.merge(ref, on=["date", "location"], suffixes=("", "_r"))
    assert (merged["offset"] == merged["offset_r"]).all() and (merged["partition"] == merged["partition_r"]).all()


def test_late_arrivals(spark, scale_dir, parsed):
    got = topic.late_arrivals(spark, scale_dir, days=7).toPandas()
    ok = parsed[(parsed.status == "ok") & (parsed.topic == "wx.obs.daily")].copy()
    ok["day"] = pd.to_datetime(ok["date"], format="%Y-%m-%d", errors="coerce")
    ok = ok[ok["day"].notna() & ok["date"].str.fullmatch(r"\d{4}-\d{2}-\d{2}")]
    ok = ok.sort_values(["partition", "offset"])
    ok["seen"] = ok.groupby("partition")["day"].transform(lambda s: s.cummax().shift(1))
    late = ok[(ok["seen"] - ok["day"]).dt.days > 7]
    assert set(zip(got.partition, got.offset)) == set(zip(late.partition, late.offset))
    row = got.iloc[0]
    ref = late[(late.partition == row.partition) & (late.offset == row.offset)].iloc[0]
    assert row.days_late == (ref.seen - ref.day).days and row.max_seen_date == ref.seen.strftime("%Y-%m-%d")


def test_date_key_collisions(spark, scale_dir, parsed):
    got = topic.date_key_collisions(spark, scale_dir).toPandas().set_index("date")
    ok = parsed[(parsed.status == "ok") & (parsed.topic == "wx.obs.daily") & (parsed.date != "")]
    n = ok.groupby("date")["location"].nunique()
    multi = n[n >= 2]
    assert set(got.index) == set(multi.index)
    kept = ok.sort_values(["offset", "partition"]).groupby("date").tail(1).set_index("date")["location"]
    assert all(got.loc[d, "kept_location"] == kept[d] for d in multi.index)


def test_duplicate_lines(spark, scale_dir, distinct):
    got = topic.duplicate_lines(spark, scale_dir).toPandas()
    vals = distinct[distinct["value"].notna()].copy()
    vals["v"] = vals["value"].map(bytes)
    g = vals.groupby("v").size()
    assert len(got) == int((g >= 2).sum())
    assert got["positions"].sum() == int(g[g >= 2].sum())


def test_partition_skew(spark, scale_dir, distinct):
    got = topic.topic_partition_skew(spark, scale_dir).toPandas().set_index(["topic", "partition"])
    for (t, p), grp in distinct.groupby(["topic", "partition"]):
        row = got.loc[(t, p)]
        assert row.records == len(grp)
        assert row.null_keys == int(grp["key"].isna().sum())
        keys = grp["key"].dropna().map(bytes)
        if len(keys):
            counts = keys.value_counts()
            top = min(k for k, c in counts.items() if c == counts.max())
            assert row.top_key == top.decode("utf-8", errors="replace") and row.top_key_records == counts.max()
        else:
            assert row.top_key is None and row.top_key_records == 0
    assert abs(got.groupby(level=0)["share"].sum() - 1.0).max() < 1e-12


def test_heavy_hitters_bounds(spark, scale_dir, parsed):
    got = topic.heavy_hitter_locations(spark, scale_dir).toPandas().set_index("location")["est_records"]
    ok = parsed[parsed.status == "ok"]
    n = len(ok)
    c = ok.groupby("location").size()
    assert set(c[c >= 0.01 * n].index) <= set(got.index)
    assert not (set(got.index) & set(c[c < 0.005 * n].index))
    assert all(c[l] <= got[l] <= c[l] + 0.005 * n for l in got.index)


def test_implausible_values(spark, scale_dir, parsed):
    got = topic.implausible_values(spark, scale_dir).toPandas()
    ok = parsed[parsed.status == "ok"]

    def reason(r):
        vals = [r.min_temp, r.max_temp, r.rainfall]
        if any(math.isnan(v) or math.isinf(v) for v in vals):
            return "non_finite"
        if r.min_temp > r.max_temp:
            return "min_above_max"
        if r.rainfall < 0:
            return "negative_rain"
        return None

    ref = {(r.topic, r.partition, r.offset): reason(r) for r in ok.itertuples() if reason(r)}
    assert {(r.topic, r.partition, r.offset): r.reason for r in got.itertuples()} == ref


def test_yearly_stats_latest_readings(spark, scale_dir, parsed):
    got = topic.yearly_stats_latest_readings(spark, scale_dir).toPandas().set_index(["year", "location"])
    ok = parsed[(parsed.status == "ok") & (parsed.date != "")]
    latest = ok.sort_values(["offset", "partition"]).groupby(["date", "location"]).tail(1).copy()
    latest["year"] = latest["date"].str[:4]
    ref = latest.groupby(["year", "location"]).agg(n=("min_temp", "size"), m=("max_temp", lambda v: v.mean(skipna=False)))
    assert len(got) == len(ref)
    for k, r in ref.iterrows():
        assert got.loc[k, "readings"] == r.n
        assert _same_float(round(got.loc[k, "avg_max_temp"], 6), round(r.m, 6))


def test_consumer_lag_and_resume(spark, scale_dir, records):
    commits = pd.read_parquet(f"{scale_dir}/consumer_offsets.parquet")
    got = offsets.consumer_group_lag(spark, scale_dir).toPandas().set_index(["group_id", "topic", "partition"])
    end = records.groupby(["topic", "partition"])["offset"].max() + 1
    latest = commits.sort_values(["commit_time", "committed_offset"]).groupby(["group_id", "topic", "partition"]).tail(1)
    for r in latest.itertuples():
        row = got.loc[(r.group_id, r.topic, r.partition)]
        assert row.committed_offset == r.committed_offset
        e = end.get((r.topic, r.partition))
        assert (pd.isna(row.end_offset) and e is None) or row.lag == e - r.committed_offset
    pos = offsets.group_resume_positions(spark, scale_dir).toPandas().set_index(["topic", "partition"])
    start = records.groupby(["topic", "partition"])["offset"].min()
    mine = latest[latest.group_id == "wx-ingest"].set_index(["topic", "partition"])["committed_offset"]
    for k in start.index:
        c = mine.get(k)
        if c is None:
            assert tuple(pos.loc[k]) == (start[k], "no_commit")
        elif start[k] <= c <= end[k]:
            assert tuple(pos.loc[k]) == (c, "committed")
        else:
            assert tuple(pos.loc[k]) == (start[k], "out_of_range")


def test_offset_anomalies(spark, scale_dir, records):
    commits = pd.read_parquet(f"{scale_dir}/consumer_offsets.parquet").drop_duplicates()
    got = offsets.offset_commit_anomalies(spark, scale_dir).toPandas()
    end = records.groupby(["topic", "partition"])["offset"].max() + 1
    start = records.groupby(["topic", "partition"])["offset"].min()
    ref = set()
    for k, grp in commits.sort_values(["commit_time", "committed_offset"]).groupby(["group_id", "topic", "partition"]):
        prev = None
        for r in grp.itertuples():
            e, s = end.get(k[1:]), start.get(k[1:])
            a = None
            if e is not None and r.committed_offset > e:
                a = "beyond_end"
            elif s is not None and r.committed_offset < s:
                a = "before_start"
            elif prev is not None and r.committed_offset < prev:
                a = "backwards"
            if a:
                ref.add((k[0], k[1], k[2], r.committed_offset, a))
            prev = r.committed_offset
    assert {(r.group_id, r.topic, r.partition, r.committed_offset, r.anomaly) for r in got.itertuples()} == ref


def test_offset_gaps(spark, scale_dir, distinct):
    from barogram.operators.topics import offset_gaps

    got = topic.topic_offset_gaps(spark, scale_dir).toPandas()
    ref = set()
    for (t, p), grp in distinct.groupby(["topic", "partition"]):
        offs = sorted(grp["offset"])
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                ref.add((t, p, a + 1, b - 1, b - a - 1))
    assert {(r.topic, r.partition, r.gap_start, r.gap_end, r.missing) for r in got.itertuples()} == ref
    # Tiny blocks force every gap across a block boundary through the block table.
    small = offset_gaps(spark.read.parquet(f"{scale_dir}/weather_topic.parquet"), block=7).toPandas()
    assert {(r.topic, r.partition, r.gap_start, r.gap_end, r.missing) for r in small.itertuples()} == ref


def test_resume_from_offsets_brute_force(spark, scale_dir, parsed):
    import struct

    from barogram.plans import ingest

    got = {r.row_key: (r.location, r.min_temp) for r in ingest.ingest_resume_from_offsets(spark, scale_dir).collect()}
    cells = pd.read_parquet(f"{scale_dir}/weather_cells.parquet")
    cells["rk"] = cells.row_key.map(lambda b: bytes(b).decode("utf-8", errors="replace"))
    newest = cells.sort_values("version").groupby(["rk", "qualifier"]).tail(1)
    table = {}
    for r in newest.itertuples():
        row = table.setdefault(r.rk, {"location": None, "min_temp": None})
        if r.qualifier == "location":
            row["location"] = bytes(r.value).decode("utf-8", errors="replace")
        if r.qualifier == "min_temp":
            b = bytes(r.value)
            row["min_temp"] = struct.unpack(">d", b)[0] if len(b) == 8 else None
    commits = pd.read_parquet(f"{scale_dir}/consumer_offsets.parquet")
    mine = commits[(commits.group_id == "wx-ingest") & (commits.topic == "wx.obs.daily")]
    latest = mine.sort_values(["commit_time", "committed_offset"]).groupby("partition").tail(1).set_index("partition")["committed_offset"]
    daily = parsed[parsed.topic == "wx.obs.daily"]
    bounds = daily.groupby("partition")["offset"].agg(["min", "max"])
    start = {p: (latest[p] if p in latest.index and b["min"] <= latest[p] <= b["max"] + 1 else b["min"]) for p, b in bounds.iterrows()}
    new = daily[(daily.status == "ok") & (daily.date != "")]
    new = new[new.apply(lambda r: r.offset >= start[r.partition], axis=1)]
    for r in new.sort_values(["offset", "partition"]).itertuples():
        table[r.date] = {"location": r.location, "min_temp": r.min_temp}
    assert set(got) == set(table)
    for k, v in table.items():
        assert got[k][0] == v["location"]
        assert _same_float(got[k][1], v["min_temp"])


def test_stream_ingests_match_brute_force(spark, scale_dir, parsed):
    from barogram.plans import ingest

    daily = parsed[(parsed.topic == "wx.obs.daily") & (parsed.status == "ok") & (parsed.date != "")]
    ordered = daily.sort_values(["offset", "partition"])
    by_date = ordered.groupby("date").tail(1).set_index("date")
    got = {r.row_key: r for r in ingest.ingest_observations_quarantine(spark, scale_dir).collect()}
    assert set(got) == set(by_date.index)
    assert all(got[d].location == by_date.loc[d, "location"] and _same_float(got[d].rainfall, by_date.loc[d, "rainfall"]) for d in by_date.index)
    by_pair = ordered.groupby(["date", "location"]).tail(1).set_index(["date", "location"])
    got_pairs = {(r.date, r.location): r for r in ingest.ingest_by_station_date(spark, scale_dir).collect()}
    assert set(got_pairs) == set(by_pair.index)
    assert all(_same_float(got_pairs[k].max_temp, by_pair.loc[k, "max_temp"]) for k in by_pair.index)


def test_arrival_delay_quantiles(spark, scale_dir, parsed):
    got = topic.arrival_delay_quantiles(spark, scale_dir).toPandas().set_index(["topic", "partition"])
    ok = parsed[parsed.status == "ok"].copy()
    ok["day"] = pd.to_datetime(ok["date"], format="%Y-%m-%d", errors="coerce")
    ok = ok[ok["day"].notna() & ok["date"].str.fullmatch(r"\d{4}-\d{2}-\d{2}")]
    ok["delay"] = (ok["timestamp"].dt.normalize() - ok["day"]).dt.days
    for k, grp in ok.groupby(["topic", "partition"]):
        row = got.loc[k]
        v = grp["delay"]
        assert row.records == len(v)
        for q, x in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            assert (v <= x).sum() >= (q - 0.01) * len(v)
            assert (v < x).sum() <= (q + 0.01) * len(v)
