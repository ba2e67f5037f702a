"""Export-file reports checked against plain-Python versions over sf0.01."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
import pytest

from barogram.plans import analytics, files
from tests.python_parse import jtrim, strict, to_double


def lenient(line: str):
    parts = line.split(",")

    def text(i):
        if i >= len(parts) or parts[i] == "\\N":
            return None
        return parts[i]

    def measure(i):
        if i >= len(parts):
            return None
        return to_double(jtrim(parts[i]))

    return (text(0), text(1), measure(2), measure(3), measure(4))


@pytest.fixture(scope="module")
def lines(scale_dir):
    return pd.read_parquet(f"{scale_dir}/weather_files.parquet")


@pytest.fixture(scope="module")
def rows(lines):
    out = lines.copy()
    parsed = [lenient(l) for l in out["line"]]
    out[["date", "location", "min_temp", "max_temp", "rainfall"]] = pd.DataFrame(parsed, index=out.index)
    # pandas reads NaN as missing, so completeness is taken from the parse.
    out["complete"] = [all(v is not None for v in p[2:]) for p in parsed]
    return out


@pytest.fixture(scope="module")
def complete(rows):
    return rows[rows.complete]


def _eq(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        na = a is None or (isinstance(a, float) and math.isnan(a))
        nb = b is None or (isinstance(b, float) and math.isnan(b))
        return na and nb and (a is None) == (b is None)
    return a == b


def test_dialect_disagreements(spark, scale_dir, lines):
    got = files.dialect_disagreements(spark, scale_dir).toPandas()
    ref = {}
    for r in lines.itertuples():
        s = strict(r.line)
        l = lenient(r.line)
        kept = all(v is not None for v in l[2:])
        sok = s[0] == "ok"
        if sok != kept:
            ref[(r.path, r.line_no)] = (s[0], kept, None)
        elif sok and not all(_eq(a, b) for a, b in zip(s[2:], l)):
            ref[(r.path, r.line_no)] = (s[0], kept, False)
    got_map = {(r.path, r.line_no): (r.strict_status, r.lenient_kept, None if pd.isna(r.same_values) else bool(r.same_values)) for r in got.itertuples()}
    assert got_map == ref


def test_file_validation_report(spark, scale_dir, lines):
    got = files.file_validation_report(spark, scale_dir).toPandas().set_index("path")
    for path, grp in lines.groupby("path"):
        st = [strict(l)[0] for l in grp["line"]]
        row = got.loc[path]
        assert row.lines == len(grp)
        assert row.blank == sum(1 for l in grp["line"] if jtrim(l) == "")
        assert (row.ok, row.missing, row.malformed) == (st.count("ok"), st.count("missing"), st.count("malformed"))
        first = grp[grp.line_no == 1]["line"]
        assert bool(row.first_line_ok) == (len(first) == 1 and strict(first.iloc[0])[0] == "ok")


def test_location_variants(spark, scale_dir, lines):
    got = files.location_variants(spark, scale_dir).toPandas()
    topic = pd.read_parquet(f"{scale_dir}/weather_topic.parquet")
    raw = []
    for v in topic["value"]:
        s = strict(None if v is None else bytes(v).decode("utf-8", errors="replace"))
        if s[0] == "ok":
            raw.append(s[3])
    raw += [l.split(",")[1] for l in lines["line"] if len(l.split(",")) >= 5]
    groups = {}
    for name in raw:
        n = " ".join(unicodedata.normalize("NFKC", name).casefold().split())
        if n:
            groups.setdefault(n, []).append(name)
    ref = {n: (sorted(set(v)), len(v)) for n, v in groups.items() if len(set(v)) >= 2}
    assert {r.normalized: (list(r.variants), r.lines) for r in got.itertuples()} == ref


def test_rolling_means(spark, scale_dir, complete):
    got = analytics.rolling_7day_means(spark, scale_dir).toPandas().set_index(["location", "date"])
    c = complete[complete["date"].fillna("").str.fullmatch(r"\d{4}-\d{2}-\d{2}")].copy()
    c["day"] = pd.to_datetime(c["date"], format="%Y-%m-%d", errors="coerce")
    c = c[c.day.notna()]
    daily = c.groupby(["location", "date", "day"], dropna=False).agg(
        mx=("max_temp", lambda v: v.mean(skipna=False)), rain=("rainfall", lambda v: v.mean(skipna=False))
    ).reset_index()
    assert len(got) == len(daily)
    sample = daily.sample(200, random_state=1) if len(daily) > 200 else daily
    for r in sample.itertuples():
        win = daily[(daily.location == r.location) & (daily.day <= r.day) & (daily.day > r.day - pd.Timedelta(days=7))]
        g = got.loc[(r.location, r.date)]
        assert g.days == len(win)
        assert _eq(round(g.avg_max_temp_7d, 9), round(win.mx.mean(skipna=False), 9))
        assert _eq(round(g.rain_7d, 9), round(win.rain.sum(skipna=False), 9))


def test_date_gaps(spark, scale_dir, complete):
    got = analytics.station_date_gaps(spark, scale_dir).toPandas()
    c = complete[complete["date"].fillna("").str.fullmatch(r"\d{4}-\d{2}-\d{2}")].copy()
    c["day"] = pd.to_datetime(c["date"], format="%Y-%m-%d", errors="coerce")
    c = c[c.day.notna() & c.location.notna()]
    ref = set()
    for loc, grp in c.groupby("location"):
        days = sorted(set(grp.day))
        for a, b in zip(days, days[1:]):
            if (b - a).days > 1:
                ref.add((loc, (a + pd.Timedelta(days=1)).strftime("%Y-%m-%d"), (b - pd.Timedelta(days=1)).strftime("%Y-%m-%d"), (b - a).days - 1))
    got_set = {(r.location, r.gap_start, r.gap_end, r.days) for r in got.itertuples() if r.location is not None}
    assert got_set == ref


def test_fill_missing(spark, scale_dir, rows):
    got = analytics.fill_missing_measures(spark, scale_dir).toPandas()
    r = rows[rows["date"].fillna("").str.fullmatch(r"\d{4}-\d{2}-\d{2}")].copy()
    r["day"] = pd.to_datetime(r["date"], format="%Y-%m-%d", errors="coerce")
    r = r[r.day.notna() & r.location.notna()]
    ref = {}
    for m in ("min_temp", "max_temp", "rainfall"):
        vals = r.assign(v=r[m].where(~r[m].isna() & ~r[m].map(lambda x: isinstance(x, float) and math.isnan(x)))).groupby(["location", "date", "day"])["v"].mean().reset_index()
        for loc, grp in vals.groupby("location"):
            known = grp[grp.v.notna()]
            for miss in grp[grp.v.isna()].itertuples():
                before = known[(known.day < miss.day) & (known.day >= miss.day - pd.Timedelta(days=7))]
                after = known[(known.day > miss.day) & (known.day <= miss.day + pd.Timedelta(days=7))]
                if len(before) and len(after):
                    b, a = before.iloc[-1], after.iloc[0]
                    frac = (miss.day - b.day).days / (a.day - b.day).days
                    ref[(loc, miss.date, m)] = b.v + (a.v - b.v) * frac
    got_map = {(x.location, x.date, x.measure): x.value for x in got.itertuples() if x.location is not None}
    assert set(got_map) == set(ref)
    assert all(abs(got_map[k] - ref[k]) < 1e-9 for k in ref)


def test_quantile_rank_bounds(spark, scale_dir, complete):
    got = analytics.approx_max_temp_quantiles(spark, scale_dir).toPandas()
    for r in got.itertuples():
        if r.location is None:
            continue
        v = complete[(complete.location == r.location)]["max_temp"]
        v = v[~v.map(math.isnan)]
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            assert (v <= x).sum() >= (q - 0.01) * len(v)
            assert (v < x).sum() <= (q + 0.01) * len(v)


def test_distinct_locations_estimate(spark, scale_dir, complete):
    got = analytics.approx_distinct_locations(spark, scale_dir).toPandas()
    c = complete.assign(year=complete["date"].str[:4])
    for r in got.itertuples():
        sel = c[c.year.isna()] if r.year is None else c[c.year == r.year]
        exact = sel["location"].dropna().nunique()
        assert r.locations == exact if exact < 20 else abs(r.locations - exact) <= 0.05 * exact


def test_station_activity(spark, scale_dir, complete):
    got = analytics.station_activity_report(spark, scale_dir).toPandas().set_index("location")
    c = complete[complete["date"].fillna("").str.fullmatch(r"\d{4}-\d{2}-\d{2}")].copy()
    c["day"] = pd.to_datetime(c["date"], format="%Y-%m-%d", errors="coerce")
    c = c[c.day.notna() & c.location.notna()]
    for loc, grp in c.groupby("location"):
        days = set(grp.day)
        row = got.loc[loc]
        assert row.days == len(days)
        assert row.first_date == min(days).strftime("%Y-%m-%d") and row.last_date == max(days).strftime("%Y-%m-%d")
        assert abs(row.coverage - len(days) / ((max(days) - min(days)).days + 1)) < 1e-12
