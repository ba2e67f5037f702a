"""Heatwaves and level shifts against plain Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from barogram.operators.weather import level_starts
from barogram.plans import analytics
from barogram.plans.stats import export_rows
from tests.tables import file_rows, write_tables


def day_of(text):
    try:
        return dt.date.fromisoformat(text) if text and len(text) == 10 and text[4] == text[7] == "-" else None
    except ValueError:
        return None


def expected_heatwaves(rows):
    temps = defaultdict(dict)
    for r in rows:
        day = day_of(r.date)
        if day and r.location is not None and r.max_temp is not None and math.isfinite(r.max_temp):
            temps[r.location][day] = max(r.max_temp, temps[r.location].get(day, -math.inf))
    for location, days in temps.items():
        limit = next(t for t in sorted(days.values()) if 10 * sum(v <= t for v in days.values()) >= 9 * len(days))
        run = []
        for day in [*sorted(days), dt.date.max]:
            hot = days.get(day, -math.inf) > limit
            if run and (not hot or day - run[-1] > dt.timedelta(days=1)):
                if len(run) >= 3:
                    yield location, run[0], run[-1], len(run), max(days[d] for d in run), limit
                run = []
            if hot:
                run.append(day)


def test_heatwaves_of_the_export_files(spark, scale_dir):
    rows = export_rows(spark, scale_dir).collect()
    assert {tuple(r) for r in analytics.location_heatwaves(spark, scale_dir).collect()} == set(expected_heatwaves(rows))


def test_a_missing_day_breaks_a_heatwave(spark):
    # Made-up days: a year of cool ones, then hot ones with a gap.
    start = dt.date(2021, 1, 1)
    lines = [f"{start + dt.timedelta(days=i)},A,1,{20 if i < 300 else 40 + i % 3},0" for i in range(310) if i != 305]
    rows = analytics.location_heatwaves(spark, write_tables(spark, files=file_rows(lines + lines[:5]))).collect()
    assert [(str(r.first_day), r.days, r.hot_above) for r in sorted(rows, key=lambda r: r.first_day)] == [("2021-10-28", 5, 20.0), ("2021-11-03", 4, 20.0)]


def best_cuts(values, shortest):
    """Tries every way to cut the series."""
    n = len(values)
    spread = lambda parts: sum(((p - p.mean()) ** 2).sum() for p in parts)
    options = []
    for k in range(1, (n // shortest if n >= 2 * shortest else 1) + 1):
        for cuts in itertools.combinations(range(1, n), k - 1):
            edges = [0, *cuts, n]
            if k == 1 or min(np.diff(edges)) >= shortest:
                score = spread(np.split(values, cuts)) + 2 * k * math.log(n) * spread([values]) / n
                options.append((score, k, edges[:-1]))
    least = min(o[0] for o in options)
    return min((o[1:] for o in options if o[0] <= least + 1e-9))[1]


@pytest.mark.parametrize("seed", range(60))
def test_levels_equal_a_full_search(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 17))
    values = np.repeat(rng.integers(0, 4, n), 3)[:n] + rng.integers(0, 2, n) * rng.choice([0.0, 0.5])
    assert level_starts(values.astype(float), 3) == best_cuts(values.astype(float), 3)


def test_a_moved_sensor_is_found(spark):
    # Made-up months: six years, the last three two degrees warmer.
    lines = [f"{y}-{m:02d}-{d},A,{m + (2 if y >= 2013 else 0)},{m},0.1" for y in range(2010, 2016) for m in range(1, 13) for d in (10, 20)]
    rows = analytics.sensor_shift_dates(spark, write_tables(spark, files=file_rows(lines))).collect()
    found = {(r.measure, r.first_month): (r.last_month, r.months, round(r.level, 9)) for r in rows}
    assert found == {
        ("min_temp", "2010-01"): ("2012-12", 36, -1.0), ("min_temp", "2013-01"): ("2015-12", 36, 1.0),
        ("max_temp", "2010-01"): ("2015-12", 72, 0.0), ("rainfall", "2010-01"): ("2015-12", 72, 0.0),
    }


def test_levels_cover_every_month_once(spark, scale_dir):
    rows = analytics.sensor_shift_dates(spark, scale_dir).collect()
    assert rows and len({(r.location, r.measure, r.first_month) for r in rows}) == len(rows)
    assert all(r.first_month <= r.last_month and math.isfinite(r.level) for r in rows)
