"""Exact sums equal Python's exact sums, whatever the order and partitioning."""

from __future__ import annotations

import math
import random
import struct
from fractions import Fraction

from barogram.operators.exact import exact_totals
from barogram.plans import stats

VALUES = "k string, v double"


def _same(a: float, b: float) -> bool:
    return (math.isnan(a) and math.isnan(b)) or a == b


def _any_double(r: random.Random) -> float:
    """A double of any size, from the smallest to the largest."""
    while True:
        value = struct.unpack("d", r.randbytes(8))[0]
        if math.isfinite(value) and abs(value) < 1e300:
            return value


def test_sums_and_means_are_correctly_rounded(spark):
    r = random.Random(4)
    groups = {
        "tenths": [r.randint(-400, 400) / 10 for _ in range(5000)],
        "cancel": [1e16, 1.0, -1e16, 1e-8] * 50,
        "any size": [_any_double(r) for _ in range(2000)],
        "powers": [s * 2.0**e for e in range(-1074, 1000, 7) for s in (1, -1, 1)],
        "below powers": [math.nextafter(2.0**e, 0) for e in range(-1000, 1000, 3)],
        "tiny": [5e-324, 5e-324, 1e-310],
        "zeros": [0.0, -0.0],
    }
    rows = [(k, v) for k, values in groups.items() for v in values]
    results = []
    for partitions in (1, 7):
        r.shuffle(rows)
        got = exact_totals(spark.createDataFrame(rows, VALUES).repartition(partitions), ["k"], ["v"]).collect()
        results.append({row.k: (row.sum_v, row.avg_v, row.n) for row in got})
    want = {k: (math.fsum(v), float(sum(map(Fraction, v)) / len(v)), len(v)) for k, v in groups.items()}
    assert results[0] == results[1] == want
    assert sum(groups["cancel"]) != want["cancel"][0]


def test_nulls_infinities_and_overflow(spark):
    inf, nan = float("inf"), float("nan")
    rows = [("null", None), ("some", None), ("some", 3.0), ("inf", inf), ("inf", 1.0), ("both", inf), ("both", -inf), ("nan", nan), ("nan", 2.0), ("big", 1.7e308), ("big", 1.7e308), (None, 1.0)]
    got = {r.k: (r.sum_v, r.avg_v, r.n) for r in exact_totals(spark.createDataFrame(rows, VALUES), ["k"], ["v"]).collect()}
    assert got["null"] == (None, None, 1) and got["some"] == (3.0, 3.0, 2) and got[None] == (1.0, 1.0, 1)
    assert got["inf"] == (inf, inf, 2) and got["big"] == (inf, 1.7e308, 2)
    assert all(math.isnan(got[k][0]) and math.isnan(got[k][1]) for k in ("both", "nan"))
    assert exact_totals(spark.createDataFrame([], VALUES), ["k"], ["v"]).collect() == []


def test_yearly_totals_of_the_export_files(spark, scale_dir):
    plain = {(r.year, r.location): r for r in stats.yearly_totals(spark, scale_dir).collect()}
    exact = stats.exact_group_totals(spark, scale_dir).collect()
    assert len(exact) == len(plain)
    for row in exact:
        other = plain[row.year, row.location]
        assert row.n == other.n
        for m in ("min_temp", "max_temp", "rainfall"):
            a, b = row[f"sum_{m}"], other[f"sum_{m}"]
            assert _same(a, b) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
