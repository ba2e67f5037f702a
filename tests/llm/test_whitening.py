"""Whitened vectors compared with plain numpy and exact whole numbers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barogram.llm.whitening import cross_products, whiten

SCHEMA = "vec_id bigint, vector array<double>, n int, component string"


@pytest.mark.parametrize("low, high", [(0, 1), (5, 5), (-3, 900), (-(1 << 40), 1 << 40)])
def test_cross_products_are_exact(low, high):
    x = np.random.default_rng(1).integers(low, high + 1, (130, 6))
    sums, products = cross_products(x)
    whole = x.astype(object)
    assert (sums == whole.sum(0)).all() and (products == whole.T @ whole).all()


@pytest.mark.parametrize("far", [0, 1 << 30])
def test_equals_numpy(spark, far):
    rng = random.Random(2)
    rows = [(i, [float(far + rng.randint(0, 40) * (d + 1) + 100_000) for d in range(10)], 1, "x") for i in range(200)]
    rows.append(rows[0])
    rows.append((None, rows[3][1], 1, "x"))
    odd = [(900, None, 1, "x"), (901, [None] * 10, 1, "x"), (902, [float("nan")] * 10, 1, "x"), (903, [1.0], 1, "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    x = np.array([r[1] for r in rows])
    n = len(x)
    assert len(found) == 8 * n and {r.n for r in found} == {n}
    centred = x - x.mean(0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    places = centred @ vectors[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    by_row = {(r.vec_id, r.component): r for r in found}
    signs = [np.sign(by_row[0, c + 1].whitened * places[0, c]) for c in range(8)]
    sums = [sum(int(r[1][d]) for r in rows) for d in range(10)]
    for i in range(200):
        for c in range(8):
            r = by_row[i, c + 1]
            assert r.whitened * signs[c] == pytest.approx(places[i, c], abs=1e-6)
            assert r.explained == pytest.approx(variances[::-1][c] / variances.sum(), rel=1e-6)
            assert int(r.deviation) == sum((n * int(v) - s) ** 2 for v, s in zip(rows[i][1], sums))
            assert r.identity_error < 1e-9


def test_flat_and_empty_tables(spark):
    flat = spark.createDataFrame([(i, [1.0, float(i % 2)], 1, "x") for i in range(4)], SCHEMA)
    found = {(r.vec_id, r.component): r.whitened for r in whiten(flat).collect()}
    assert len(found) == 8 and all(found[i, 2] is None and abs(found[i, 1]) == pytest.approx(1) for i in range(4))
    one = whiten(flat.limit(1)).collect()
    assert [r.whitened for r in one] == [None, None] and whiten(flat.limit(0)).count() == 0
