"""Hard negatives compared with a plain search over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barogram.llm import hard_negatives as module
from barogram.llm.hard_negatives import hard_negatives, highest, primes_for, products, residues

SCHEMA = "vec_id bigint, label int, vector array<double>, rank int, id string"


def expected(rows, positives=5, negatives=5, percent=80):
    found = []
    for a, label, x, *_ in rows:
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y, *_ in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and percent * -p <= 100 * -s[0] <= 100 * -p]
            found += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("components", [1 << 23, 200])
def test_equals_a_plain_search(spark, monkeypatch, components):
    monkeypatch.setattr(module, "COMPONENTS", components)
    rng = random.Random(3)
    rows = [(i, rng.randrange(4), [float(rng.randint(-3, 9)) for _ in range(5)], 1, "x") for i in range(300)]
    rows += [(i, i % 4, [4.0] * 5, 1, "x") for i in range(300, 420)]
    odd = [(None, 1, [1.0] * 5, 1, "x"), (501, None, [1.0] * 5, 1, "x"), (502, 1, None, 1, "x"), (510, 1, [1.0, None, 1.0, 1.0, 1.0], 1, "x"), (520, 1, [float("inf")] * 5, 1, "x"), (530, 1, [1.0], 1, "x")]
    table = spark.createDataFrame(rows + odd + rows[:20], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_empty_and_single_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0], 1, "x")], SCHEMA)
    assert hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size, dims", [(3, 5), (256, 2000), (1 << 20, 70), (1 << 28, 30)])
def test_products_are_exact(size, dims):
    rng = np.random.default_rng(4)
    a, b = rng.integers(-size, size + 1, (7, dims)), rng.integers(-size, size + 1, (9, dims))
    a[0], b[0], b[1] = size, size, -size
    primes = primes_for(float(size) ** 2 * dims)
    assert (products(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def test_scores_beyond_a_long_are_refused():
    with pytest.raises(ValueError, match="don't fit"):
        primes_for(2.0**63)


def test_highest_prefers_the_first_of_equals():
    scores = np.random.default_rng(5).integers(0, 4, (20, 700))
    row, column = highest(scores.copy(), 6)
    for i in range(20):
        assert column[row == i].tolist() == np.argsort(-scores[i], kind="stable")[:6].tolist()
