"""Whiten embeddings by their principal components, fitted to exact covariances.

Vectors hold whole numbers. Their cross-products are counted on bits:

1. Each dimension is shifted to start at zero and cut into bit planes. A plane
   has one bit per row, packed 64 rows to a word.
2. The number of rows that have bit a of one dimension and bit b of another is
   the number of bits left after AND. Weighted by 2**(a+b), these counts add up
   to the exact sum of products.
3. Sums are centred as whole numbers, so that nothing is lost between large
   values. Only then does floating point begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.llm.vectors import is_finite, usual_dimension
from barogram.session import Tables

#: Distances from the mean whose squares can be added up as longs.
NARROW = 1 << 27
#: A component with less than this share of all variance has none but rounding.
FLAT = 1e-13


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and sums of products of the columns of a matrix of whole numbers, as Python numbers."""
    n, dims = x.shape
    low = x.min(0)
    shifted = (x - low).astype(np.uint64)
    bits = int(shifted.max()).bit_length()
    planes = np.zeros((bits, dims, -(-n // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((shifted.T >> np.uint64(b)).astype(np.uint8) & 1, axis=1)
        planes[b, :, : packed.shape[1]] = packed
    words = planes.view(np.uint64)
    sums = sum((np.bitwise_count(words[b]).sum(1).astype(object) << b for b in range(bits)), np.zeros(dims, object))
    weighted = np.zeros((max(2 * bits - 1, 0), dims, dims), np.int64)
    for a in range(bits):
        for b in range(a + 1):
            both = np.stack([np.bitwise_count(column & words[b]).sum(1) for column in words[a]]).astype(np.int64)
            weighted[a + b] += both if a == b else both + both.T
    products = sum((counts.astype(object) << e for e, counts in enumerate(weighted)), np.zeros((dims, dims), object))
    low = low.astype(object)
    return sums + n * low, products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, dims)


def _cross_sums(dims: int):
    """What a task's rows add to the sums (j = -1) and to the sums of products (i up to j)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                sums, products = cross_products(_matrix(batch, dims))
                part = np.concatenate((sums, products[np.triu_indices(dims)]))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(dims)
            i, j = np.concatenate((np.arange(dims), i)), np.concatenate((np.full(dims, -1), j))
            yield pa.record_batch({"i": i, "j": j, "value": pa.array([Decimal(v) for v in total], pa.decimal128(38, 0))})

    return run


def fit_components(sums: list[int], products: list[list[int]], n: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Variances and unit vectors (rows) of all components, the widest first, and the total variance."""
    dims = len(sums)
    covariance = np.array([[(n * products[i][j] - sums[i] * sums[j]) / n**2 for j in range(dims)] for i in range(dims)])
    variances, vectors = np.linalg.eigh(covariance)
    return variances[::-1], vectors.T[::-1], float(np.trace(covariance))


def _project(sums: list[int], n: int, axes: np.ndarray):
    """Distance from the mean, and place along each axis, of every row."""
    middle = [round(s / n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, middle)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = _matrix(batch, len(sums)) - np.array(middle, np.int64)
            whitened = (y - np.array([r / n for r in rest])) @ axes.T
            if len(y) and np.abs(y).max() >= NARROW:
                y = y.astype(object)
            # The sum of (n * y - rest)**2, with one large number per row instead of one per component.
            squares, mixed = (y * y).sum(1), (y * np.array(rest, y.dtype)).sum(1)
            deviation = [Decimal(n * n * int(s) - 2 * n * int(m) + sum(r * r for r in rest)) for s, m in zip(squares, mixed)]
            lists = pa.ListArray.from_arrays(np.arange(len(y) + 1, dtype=np.int32) * len(axes), whitened.ravel())
            yield pa.record_batch({"id": batch.column("id"), "deviation": pa.array(deviation, pa.decimal128(38, 0)), "whitened": lists})

    return run


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """One row per vector and component: its place along the widest components, scaled to variance 1.

    Besides ``id_col`` and ``component`` (from 1, by falling variance): ``n``,
    the number of vectors; ``deviation``, the exact sum of (n * x - sum)**2
    over the dimensions; ``whitened``; ``explained``, the component's share of
    all variance; ``identity_error``, the largest entry by which the covariance
    of all ``whitened`` values differs from the identity.

    Vectors hold whole numbers. Null vectors, those with null components or
    components that aren't finite, and those of another dimension than most
    take no part. Repeated rows count each time, and rows without an id as
    well. A component without variance has null in ``whitened`` and doesn't
    count in ``identity_error``. Without vectors there are no rows. Other
    columns are ignored.
    """
    chosen = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(is_finite(F.col("vector"))).withColumn("vector", F.col("vector").cast("array<bigint>"))
    dims, n = usual_dimension(chosen.filter(F.size("vector") > 0), "vector")
    chosen = chosen.filter(F.size("vector") == dims)
    sums, products = [0] * dims, [[0] * dims for _ in range(dims)]
    # As many rows as pairs of dimensions, whatever the number of vectors.
    for i, j, value in chosen.select("vector").mapInArrow(_cross_sums(dims), "i bigint, j bigint, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value")).collect():
        if j < 0:
            sums[i] = int(value)
        else:
            products[i][j] = products[j][i] = int(value)
    variances, axes, total = fit_components(sums, products, n) if n else (np.zeros(0), np.zeros((0, 0)), 0.0)
    wide = int((variances[:components] > FLAT * total).sum())
    axes = axes[:wide] / np.sqrt(variances[:wide, None])

    kind = chosen.schema["id"].dataType.simpleString()
    projected = chosen.mapInArrow(_project(sums, n, axes), f"id {kind}, deviation decimal(38,0), whitened array<double>") if n else chosen.selectExpr("id", "cast(null as decimal(38,0)) deviation", "array(0d) whitened")
    pairs = [(i, j) for i in range(wide) for j in range(i + 1)]
    covariances = projected.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first() if wide else ()
    error = max((abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs)), default=0.0)

    shown = min(components, dims)
    shares = F.lit([float(v / total) if total else 0.0 for v in variances[:shown]] or [0.0])
    rows = projected.select("id", "deviation", "whitened", F.explode(F.sequence(F.lit(1), F.lit(max(shown, 1)))).alias("component"))
    return rows.select(
        F.col("id").alias(id_col), "component", F.lit(n).cast("bigint").alias("n"), "deviation", F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/1024 from -100000 on, along their eight widest components.

    ``deviation`` is null where it doesn't fit in a long.
    """
    table = Tables(spark, tables_dir).table("embeddings").filter(is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    return whiten(table.select("vec_id", steps.alias("vector"))).withColumn("deviation", F.col("deviation").try_cast("bigint"))
