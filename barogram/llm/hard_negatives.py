"""Mine hard negatives: rows of another label that score almost as high as an anchor's own.

Scores are inner products of whole numbers, exact although they are computed by
float32 matrix products. Components are taken modulo several small primes. A
product of residues stays below 2**24, where float32 has every whole number,
and the Chinese remainder theorem gives the signed score back from all of them.

Rows and anchors are dealt into blocks of bounded size, and each task multiplies
one block of both.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barogram.llm.vectors import is_finite, usual_dimension
from barogram.session import Tables

#: Primes under 2**8, the greatest first. All of them together reach beyond any long.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
#: Components multiplied at once: 1024 products of residues up to 125 stay below 2**24.
WIDTH = 1024
#: Components in a block, and scores computed at once.
COMPONENTS, SCORES = 1 << 23, 1 << 21
#: Scores of which the highest is kept at hand when the best are picked.
RUN = 256
NONE = np.iinfo(np.int64).min


def primes_for(bound: float) -> tuple[int, ...]:
    """Enough primes to tell all whole numbers from ``-bound`` to ``bound`` apart, with room to spare."""
    if bound >= 2.0**63:
        raise ValueError(f"scores up to {bound:g} don't fit in a long")
    n = next(i for i in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:i]) > 4 * bound + 4)
    return PRIMES[:n]


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """Float32 whole numbers below 2**24 in size, modulo ``p``, nearest to zero."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


def residues(x: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """Matrix ``x`` of whole numbers modulo each prime, as float32."""
    return [(x % p - np.where(x % p > p // 2, p, 0)).astype(np.float32) for p in primes]


def products(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """The exact product of the first matrix and the transposed second, both given by their residues."""
    digits: list[np.ndarray] = []
    for i, p in enumerate(primes):
        rest = np.zeros((len(a[i]), len(b[i])), np.float32)
        for at in range(0, a[i].shape[1], WIDTH):
            rest = _centred(rest + _centred(a[i][:, at : at + WIDTH] @ b[i][:, at : at + WIDTH].T, p), p)
        # Digits of the score in the mixed radix of the primes before this one.
        for digit, q in zip(digits, primes):
            rest = _centred((rest - digit) * np.float32(pow(q, -1, p)), p)
        digits.append(rest)
    scores = digits[-1].astype(np.int64)
    for digit, p in zip(digits[-2::-1], primes[len(digits) - 2 :: -1]):
        scores = scores * p + digit.astype(np.int64)
    return scores


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row, the first column among equals; :data:`NONE` doesn't count.

    ``scores`` is used up. The greatest of each run of columns is kept, so a
    pick looks at one run again and not at the whole row.
    """
    n, width = scores.shape
    runs = -(-width // RUN)
    if width % RUN:
        scores = np.concatenate((scores, np.full((n, runs * RUN - width), NONE)), 1)
    scores = scores.reshape(n, runs, RUN)
    tops, all_rows = scores.max(2), np.arange(n)
    rows, columns = [], []
    for _ in range(min(k, width)):
        run = tops.argmax(1)
        place = scores[all_rows, run].argmax(1)
        there = scores[all_rows, run, place] > NONE
        rows.append(all_rows[there])
        columns.append((run * RUN + place)[there])
        scores[all_rows, run, place] = NONE
        tops[all_rows, run] = scores[all_rows, run].max(1)
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (np.empty(0, np.int64), np.empty(0, np.int64))


def _arrays(table: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a table, by label and id."""
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    x = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
    order = np.lexsort((ids, labels))
    return ids[order], labels[order], x[order]


def _positives(primes: tuple[int, ...], dims: int, k: int):
    """The best rows of each anchor's own label in one block."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, x = _arrays(rows, dims)
        anchor_ids, anchor_labels, queries = _arrays(anchors, dims)
        found = [(np.empty(0, np.int64),) * 3]
        for label in np.intersect1d(labels, anchor_labels):
            low, high = np.searchsorted(labels, (label, label + 1))
            own = residues(x[low:high], primes)
            at, end = np.searchsorted(anchor_labels, (label, label + 1))
            step = max(1, SCORES // (high - low))
            for i in range(at, end, step):
                few = slice(i, min(i + step, end))
                scores = products(residues(queries[few], primes), own, primes)
                scores[anchor_ids[few, None] == ids[low:high]] = NONE
                row, column = highest(scores.copy(), k)
                found.append((anchor_ids[few][row], ids[low:high][column], scores[row, column]))
        return pa.table(dict(zip(("anchor_id", "id", "score"), (np.concatenate(c) for c in zip(*found)))))

    return run


def _negatives(primes: tuple[int, ...], dims: int, k: int, percent: int):
    """The best rows of other labels in one block, in the window under each positive's score."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, x = _arrays(rows, dims)
        order = np.argsort(ids, kind="stable")
        ids, labels, own = ids[order], labels[order], residues(x[order], primes)
        anchors = anchors.combine_chunks()
        queries = anchors["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
        # One row per anchor and positive.
        positives = anchors["positives"].combine_chunks()
        owner = np.repeat(np.arange(len(anchors)), np.diff(positives.offsets.to_numpy()))
        positive_ids, limits = (positives.flatten().field(name).to_numpy() for name in ("id", "score"))
        found = [(np.empty(0, np.int64),) * 5]
        step = max(1, SCORES // max(1, len(ids)))
        for i in range(0, len(anchors) if len(ids) else 0, step):
            few = slice(i, i + step)
            scores = products(residues(queries[few], primes), own, primes)
            scores[anchors["label"].to_numpy()[few, None] == labels] = NONE
            low, high = np.searchsorted(owner, (i, i + step))
            for at in range(low, high, step):
                part = slice(at, min(at + step, high))
                near, limit = scores[owner[part] - i], limits[part, None]
                row, column = highest(np.where((near <= limit) & (near >= -(-percent * limit // 100)), near, NONE), k)
                found.append((anchors["id"].to_numpy()[owner[part][row]], positive_ids[part][row], limits[part][row], ids[column], near[row, column]))
        names = ("anchor_id", "positive_id", "positive_score", "id", "score")
        return pa.table(dict(zip(names, (np.concatenate(c) for c in zip(*found)))))

    return run


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector"
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Each anchor has as positives its ``positives`` best other rows of the same
    label. Each positive has as negatives the ``negatives`` best rows of other
    labels that score between ``percent`` % of its score and all of it. Ties go
    to the smaller id. A positive without such rows isn't listed; there is none
    for negative scores.

    Vectors hold whole numbers. Rows with a null id, label, vector or component
    take no part, nor do components that aren't finite, nor vectors of another
    dimension than most have. Of rows with one id, the least by label and
    vector counts. Other columns are ignored. An error is raised if a score
    might not fit in a long.
    """
    chosen = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("anchor"))
    chosen = chosen.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector"))).withColumn("vector", F.col("vector").cast("array<bigint>"))
    rows = chosen.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*").checkpoint()
    dims, _ = usual_dimension(rows, "vector")
    rows = rows.filter(F.size("vector") == dims)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    bound, n, anchors_n = rows.agg(F.max(square), F.count("*"), F.count_if("anchor")).first()
    primes, size = primes_for(bound or 0.0), max(1, COMPONENTS // max(dims, 1))
    blocks, sides = n // size + 1, anchors_n // size + 1

    def met(anchors: DataFrame, search, schema: str) -> DataFrame:
        """``search`` applied to every block of rows with every block of anchors."""
        dealt = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
        every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
        left = rows.select(dealt(blocks).alias("block"), "id", "label", "vector").withColumn("side", every(sides))
        right = anchors.withColumn("side", dealt(sides)).withColumn("block", every(blocks))
        # Both sides come from the same table; new names keep their columns apart.
        left, right = left.toDF(*left.columns), right.toDF(*right.columns)
        return left.groupBy("block", "side").cogroup(right.groupBy("block", "side")).applyInArrow(search, schema)

    anchors = rows.filter("anchor").select("id", "label", "vector")
    own = _best(met(anchors, _positives(primes, dims, positives), "anchor_id bigint, id bigint, score bigint"), ["anchor_id"], positives)
    listed = own.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
    found = met(anchors.join(listed, "id"), _negatives(primes, dims, negatives, percent), schema)
    return _best(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in steps of 1/256; every seventh label is moved on by one."""
    table = Tables(spark, tables_dir).table("embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    chosen = table.filter(is_finite(F.col("embedding"))).select("vec_id", moved.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives(chosen, F.col("vec_id") % 100 == 0)
