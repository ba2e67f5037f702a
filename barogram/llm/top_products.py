"""Exact top-k search by inner product, over vectors grouped by length.

A product is at most the product of both lengths. The longest vectors are
searched first, which gives each query a score that its k-th result has to
reach. In every other bucket that score, divided by the query's length and the
bucket's greatest, is the least cosine that still matters:

* above 1, the bucket is skipped;
* if it is high, a vector's largest coordinates must lie near the query's, so
  candidates are chosen by one coordinate;
* otherwise only vectors that are too short are left out.

Products of the remaining candidates are computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barogram.session import Tables

#: Vectors in a bucket, and queries that meet it at once, on average.
BUCKET, BLOCK = 4096, 2048
#: From this cosine on, one coordinate tells more candidates apart than their length.
STEEP = 0.6
RESULT = "query_id bigint, vec_id bigint, score double"


def _candidates(q: np.ndarray, unit: np.ndarray, lengths: np.ndarray, least: float) -> np.ndarray:
    """Rows whose product with ``q`` may reach ``least``. ``lengths`` descends, ``unit`` has the directions."""
    size = np.linalg.norm(q)
    if least <= 0 or size == 0:
        return np.arange(len(lengths)) if least <= 0 else np.empty(0, int)
    least *= 1 - 1e-9
    long_enough = int(np.searchsorted(-lengths, -least / size, "right"))
    cosine = least / (size * lengths[0]) if long_enough else 2.0
    if cosine > 1 or cosine < STEEP:
        return np.arange(long_enough)
    place = int(np.abs(q).argmax())
    share = q[place] / size
    width = np.sqrt(max(0.0, (1 - cosine**2) * (1 - share**2))) + 1e-9
    # The angle between both unit vectors bounds how far this coordinate may fall below the query's.
    low = cosine * share - width if share > 0 else -1.0
    high = 1.0 if share > 0 else cosine * share + width
    own = unit[:long_enough, place]
    return np.flatnonzero((own >= low) & (own <= high))


def _search(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            table = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
            lengths = np.linalg.norm(table, axis=1)
            order = np.lexsort((vectors["id"], -lengths))
            table, lengths, ids = table[order], lengths[order], vectors["id"].to_numpy()[order]
            unit = table / np.maximum(lengths, 1e-300)[:, None]
            for query, q, least in zip(queries["id"], queries["vector"], queries["least"]):
                q = np.asarray(q, np.float64)
                rows = _candidates(q, unit, lengths, least)
                rows = rows[ids[rows] != query]
                scores = table[rows] @ q
                best = np.lexsort((ids[rows], -scores))[:k]
                best = best[scores[best] >= least]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` highest products.

    Queries are the rows of ``vectors`` where ``is_query`` holds; a query never
    finds its own id. Ties go to the smaller id. With fewer candidates a query
    has fewer results. Rows with a null id, vector or component, or a
    component that isn't finite, take no part, and vectors of different
    dimension don't meet. Scores are exact for whole numbers up to 2**53.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("query"))
    chosen = chosen.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
    chosen = chosen.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).withColumn("dims", F.size("vector"))
    buckets = chosen.count() // BUCKET + 1
    # Sorted by length into buckets of like size; the id divides vectors of equal length.
    placed = chosen.repartitionByRange(buckets, "dims", F.col("length").desc(), "id").withColumn("bucket", F.spark_partition_id()).checkpoint()
    queries = placed.filter("query").select("id", "vector", "dims", "length")
    blocks = queries.count() // BLOCK + 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    # One row per bucket and dimension.
    tops = placed.groupBy("dims", "bucket").agg(F.max("length").alias("top"))
    tops = tops.withColumn("first", F.row_number().over(Window.partitionBy("dims").orderBy(F.col("top").desc(), "bucket")) == 1)

    def search(queries: DataFrame, tops: DataFrame) -> DataFrame:
        """Each query against the buckets of ``tops`` whose longest vector could reach its ``least``."""
        reach = (F.col("least") <= 0) | (F.sqrt("length") * F.sqrt("top") >= F.col("least") * (1 - 1e-9))
        left = queries.join(F.broadcast(tops), "dims").filter(reach).select("dims", "bucket", "block", "id", "vector", "least")
        met = left.select("dims", "bucket", "block").distinct()
        right = placed.join(met, ["dims", "bucket"]).select("dims", "bucket", "block", "id", "vector")
        # Both sides come from the same table; new names keep their columns apart.
        left, right = left.toDF(*left.columns), right.toDF(*right.columns)
        key = ["dims", "bucket", "block"]
        return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_search(k), RESULT)

    first = search(queries.withColumn("least", F.lit(float("-inf"))), tops.filter("first")).checkpoint()
    kth = _best(first, k).filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    bounded = queries.join(kth, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    rest = search(bounded, tops.filter("not first"))
    return _best(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest products of every hundredth embedding, in steps of 1/1024."""
    table = Tables(spark, tables_dir).table("embeddings")
    # Null and infinite components stay as they are, and so take no part.
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 1024)).otherwise(x.cast("double")))
    found = top_products(table.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))
