"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    ``larger`` moves the neighbours above the node, otherwise the node itself
    and its neighbours below. The smallest neighbour is an aggregate, so a node
    with very many neighbours is never gathered.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = around.join(low, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for nodes of ``edges`` (a, b).

    A root itself has no row. The number of passes grows with the logarithm
    of the longest chain; each ends with a checkpoint in the shared folder.
    """
    edges = edges.filter("a != b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if seen == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = seen
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
