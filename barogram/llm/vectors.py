"""Which rows of a vector column can take part in arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor components that aren't finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def usual_dimension(vectors: DataFrame, vector_col: str) -> tuple[int, int]:
    """The dimension that most vectors have, the greatest among equals, and how many have it; zeros without any."""
    counts = vectors.groupBy(F.size(vector_col).alias("dims")).count().orderBy(F.col("count").desc(), F.col("dims").desc())
    return tuple(counts.first() or (0, 0))
