"""Grouped aggregates: totals, means, extremes, rollups and latest-per-key.

All of them are declarative ``groupBy`` aggregates, so Spark plans a partial
aggregate before the shuffle and a final one after it: a key that carries a
large share of the rows is collapsed to one row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barogram.functions.dialects import MEASURES

YEAR_LOCATION = ("year", "location")
POSITION_ORDER = ("offset", "partition")


def _avg_names(measures: Sequence[str]) -> list[str]:
    return [f"avg_{m}" for m in measures]


def group_totals(df: DataFrame, keys: Sequence[str] = YEAR_LOCATION, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sum of each measure and a 64-bit row count per group."""
    return df.groupBy(*keys).agg(
        *[F.sum(m).alias(f"sum_{m}") for m in measures],
        F.count(F.lit(1)).alias("n"),
    )


def means_from_totals(totals: DataFrame, keys: Sequence[str] = YEAR_LOCATION, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Divide each sum by the count, without rounding."""
    return totals.select(
        *keys,
        *[(F.col(f"sum_{m}") / F.col("n")).alias(f"avg_{m}") for m in measures],
    )


def group_means(df: DataFrame, keys: Sequence[str] = YEAR_LOCATION, measures: Sequence[str] = MEASURES, with_count: bool = False) -> DataFrame:
    """Mean of each measure per group; NaN anywhere in a group gives NaN.

    Run :func:`barogram.operators.cleaning.drop_incomplete` first: a row
    missing one measure must count towards none of the means.
    """
    aggs: list[Column] = [F.avg(m).alias(a) for m, a in zip(measures, _avg_names(measures))]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    return df.groupBy(*keys).agg(*aggs)


def merge_totals(stored: DataFrame, new: DataFrame, keys: Sequence[str] = YEAR_LOCATION, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add new per-group totals to stored ones (groups on either side kept)."""
    cols = [f"sum_{m}" for m in measures] + ["n"]
    both = stored.select(*keys, *cols).unionByName(new.select(*keys, *cols))
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def _nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def group_extremes(df: DataFrame, keys: Sequence[str] = YEAR_LOCATION) -> DataFrame:
    """Lowest minimum, highest maximum and wettest day per group, NaN ignored."""
    return df.groupBy(*keys).agg(
        F.min(_nan_to_null("min_temp")).alias("lowest_min_temp"),
        F.max(_nan_to_null("max_temp")).alias("highest_max_temp"),
        F.max(_nan_to_null("rainfall")).alias("max_rainfall"),
    )


def means_rollup(df: DataFrame, keys: Sequence[str] = YEAR_LOCATION, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Means at every prefix of ``keys`` (per year and location, per year, all).

    ``level`` names the grouping so that a null key value stays apart from a
    subtotal row. Rows are added up per group first, so only the groups'
    totals are repeated for each level.
    """
    gid = F.grouping_id(*keys)
    names = ["_".join(keys[:i]) if i else "all" for i in range(len(keys), -1, -1)]
    level = None
    for i, name in enumerate(names):
        mask = (1 << i) - 1
        level = F.when(gid == mask, F.lit(name)) if level is None else level.when(gid == mask, F.lit(name))
    return group_totals(df, keys, measures).rollup(*keys).agg(
        level.alias("level"),
        *[(F.sum(f"sum_{m}") / F.sum("n")).alias(a) for m, a in zip(measures, _avg_names(measures))],
        F.sum("n").alias("n"),
    ).select("level", *keys, *_avg_names(measures), "n")


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = POSITION_ORDER,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """The last row per key, "last" being the greatest ``order_by`` tuple.

    One ``max`` of a struct that starts with the order columns: structs
    compare field by field, so the maximum is the row with the greatest
    order, and rows with equal order (captured copies) are equal anyway.
    The choice is exact whatever the partitioning, and it aggregates
    partially before the shuffle. ``fields`` defaults to every other
    column; the order columns are returned too.
    """
    if fields is None:
        fields = [c for c in df.columns if c not in keys and c not in order_by]
    carried = list(fields) + [c for c in order_by if c not in fields]
    ordering = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*ordering, *[F.col(c) for c in carried])).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in carried])
