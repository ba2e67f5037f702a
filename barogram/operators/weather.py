"""Heatwaves, and shifts in the level of a location's measurements."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barogram.functions.dates import calendar_date
from barogram.functions.dialects import MEASURES

#: Months that a level has to last.
SHORTEST = 12
#: Sums of squares that differ by less are equal.
EQUAL = 1e-9


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def heatwaves(rows: DataFrame, days: int = 3, percent: int = 90) -> DataFrame:
    """Unbroken runs of at least ``days`` days that are hotter than ``percent`` % of the location's days.

    A day's temperature is its greatest ``max_temp``; a day without one breaks
    a run. Rows without a location, calendar date or finite temperature don't count.
    """
    dated = rows.select("location", calendar_date(F.col("date")).alias("day"), "max_temp").filter(F.col("location").isNotNull() & F.col("day").isNotNull() & is_finite(F.col("max_temp")))
    daily = dated.groupBy("location", "day").agg(F.max("max_temp").alias("temp"))
    # The limit comes from a row per location and temperature.
    counts = daily.groupBy("location", "temp").agg(F.count("*").alias("n"))
    rising = Window.partitionBy("location").orderBy("temp").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select("location", "temp", F.sum("n").over(rising).alias("up_to"), F.sum("n").over(Window.partitionBy("location")).alias("all"))
    limits = ranked.filter(100 * F.col("up_to") >= percent * F.col("all")).groupBy("location").agg(F.min("temp").alias("hot_above"))
    hot = daily.join(limits, "location").filter("temp > hot_above")
    # Days of one run are as far from its start as their numbers.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("location").orderBy("day")))
    runs = hot.withColumn("run", run).groupBy("location", "run", "hot_above").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"), F.max("temp").alias("peak_temp")
    )
    return runs.filter(F.col("days") >= days).select("location", "first_day", "last_day", "days", "peak_temp", "hot_above")


def level_starts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where each level of a series begins.

    The series is cut so that squared distances from the levels' means, plus a
    fine for each level, are least. The best cuts for every number of levels
    come from those of shorter ends of the series. Fewer levels win ties, then
    earlier cuts.
    """
    n = len(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values**2))

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    # rest[k][i]: the least spread of values[i:] in k + 1 levels.
    rest = [np.array([spread(i, np.array([n]))[0] if n - i >= min(shortest, n) else np.inf for i in range(n)])]
    for k in range(1, n // shortest if n >= 2 * shortest else 1):
        row = np.full(n, np.inf)
        for i in range(n - (k + 1) * shortest + 1):
            cuts = np.arange(i + shortest, n - k * shortest + 1)
            row[i] = (spread(i, cuts) + rest[-1][cuts]).min()
        rest.append(row)
    fine = 2 * math.log(n) * rest[0][0] / n
    scores = np.array([row[0] + fine * (k + 1) for k, row in enumerate(rest)])
    starts = [0]
    for k in range(int(np.flatnonzero(scores <= scores.min() + EQUAL)[0]), 0, -1):
        cuts = np.arange(starts[-1] + shortest, n - k * shortest + 1)
        costs = spread(starts[-1], cuts) + rest[k - 1][cuts]
        starts.append(int(cuts[np.flatnonzero(costs <= costs.min() + EQUAL)[0]]))
    return starts


def _levels(months: pd.DataFrame) -> pd.DataFrame:
    """The levels of one location and measure, from a row per month."""
    months = months.sort_values("month", ignore_index=True)
    starts = level_starts(months["anomaly"].to_numpy())
    ends = [*starts[1:], len(months)]
    return pd.DataFrame(
        {
            "location": months["location"][0], "measure": months["measure"][0],
            "first_month": [months["month"][a] for a in starts], "last_month": [months["month"][b - 1] for b in ends],
            "months": [b - a for a, b in zip(starts, ends)], "level": [months["anomaly"][a:b].mean() for a, b in zip(starts, ends)],
        }
    )


def measurement_levels(rows: DataFrame) -> DataFrame:
    """The stretches of months on which each location's measures stay on one level.

    A month's value is its mean less the mean of the location's monthly means
    for that calendar month, so seasons don't count as shifts. Rows without a
    location, a calendar date or three finite measures don't count.
    """
    whole = F.col("location").isNotNull() & calendar_date(F.col("date")).isNotNull()
    for m in MEASURES:
        whole &= is_finite(F.col(m))
    means = rows.filter(whole).groupBy("location", F.substring("date", 1, 7).alias("month")).agg(*[F.avg(m).alias(m) for m in MEASURES])
    series = means.unpivot(["location", "month"], list(MEASURES), "measure", "mean")
    season = Window.partitionBy("location", "measure", F.substring("month", 6, 2))
    anomalies = series.select("location", "measure", "month", (F.col("mean") - F.avg("mean").over(season)).alias("anomaly"))
    # A group has a row per month of the calendar.
    schema = "location string, measure string, first_month string, last_month string, months bigint, level double"
    return anomalies.groupBy("location", "measure").applyInPandas(_levels, schema)
