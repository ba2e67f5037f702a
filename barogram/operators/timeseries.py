"""Per-location daily series: rolling windows, gaps, interpolation, year-on-year.

Every window here runs over rows already reduced to one per location and day
(or year), so a window partition is bounded by the calendar span of one
location, not by how many records the location sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barogram.functions.dates import calendar_date

MEASURES = ("min_temp", "max_temp", "rainfall")


def daily_rows(rows: DataFrame) -> DataFrame:
    """Rows with a valid ``YYYY-MM-DD`` date, with ``day`` as a date and day number."""
    with_day = rows.withColumn("day", calendar_date(F.col("date")))
    return with_day.filter(F.col("day").isNotNull()).withColumn("dn", F.unix_date("day"))


def rolling_means(complete: DataFrame, span_days: int = 7) -> DataFrame:
    """Trailing ``span_days`` mean of daily max temperature and total rain."""
    daily = daily_rows(complete).groupBy("location", "date", "dn").agg(
        F.avg("max_temp").alias("max_temp"), F.avg("rainfall").alias("rainfall")
    )
    trailing = Window.partitionBy("location").orderBy("dn").rangeBetween(-(span_days - 1), 0)
    return daily.select(
        "location", "date",
        F.avg("max_temp").over(trailing).alias("avg_max_temp_7d"),
        F.sum("rainfall").over(trailing).alias("rain_7d"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("days"),
    )


def date_gaps(complete: DataFrame) -> DataFrame:
    """Maximal runs of unreported days between a location's first and last report."""
    days = daily_rows(complete).select("location", "day", "dn").distinct()
    ordered = Window.partitionBy("location").orderBy("dn")
    with_prev = days.select("location", "day", "dn", F.lag("dn").over(ordered).alias("prev_dn"))
    gaps = with_prev.filter(F.col("dn") - F.col("prev_dn") > 1)
    return gaps.select(
        "location",
        F.date_format(F.date_from_unix_date(F.col("prev_dn") + 1), "yyyy-MM-dd").alias("gap_start"),
        F.date_format(F.date_from_unix_date(F.col("dn") - 1), "yyyy-MM-dd").alias("gap_end"),
        (F.col("dn") - F.col("prev_dn") - 1).cast("int").alias("days"),
    )


def interpolate_missing(rows: DataFrame, reach_days: int = 7) -> DataFrame:
    """Linear fill of missing daily measures from the nearest days within reach.

    ``rows`` are lenient rows of any completeness. A day's measure is the mean
    of its non-null, non-NaN values; a day without one is filled when the same
    location has a value at most ``reach_days`` before and after.
    """
    daily = daily_rows(rows).groupBy("location", "date", "dn").agg(
        *[F.avg(F.when(~F.isnan(m), F.col(m))).alias(m) for m in MEASURES]
    )
    long = daily.unpivot(["location", "date", "dn"], list(MEASURES), "measure", "value")
    ordered = Window.partitionBy("location", "measure").orderBy("dn")
    before = ordered.rangeBetween(-reach_days, -1)
    after = ordered.rangeBetween(1, reach_days)
    known_dn = F.when(F.col("value").isNotNull(), F.col("dn"))
    known_value = F.when(F.col("value").isNotNull(), F.col("value"))
    scanned = long.select(
        "location", "date", "dn", "measure", "value",
        F.last(known_dn, ignorenulls=True).over(before).alias("d0"),
        F.last(known_value, ignorenulls=True).over(before).alias("v0"),
        F.first(known_dn, ignorenulls=True).over(after).alias("d1"),
        F.first(known_value, ignorenulls=True).over(after).alias("v1"),
    )
    filled = scanned.filter(F.col("value").isNull() & F.col("d0").isNotNull() & F.col("d1").isNotNull())
    frac = (F.col("dn") - F.col("d0")) / (F.col("d1") - F.col("d0"))
    return filled.select(
        "location", "date", "measure", (F.col("v0") + (F.col("v1") - F.col("v0")) * frac).alias("value")
    )


def year_over_year(means: DataFrame) -> DataFrame:
    """Change of each location's yearly means against the calendar year before."""
    four_digit = means.filter(F.col("year").rlike("^[0-9]{4}$") & F.col("location").isNotNull())
    four_digit = four_digit.withColumn("y", F.col("year").cast("int"))
    ordered = Window.partitionBy("location").orderBy("y")
    cols = ["avg_min_temp", "avg_max_temp", "avg_rainfall"]
    lagged = four_digit.select(
        "location", "year", "y", *cols,
        F.lag("y").over(ordered).alias("prev_y"),
        *[F.lag(c).over(ordered).alias(f"prev_{c}") for c in cols],
    )
    return lagged.filter(F.col("prev_y") == F.col("y") - 1).select(
        "location", "year",
        *[(F.col(c) - F.col(f"prev_{c}")).alias(c.replace("avg_", "delta_")) for c in cols],
    )


def top_per_group(df: DataFrame, group: str, score: str, tie: str, k: int) -> DataFrame:
    """The ``k`` highest ``score`` rows per ``group``, ties by ``tie`` ascending.

    Spark limits each window group to ``k`` rows before the shuffle, so only
    the candidates move.
    """
    ordered = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(tie).asc())
    ranked = df.withColumn("rank", F.row_number().over(ordered).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def station_activity(complete: DataFrame) -> DataFrame:
    """First and last reported day, reporting days and coverage per location."""
    days = daily_rows(complete).select("location", "day").distinct()
    per = days.groupBy("location").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days")
    )
    span = F.datediff("last_day", "first_day") + 1
    return per.select(
        "location",
        F.date_format("first_day", "yyyy-MM-dd").alias("first_date"),
        F.date_format("last_day", "yyyy-MM-dd").alias("last_date"),
        "days",
        (F.col("days") / span).alias("coverage"),
    )


def calendar_anomalies(monthly: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Each month's means (location, month, avg_...) minus the location's normal for the calendar month.

    The normal is the mean over all ``years`` that have the month, each
    weighing the same.
    """
    alike = Window.partitionBy("location", F.substring("month", 6, 2))
    return monthly.select(
        "location", "month",
        *[(F.col(f"avg_{m}") - F.avg(f"avg_{m}").over(alike)).alias(f"anomaly_{m}") for m in measures],
        F.count("*").over(alike).alias("years"),
    )
