"""Analytical reports over the export files at other grains and shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.functions.dates import is_calendar_date
from barogram.functions.dialects import MEASURES
from barogram.operators.aggregates import group_extremes, group_means, means_rollup
from barogram.operators.cleaning import drop_incomplete, with_month, with_year
from barogram.operators.timeseries import (
    calendar_anomalies,
    date_gaps,
    interpolate_missing,
    rolling_means,
    station_activity,
    top_per_group,
    year_over_year,
)
from barogram.operators.weather import heatwaves, measurement_levels
from barogram.plans.stats import export_rows, yearly_means_of


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete(export_rows(spark, tables_dir))


def monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means and row count per (month, location); month is the date's first seven characters."""
    return group_means(with_month(_complete(spark, tables_dir)), keys=("month", "location"), with_count=True)


def monthly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's means at a location depart from what that calendar month is like there.

    Lines without a location, with an impossible date or with a measure that
    is not finite are left out.
    """
    usable = _complete(spark, tables_dir).filter(is_calendar_date(F.col("date")) & F.col("location").isNotNull())
    for measure in MEASURES:
        usable = usable.filter(F.abs(measure) < float("inf"))
    return calendar_anomalies(group_means(with_month(usable), keys=("location", "month")))


def yearly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest minimum, highest maximum and wettest day per (year, location)."""
    return group_extremes(with_year(_complete(spark, tables_dir)))


def yearly_stats_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means per location, per year, and over everything, in one result."""
    return means_rollup(with_year(_complete(spark, tables_dir)))


def station_rankings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` warmest locations of each year by mean maximum temperature."""
    yearly = with_year(_complete(spark, tables_dir)).filter(
        F.col("year").isNotNull() & F.col("location").isNotNull()
    )
    means = yearly.groupBy("year", "location").agg(F.avg("max_temp").alias("avg_max_temp"))
    means = means.filter(~F.isnan("avg_max_temp"))
    return top_per_group(means, "year", "avg_max_temp", "location", k).select("year", "rank", "location", "avg_max_temp")


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's yearly means minus those of its previous calendar year."""
    return year_over_year(yearly_means_of(export_rows(spark, tables_dir)))


def rolling_7day_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day mean max temperature and rain total per location and day."""
    return rolling_means(_complete(spark, tables_dir), span_days=7)


def station_date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without a complete observation inside each location's span."""
    return date_gaps(_complete(spark, tables_dir))


def fill_missing_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing daily measures filled linearly from neighbours within seven days."""
    return interpolate_missing(export_rows(spark, tables_dir), reach_days=7)


def approx_max_temp_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily max temperature per location.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    aggregates partially before the shuffle; its rank error is 1/accuracy.
    """
    values = _complete(spark, tables_dir).filter(~F.isnan("max_temp"))
    q = F.percentile_approx("max_temp", [0.5, 0.9], accuracy)
    return values.groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "location", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_distinct_locations(spark: SparkSession, tables_dir: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct reporting locations per year: exact for a few, within about 1 % for many."""
    yearly = with_year(_complete(spark, tables_dir))
    return yearly.groupBy("year").agg(F.hll_sketch_estimate(F.hll_sketch_agg("location", log_size)).alias("locations"))


def station_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting span, reporting days and coverage per location."""
    return station_activity(_complete(spark, tables_dir))


def location_heatwaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more unusually hot days per location."""
    return heatwaves(export_rows(spark, tables_dir))


def sensor_shift_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each location's measurements settled on another level, as after a moved or replaced sensor."""
    return measurement_levels(export_rows(spark, tables_dir))
