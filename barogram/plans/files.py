"""Validation reports over the CSV export files and the topic together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.functions.dialects import MALFORMED, MISSING, OK, lenient_parse, strict_parse
from barogram.functions.text import jtrim
from barogram.operators.normalize import normalized_name
from barogram.session import Tables
from barogram.sources.topic import line_of


def dialect_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines the strict and the lenient parser treat differently."""
    files = Tables(spark, tables_dir).files()
    strict = strict_parse(files, F.col("line"), keep=["path", "line_no", "line"])
    both = lenient_parse(
        strict.select(
            "path", "line_no", "line", F.col("status").alias("strict_status"),
            *[F.col(c).alias(f"s_{c}") for c in ("date", "location", "min_temp", "max_temp", "rainfall")],
        ),
        F.col("line"),
        keep=["path", "line_no", "strict_status", "s_date", "s_location", "s_min_temp", "s_max_temp", "s_rainfall"],
    )
    kept = F.col("min_temp").isNotNull() & F.col("max_temp").isNotNull() & F.col("rainfall").isNotNull()
    same = F.lit(True)
    for c in ("date", "location", "min_temp", "max_temp", "rainfall"):
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(c))
    strict_ok = F.col("strict_status") == OK
    return both.select(
        "path", "line_no", "strict_status", kept.alias("lenient_kept"),
        F.when(strict_ok & kept & ~same, F.lit(False)).alias("same_values"),
        (strict_ok != kept).alias("_disagree"),
    ).filter(F.col("_disagree") | F.col("same_values").isNotNull()).drop("_disagree")


def file_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, blank lines, strict status counts, first line is data."""
    files = Tables(spark, tables_dir).files()
    parsed = strict_parse(files, F.col("line"), keep=["path", "line_no", "line"])

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(jtrim(F.col("line")) == "").alias("blank"),
        count_if(F.col("status") == OK).alias("ok"),
        count_if(F.col("status") == MISSING).alias("missing"),
        count_if(F.col("status") == MALFORMED).alias("malformed"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("status") == OK)), F.lit(False)).alias("first_line_ok"),
    )


def missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of NA per measure, per (year, location), in the export files."""
    files = Tables(spark, tables_dir).files()
    split = files.select(F.split("line", ",").alias("p")).filter(F.size("p") >= 5)
    fields = split.select(*[jtrim(F.get(F.col("p"), i)).alias(f"f{i + 1}") for i in range(5)])

    def share(c: str):
        return F.avg(F.when(F.col(c) == "NA", 1.0).otherwise(0.0))

    return fields.groupBy(F.substring("f1", 1, 4).alias("year"), F.col("f2").alias("location")).agg(
        F.count(F.lit(1)).alias("lines"),
        share("f3").alias("na_min_temp"),
        share("f4").alias("na_max_temp"),
        share("f5").alias("na_rainfall"),
    )


def location_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place names that differ only in case, white space or Unicode form.

    Spellings are counted in Spark first (one row per distinct spelling),
    and only those distinct spellings go through the Python normaliser.
    """
    t = Tables(spark, tables_dir)
    topic = strict_parse(t.topic().select("value"), line_of(F.col("value"))).filter(F.col("status") == OK).select(
        F.col("location").alias("raw")
    )
    files = t.files().select(F.split("line", ",").alias("p")).filter(F.size("p") >= 5).select(
        F.get(F.col("p"), 1).alias("raw")
    )
    spellings = topic.unionByName(files).groupBy("raw").agg(F.count(F.lit(1)).alias("lines"))
    normal = spellings.select("raw", "lines", normalized_name(F.col("raw")).alias("normalized"))
    return (
        normal.filter(F.col("normalized").isNotNull() & (F.col("normalized") != ""))
        .groupBy("normalized")
        .agg(F.array_sort(F.collect_list("raw")).alias("variants"), F.sum("lines").alias("lines"))
        .filter(F.size("variants") >= 2)
    )
