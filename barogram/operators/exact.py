"""Sums and means of doubles without rounding errors.

Adding doubles rounds at every step, so a plain sum depends on the order in which
Spark adds the rows. Here every value is taken apart into a whole number times a
power of two. Whole numbers add up exactly in any order; each group then has one
total per power of two, and only the final sum or mean is rounded, once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barogram.functions.dialects import MEASURES
from barogram.operators.aggregates import YEAR_LOCATION

#: Smallest exponent of a double that has all its digits.
LEAST_EXPONENT = -1022
ROUNDED = T.StructType([T.StructField("sum", T.DoubleType()), T.StructField("mean", T.DoubleType())])


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def _parts(value: Column) -> tuple[Column, Column]:
    """``whole`` and ``power`` with value = whole * 2 ** power; null unless the value is finite.

    The logarithm may be rounded to the next whole number, so one binary digit
    more than a double has is kept. Scaling in two steps stays within the range
    of doubles.
    """
    exponent = F.greatest(F.coalesce(F.floor(F.log2(F.abs(value))), F.lit(0)), F.lit(LEAST_EXPONENT))
    shift = 53 - exponent
    half = F.floor(shift / 2)
    whole = value * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), shift - half)
    finite = _is_finite(value)
    return F.when(finite, whole).cast("decimal(20,0)"), F.when(finite, -shift).cast("int")


def _rounded(value: Fraction) -> float:
    try:
        return value.numerator / value.denominator
    except OverflowError:
        return float("inf") if value > 0 else float("-inf")


def _sum_and_mean(terms: Sequence[dict]) -> tuple[float | None, float | None]:
    if not len(terms):
        return None, None
    least = min(t["power"] for t in terms)
    total = sum(int(t["whole"]) << (t["power"] - least) for t in terms) * Fraction(2) ** least
    return _rounded(total), _rounded(total / sum(t["values"] for t in terms))


@F.pandas_udf(ROUNDED)
def _finish(groups: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for terms in groups:
        yield pd.DataFrame([_sum_and_mean(t) for t in terms], columns=["sum", "mean"])


def exact_totals(df: DataFrame, keys: Sequence[str] = YEAR_LOCATION, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per group the sum and mean of each measure, correctly rounded, and the number of rows ``n``.

    The same rows give the same bits however they are ordered or partitioned. As
    in a plain sum, nulls are left out, and NaN or infinities decide the result.
    A sum beyond the largest double is infinite, while its mean may still be
    finite. Totals are limited to 30 digits, enough for 10 ** 13 rows a group.
    """
    values = F.array(*[F.struct(F.lit(i).alias("measure"), F.col(m).cast("double").alias("value")) for i, m in enumerate(measures)])
    names = [f"_key{i}" for i in range(len(keys))]
    each = df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.inline(values))
    whole, power = _parts(F.col("value"))
    # At most some 2,100 powers per group and measure, and a few in practice.
    totals = each.withColumns({"whole": whole, "power": power}).groupBy(*names, "measure", "power").agg(
        F.sum("whole").alias("whole"),
        F.sum(F.when(~_is_finite(F.col("value")), F.col("value"))).alias("special"),
        F.count("value").alias("values"),
        F.count(F.lit(1)).alias("rows"),
    )
    term = F.struct("power", "whole", "values")
    groups = totals.groupBy(*names).agg(
        *[F.collect_list(F.when((F.col("measure") == i) & F.col("power").isNotNull(), term)).alias(f"_terms{i}") for i in range(len(measures))],
        *[F.max(F.when(F.col("measure") == i, F.col("special"))).alias(f"_special{i}") for i in range(len(measures))],
        F.sum(F.when(F.col("measure") == 0, F.col("rows"))).alias("n"),
    )
    done = groups.withColumns({f"_done{i}": _finish(f"_terms{i}") for i in range(len(measures))})
    result = lambda i, part: F.coalesce(f"_special{i}", f"_done{i}.{part}")
    return done.select(
        *[F.col(n).alias(k) for k, n in zip(keys, names)],
        *[result(i, "sum").alias(f"sum_{m}") for i, m in enumerate(measures)],
        *[result(i, "mean").alias(f"avg_{m}") for i, m in enumerate(measures)],
        "n",
    )
