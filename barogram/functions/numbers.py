"""Decimal number syntax of the observation lines.

Measures are written the way java.lang.Double.parseDouble reads them: an
optional sign, then NaN, Infinity, or digits with an optional point, exponent
and a d/f type suffix. Spark's own cast is looser (it also takes ``nan``,
``inf``, hexadecimal and padded text), so the text is checked against this
syntax before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barogram.functions.text import jtrim

# Signed decimal literal accepted as a measure: NaN, Infinity, or digits with an
# optional fraction, exponent and one of the type suffixes d, D, f, F.
NUMBER_SYNTAX = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)"
NUMBER_PATTERN = f"^{NUMBER_SYNTAX}$"


def is_number(text: Column) -> Column:
    """True when ``text`` (already stripped) is a number in the line syntax."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(text: Column) -> Column:
    """The double value of stripped ``text``, or null when it is no number."""
    return F.when(is_number(text), cast_number(text))


def cast_number(text: Column) -> Column:
    """The double value of stripped text already known to be a number."""
    return F.regexp_replace(text, "[dDfF]$", "").try_cast("double")


def parse_padded_number(text: Column) -> Column:
    """Like :func:`parse_number`, but outer white space is allowed."""
    return parse_number(jtrim(text))
