"""Text helpers that follow the JVM's own string rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that java.lang.String.trim removes: every code point up to U+0020.
# Spark's trim without a character set only removes the space character, so
# tabs and carriage returns would survive it.
TRIMMED_CHARACTERS = "".join(chr(c) for c in range(0x21))


def jtrim(col: Column) -> Column:
    """Strip characters up to U+0020 from both ends, as String.trim does."""
    return F.btrim(col, F.lit(TRIMMED_CHARACTERS))


def utf8(col: Column) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def utf8_bytes(col: Column) -> Column:
    """Encode a string column as UTF-8 bytes."""
    return F.encode(col, "UTF-8")


def first_chars(col: Column, n: int) -> Column:
    """The first ``n`` characters, fewer when shorter, null for null."""
    return F.substring(col, 1, n)
