"""Byte encodings of the wide-column cells.

Strings are stored as UTF-8. Doubles are stored as the 8 big-endian bytes of
their IEEE 754 bits, which is what the key-value store's ``Bytes.toBytes``
produces. Spark has no cast between double and binary, so the bits go through
``java.lang.Double`` by reflection and a 16-digit hex string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_to_bytes(col: Column) -> Column:
    """Eight big-endian IEEE 754 bytes of a double (NaN as 7FF8000000000000)."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), col.cast("double"))
    return F.when(
        col.isNotNull(),
        F.unhex(F.lpad(F.hex(bits.cast("bigint")), 16, "0")),
    )


def bytes_to_double(col: Column) -> Column:
    """The double held in eight big-endian bytes; null for any other length."""
    bits = F.conv(F.hex(col), 16, -10).cast("bigint")
    text = F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits)
    return F.when(F.octet_length(col) == 8, text.try_cast("double"))
