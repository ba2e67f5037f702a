"""Rows copied into the index as documents read back unchanged.

The relational read itself needs a database and is not exercised here; the
copy is checked with the orders table as the source rows.
"""

from __future__ import annotations

import os

from barogram.sources.jdbc import copy_rows_to_index
from tests.tables import new_dir


def test_round_trip_equals_source(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    index = os.path.join(new_dir(), "index")
    back = copy_rows_to_index(orders, index, "orders")
    assert back.schema == orders.schema
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0
