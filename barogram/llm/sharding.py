"""Spread rows over shards by a lookup table that changes little when shards do.

Each shard has its own random order of all slots. Shards take turns; each claims
the next slot of its order that is still free, until none is left. The number
of slots is prime, so every order, a fixed step from a start, meets all slots.
A row's key is hashed to a slot, and the slot names the shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.session import Tables

SHARDS = tuple(f"shard-{i:04d}" for i in range(64))
#: A prime, over 1,000 slots for each of the default shards: their loads differ by about 0.1 %.
SLOTS = 65537


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the shard that each slot belongs to.

    ``slots`` must be prime and at least the number of distinct shards.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots or slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be prime, and shards distinct and no more than the slots")
    drawn = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest()) for name in shards]
    at, step = [x % slots for x in drawn], [(x >> 64) % (slots - 1) + 1 for x in drawn]
    table, free = [-1] * slots, slots
    while True:
        for i in range(len(shards)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = i
            free -= 1
            if not free:
                return table


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the name of each row's ``shard``; a column of that name is replaced.

    Rows with equal ids share a shard. Rows without an id are placed by their
    text, and all rows with neither by the hash of null.
    """
    spark = docs.sparkSession
    # ``slots`` bounds the table, so it can be broadcast.
    table = spark.createDataFrame([(i, shards[x]) for i, x in enumerate(slot_table(shards, slots))], "slot int, shard string")
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    rows = docs.drop("shard").select(F.struct("*").alias("doc"), F.pmod(key, F.lit(slots)).cast("int").alias("slot"))
    return rows.join(F.broadcast(table), "slot").select("doc.*", "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(Tables(spark, tables_dir).table("documents").select("doc_id", "text")).select("doc_id", "shard")
