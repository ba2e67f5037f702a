"""Operators over topic records: counts, skew, repeats and arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barogram.functions.dates import calendar_date
from barogram.functions.text import utf8


def topic_counts(records: DataFrame) -> DataFrame:
    """Per (topic, partition): end offset (largest + 1) and distinct offsets present."""
    return records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct("offset").alias("messages"),
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Records, share of the topic, null keys and dominant key per partition.

    Counts are taken per (topic, partition, key) first, so the hottest key is
    already one row per task when it is shuffled. The dominant key is the one
    with most records, ties to the smallest bytes.
    """
    per_key = records.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("c"))
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("c").alias("records"),
        F.sum(F.when(F.col("key").isNull(), F.col("c")).otherwise(0)).alias("null_keys"),
        F.min_by(
            F.struct(F.col("key"), F.col("c")),
            F.when(F.col("key").isNotNull(), F.struct((-F.col("c")).alias("nc"), F.col("key"))),
        ).alias("_top"),
    )
    by_topic = Window.partitionBy("topic")
    return per_part.select(
        "topic",
        "partition",
        "records",
        (F.col("records") / F.sum("records").over(by_topic)).alias("share"),
        "null_keys",
        utf8(F.col("_top.key")).alias("top_key"),
        F.coalesce(F.col("_top.c"), F.lit(0)).cast("bigint").alias("top_key_records"),
    )


def repeated_values(records: DataFrame) -> DataFrame:
    """Values found at two or more distinct positions, compared as bytes."""
    return (
        records.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.count_distinct("topic", "partition").alias("partitions"),
        )
        .filter(F.col("positions") >= 2)
        .select(utf8(F.col("value")).alias("line"), "positions", "partitions")
    )


def late_records(obs: DataFrame, days: int = 7, block: int = 1 << 20) -> DataFrame:
    """Records whose date trails the newest date seen earlier in their partition.

    ``obs`` holds partition, offset and date (valid dates only). The running
    maximum over offsets is a prefix scan; instead of one window over a whole
    topic partition, offsets are cut into blocks of ``block`` positions: the
    maximum of every earlier block comes from a small per-block table, and the
    running maximum inside a block from a window over at most ``block`` rows.
    Both read the same checkpoint of these four columns, so lines are parsed once.
    """
    rows = obs.select(
        "partition", "offset", "date", calendar_date(F.col("date")).alias("day"),
        F.floor(F.col("offset") / F.lit(block)).alias("blk"),
    ).checkpoint()
    blocks = rows.groupBy("partition", "blk").agg(F.max("day").alias("blk_max"))
    before = Window.partitionBy("partition").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select("partition", "blk", F.max("blk_max").over(before).alias("prior_max"))
    in_block = Window.partitionBy("partition", "blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.join(prior, ["partition", "blk"], "left").select(
        "partition", "offset", "date", "day",
        F.greatest(F.col("prior_max"), F.max("day").over(in_block)).alias("seen"),
    )
    late = scanned.withColumn("days_late", F.datediff("seen", "day")).filter(F.col("days_late") > days)
    return late.select(
        "partition", "offset", "date",
        F.date_format("seen", "yyyy-MM-dd").alias("max_seen_date"),
        F.col("days_late").cast("int"),
    )


def offset_gaps(records: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Runs of offsets absent between the first and last offset of each partition.

    The previous offset of a record comes from a window inside its offset
    block; the first record of a block looks up the last offset of the
    nearest earlier block in a small per-block table. No window spans a
    whole topic partition.
    """
    offsets = records.select("topic", "partition", "offset").distinct().withColumn(
        "blk", F.floor(F.col("offset") / F.lit(block))
    )
    in_block = Window.partitionBy("topic", "partition", "blk").orderBy("offset")
    with_prev = offsets.withColumn("prev", F.lag("offset").over(in_block))
    blocks = offsets.groupBy("topic", "partition", "blk").agg(F.max("offset").alias("blk_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("blk")
    prior = blocks.select("topic", "partition", "blk", F.lag("blk_max").over(earlier).alias("prior_max"))
    joined = with_prev.join(prior, ["topic", "partition", "blk"], "left")
    prev = F.coalesce(F.col("prev"), F.col("prior_max"))
    gaps = joined.select("topic", "partition", "offset", prev.alias("p")).filter(F.col("offset") - F.col("p") > 1)
    return gaps.select(
        "topic", "partition",
        (F.col("p") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("p") - 1).alias("missing"),
    )
