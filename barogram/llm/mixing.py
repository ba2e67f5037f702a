"""Mix sources by weight: which documents to take, and how often.

Every source gets a share of the word budget. Its documents are ordered by a
hash of their id, and the share is a threshold on that hash. The threshold is
found from histograms instead of a sort: words are summed by source and hash
bucket, the bucket in which the budget runs out is found, and only that bucket
is divided further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barogram.session import Tables

#: Bits of the hash, and bits that each histogram resolves.
HASH_BITS, STEP_BITS = 60, 12
#: Plans of up to this many sources are sent to every executor, so that no document is moved to meet its source.
SENT_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _place(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def source_targets(sized: DataFrame, share: float, weights: Sequence[int], most: float) -> DataFrame:
    """Size and word budget of each source of ``sized`` (source, size).

    The budget ``share`` * all words is divided by weight. Weights go round
    the sources in code point order, null last. No source gets more than
    ``most`` times its size; what it can't take is divided among the others.
    """
    every = Window.partitionBy()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    # Words per unit of weight once all sources that fill up earlier are full:
    # it rises until the last full source and falls after it.
    rest = every.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * float(share) - F.sum("cap").over(every) + F.sum("cap").over(rest)
    level = F.max("level").over(every)
    return sources.withColumn("level", left / F.sum("weight").over(rest)).select(
        "source", "source_size", F.least("cap", level * F.col("weight")).alias("target")
    )


def _sendable(plan: DataFrame) -> DataFrame:
    """``plan``, a stored table, marked for a broadcast if its count allows it."""
    return F.broadcast(plan) if plan.count() <= SENT_SOURCES else plan


def mix_plan(docs: DataFrame, share: float = 1.5, weights: Sequence[int] = (5, 2, 1), most: float = 2.0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The plan of a mix (a row per source) and the sizes of the documents (id, source, size).

    Give both the documents and the plan to :func:`copies` to apply it.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")).checkpoint()
    plan = source_targets(sized, share, weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole).withColumn("prefix", F.lit(0).cast("bigint")).withColumn("below", F.lit(0).cast("bigint")).checkpoint()
    budget = F.col("target") - F.col("whole") * F.col("source_size")
    rows, shift = sized.filter("size > 0").select("source", "size", _place(F.col("id")).alias("hash")), HASH_BITS
    while True:
        inside = F.expr(f"shiftright(hash, {shift}) = prefix") if shift < HASH_BITS else F.lit(True)
        shift -= STEP_BITS
        held = rows.alias("r").join(_sendable(plan.select("source", "prefix")).alias("p"), F.expr("r.source <=> p.source") & inside)
        buckets = held.groupBy("r.source", F.expr(f"shiftright(hash, {shift})").alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
        order = Window.partitionBy("source").orderBy("bucket")
        upto = buckets.withColumn("upto", F.sum("words").over(order))
        # The first bucket that passes the budget; the last one if rounding leaves none.
        edge = (
            upto.alias("b")
            .join(plan.drop("words", "documents").alias("p"), F.expr("b.source <=> p.source"))
            .groupBy("p.source", "source_size", "target", "whole", "below")
            .agg(F.min_by(F.struct("bucket", "words", "documents", "upto"), F.when(F.col("below") + F.col("upto") > budget, F.col("bucket"))).alias("hit"), F.max_by(F.struct("bucket", "words", "documents", "upto"), "bucket").alias("last"))
            .withColumn("hit", F.coalesce("hit", "last"))
        )
        plan = edge.select(
            "source", "source_size", "target", "whole", F.col("hit.bucket").alias("prefix"),
            (F.col("below") + F.col("hit.upto") - F.col("hit.words")).alias("below"), F.col("hit.words").alias("words"), F.col("hit.documents").alias("documents"),
        ).checkpoint()
        if shift == 0 or (plan.agg(F.max("documents")).first()[0] or 0) <= 1:
            break
    # The document at the edge is taken if that comes closer to the budget.
    limit = F.col("prefix") + F.when(budget - F.col("below") > F.col("words") / 2, 1).otherwise(0)
    return plan.select("source", "source_size", "target", "whole", limit.alias("limit"), F.lit(shift).alias("shift")), sized


def copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` as a column ``doc`` of structs, with its source's plan and how many ``copies`` the mix takes."""
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(_sendable(plan), F.col(f"doc.`{source_col}`").eqNullSafe(F.col("source")), "left")
    once_more = F.expr("shiftright(place, shift) < limit").cast("int")
    return joined.withColumn("place", _place(F.col(f"doc.`{id_col}`"))).withColumn("copies", F.coalesce(F.col("whole") + once_more, F.lit(0)).cast("int")).drop("place")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``.

    Documents without words are left out. Rows with equal ids are taken
    together, so they count as one document at the edge of the budget. Each
    source comes within half of its edge document of its budget. Documents of
    null source form a source. An empty table gives an empty mix.
    """
    plan, _ = mix_plan(docs, **options)
    return copies(docs, plan).withColumn("copy", F.explode(F.expr("array_repeat(0, copies)"))).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150 % of all words, weighted 5, 2, 1 by source, takes of each document."""
    plan, sized = mix_plan(Tables(spark, tables_dir).table("documents"))
    taken = copies(sized, plan, id_col="id")
    size = F.col("doc.size")
    return taken.select(
        F.col("doc.id").alias("doc_id"), size.alias("size"), F.coalesce("source_size", F.lit(0)).cast("bigint").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), (size * F.col("copies")).alias("taken"),
    )
