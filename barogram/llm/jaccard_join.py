"""Documents whose word n-gram sets overlap almost fully, and their connected groups.

The join is the product of the sparse matrix of documents by n-grams with its
own transpose: entry (i, j) counts the n-grams that i and j share. Only small
blocks of that product are computed.

1. *Blocks.* Two sets that may link differ in a number of n-grams that their
   sizes bound, say h. The n-grams are dealt into more than h parts by hash, so
   linked sets agree wholly in at least one part. Each set is keyed by the
   contents of its first h + 1 filled parts; sets without a common key can't
   link. A passage that many documents share seldom fills a part alone, so it
   makes no large blocks.
2. *Pivots.* All blocks with the same smallest member are computed together,
   so a set is sent once for each of its few pivots, not for each of its keys.
3. *Product.* In each block the overlap counts are accumulated column by
   column, and pairs below the overlap that their sizes demand are discarded.
   What a block returns is a spanning forest of its links, not all of them.

Equal sets are one row of the matrix. A block with too many n-grams or sets for
one task is cut into tiles, and every pair of tiles is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.llm.components import components
from barogram.llm.shingles import mix, shingle_sets, slices
from barogram.session import Tables

#: N-grams in the texts that one task compares at a time.
TILE = 1_000_000
#: Sets in a tile; a task compares two tiles, by a matrix of their sets by their sets.
SETS = 2000
#: Sets that small groups may bring to one task.
SHARED_SETS = 20_000
#: Larger groups are multiplied as dense blocks, smaller ones pair by pair.
DENSE = 64
#: Rows and columns of a dense block, and pairs that small groups are searched for at once.
STRIP, WIDTH, PAIRS = 256, 1024, 1 << 22


def set_ids(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per set; the sets are given as to :func:`block_keys`."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams))))
    return mix(np.diff(sums[first]) + np.diff(first).astype(np.uint64)).view(np.int64)


def block_keys(grams: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set, and the set of each key.

    Sizes between two powers of two share one number of parts. A set that a
    larger partner could lift to the next power is keyed for that one as well.
    A set with too few filled parts is keyed again over twice as many parts.
    """
    sizes = np.diff(first)
    most = (100 - percent) * sizes // percent
    own = np.frexp(sizes)[1]
    above = np.frexp(100 * sizes // percent)[1]
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for level, rows in ((own, np.flatnonzero(sizes)), (above, np.flatnonzero(above > own))):
        parts = (100 - percent) * (1 << level.astype(np.int64)) * 9 // (8 * percent) + 1
        while len(rows):
            chosen = np.repeat(np.arange(len(rows)), sizes[rows])
            values = grams[np.arange(len(chosen)) + np.repeat(first[rows] - np.cumsum(sizes[rows]) + sizes[rows], sizes[rows])]
            width = parts[rows][chosen].astype(np.uint64)
            part = (values % width).astype(np.int64)
            order = np.lexsort((part, chosen))
            chosen, part, values, width = chosen[order], part[order], values[order], width[order]
            new = np.flatnonzero(np.diff(chosen, prepend=-1) | np.diff(part, prepend=-1))
            contents = np.add.reduceat(mix(values + width), new)
            at = np.searchsorted(chosen[new], np.arange(len(rows) + 1))
            rank = np.arange(len(new)) - at[chosen[new]]
            keep = rank <= most[rows][chosen[new]]
            keys.append(mix(contents + part[new].astype(np.uint64) * np.uint64(31) + width[new])[keep])
            owners.append(rows[chosen[new]][keep])
            rows = rows[np.diff(at) <= most[rows]]
            parts = parts * 2
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order].view(np.int64), owners[order]


def _sets(words: int):
    """For each document its set's size and hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in slices(batch.column("text")):
                grams, first = shingle_sets(batch.column("text")[at:end], words)
                sizes = np.diff(first)
                yield pa.record_batch({"id": batch.column("id")[at:end], "n": pa.array(sizes), "set": pa.array(set_ids(grams, first), mask=sizes == 0)})

    return run


def _keys(words: int, percent: int):
    """The keys of each set; a task keys equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at, end in slices(batch.column("text")):
                grams, first = shingle_sets(batch.column("text")[at:end], words)
                ids = set_ids(grams, first)
                new = np.zeros(len(ids), bool)
                for i, x in enumerate(ids.tolist()):
                    new[i] = x not in seen
                    seen.add(x)
                sizes = np.diff(first)
                keys, owners = block_keys(grams[np.repeat(new, sizes)], np.concatenate(([0], np.cumsum(sizes[new]))), percent)
                yield pa.record_batch({"key": pa.array(keys), "set": pa.array(ids[new][owners])})

    return run


def _few(rows: np.ndarray, columns: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows that share columns, and how many, found column by column."""
    order = np.lexsort((rows, columns))
    rows, columns = rows[order], columns[order]
    found = []
    step = 1
    while len(same := np.flatnonzero(columns[step:] == columns[:-step])):
        found.append(rows[same].astype(np.int64) * n + rows[same + step])
        step += 1
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    pairs, shared = np.unique(np.concatenate(found), return_counts=True)
    return pairs // n, pairs % n, shared


def forest(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that each of ``n`` rows is connected with by the pairs (x, y)."""
    root = np.arange(n)
    while True:
        new = root.copy()
        low = np.minimum(root[x], root[y])
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _joined(x: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs: at most one pair for each of ``n`` rows."""
    root = forest(x, y, n)
    rest = np.flatnonzero(root != np.arange(n))
    return rest, root[rest]


def _many(rows: np.ndarray, columns: np.ndarray, n: int, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of a large group's links.

    A strip of the product is summed up over slices of columns, and its links
    are joined to those found before, so neither the whole product nor all
    linked pairs are ever in memory.
    """
    _, column, df = np.unique(columns, return_inverse=True, return_counts=True)
    rows, column = rows[df[column] > 1], column[df[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    slices_at = np.searchsorted(column, np.arange(0, int(column.max(initial=-1)) + 1 + WIDTH, WIDTH))
    found = np.empty(0, np.int64), np.empty(0, np.int64)
    block = np.zeros((n, WIDTH), np.float32)
    for top in range(0, n, STRIP):
        end = min(top + STRIP, n)
        shared = np.zeros((end - top, n - top), np.float32)
        for i, (a, b) in enumerate(zip(slices_at[:-1], slices_at[1:])):
            own = rows[a:b], column[a:b] - i * WIDTH
            block[own] = 1
            shared += block[top:end] @ block[top:].T
            block[own] = 0
        # Each pair is looked at from its first set.
        x, y = np.nonzero(np.triu((100 + percent) * shared >= percent * (sizes[top:end, None] + sizes[None, top:]), 1))
        found = _joined(np.concatenate((found[0], x + top)), np.concatenate((found[1], y + top)), n)
    return found


def linked(grams: np.ndarray, first: np.ndarray, groups: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a spanning forest of all links inside each group of sets."""
    sizes, n = np.diff(first), len(groups)
    _, group, members = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.argsort(group, kind="stable")
    found = np.empty(0, np.int64), np.empty(0, np.int64)
    # In a group every n-gram may be shared by all members. Small groups are taken together up to so many pairs.
    pairs = np.cumsum((sizes * members[group])[order])
    ends = np.cumsum(members)
    at = 0
    while at < n:
        g = group[order[at]]
        if members[g] <= DENSE:
            within = int(np.searchsorted(pairs, (pairs[at - 1] if at else 0) + PAIRS, "right"))
            last = max(g, int(np.searchsorted(ends, within, "right")) - 1)
            large = np.flatnonzero(members[g : last + 1] > DENSE)
            last = g + int(large[0]) - 1 if len(large) else last
            own = order[at : ends[last]]
        else:
            own = order[at : ends[g]]
        at += len(own)
        rows = np.repeat(np.arange(len(own)), sizes[own])
        chosen = grams[np.arange(len(rows)) + np.repeat(first[:-1][own] - np.cumsum(sizes[own]) + sizes[own], sizes[own])]
        if members[g] <= DENSE:
            x, y, shared = _few(rows, mix(chosen + group[own][rows].astype(np.uint64)), len(own))
            keep = (100 + percent) * shared >= percent * (sizes[own[x]] + sizes[own[y]])
            x, y = x[keep], y[keep]
        else:
            x, y = _many(rows, chosen, len(own), sizes[own], percent)
        found = _joined(np.concatenate((found[0], own[x])), np.concatenate((found[1], own[y])), n)
    return found


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, as they are moved twice before they are compared."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        yield pa.record_batch({"id": batch.column("id"), "text": pa.array((pack(t.as_py().encode()) for t in batch.column("text")), pa.binary())})


def _links(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        # An id that stands for several texts brings them all: keep the right one.
        kept, parts, starts = [], [], [np.zeros(1, np.int64)]
        unpack = zstandard.ZstdDecompressor().decompress
        texts = pa.array((unpack(t.as_py()) for t in table["text"]), pa.large_binary()).cast(pa.large_string())
        wanted = table["set"].to_numpy()
        for at, end in slices(texts):
            grams, first = shingle_sets(texts[at:end], words)
            right = set_ids(grams, first) == wanted[at:end]
            parts.append(grams[np.repeat(right, np.diff(first))])
            starts.append(np.diff(first)[right])
            kept.append(np.flatnonzero(right) + at)
        kept, grams, sizes = np.concatenate(kept), np.concatenate(parts), np.concatenate(starts)
        # A row for each pivot under which a set meets others.
        pivots = table["pivots"].combine_chunks().take(pa.array(kept))
        row = np.repeat(np.arange(len(kept)), np.diff(pivots.offsets.to_numpy()))
        first = np.cumsum(sizes)
        n = sizes[1:][row]
        grams = grams[np.arange(int(n.sum())) + np.repeat(first[:-1][row] - np.cumsum(n) + n, n)]
        x, y = linked(grams, np.concatenate(([0], np.cumsum(n))), pivots.flatten().to_numpy(), percent)
        return pa.table({"a": wanted[kept][row[x]], "b": wanted[kept][row[y]]})

    return run


def _widest(members: DataFrame) -> DataFrame:
    """``members`` without the pivots whose sets all meet under the smallest pivot that the pivot itself has."""
    homes = members.groupBy(F.col("set").alias("pivot")).agg(F.min("pivot").alias("home")).filter("home != pivot")
    there = members.select(F.col("pivot").alias("home"), "set", F.lit(1).alias("met"))
    missed = members.join(homes, "pivot").join(there, ["home", "set"], "left").groupBy("pivot").agg(F.count("*").alias("all"), F.count("met").alias("met"))
    return members.join(missed.filter("met = all").select("pivot"), "pivot", "left_anti")


def _placed(members: DataFrame) -> DataFrame:
    """The tasks (``bin``) that compare each set of ``members``, and under which pivots."""
    # A large block is cut into tiles. Small ones share a task with those they share
    # sets with, if all of these fit, so that a text is sent once for them all.
    homes = members.groupBy(F.col("set").alias("pivot")).agg(F.min("pivot").alias("home"))
    sizes = members.groupBy("pivot").agg(F.sum("n").alias("size"), F.count("*").alias("sets")).join(homes, "pivot")
    together = sizes.groupBy("home").agg(F.sum("size").alias("together"), F.sum("sets").alias("sets_together"))
    fit = (F.col("together") <= TILE) & (F.col("sets_together") <= SHARED_SETS)
    sizes = sizes.join(together, "home").select(
        "pivot", F.ceil(F.greatest(F.col("size") / TILE, F.col("sets") / SETS)).alias("tiles"), F.when(fit, F.col("home")).otherwise(F.col("pivot")).alias("near")
    )
    total, sets = members.agg(F.sum("n"), F.count("*")).first()
    own = F.pmod(F.xxhash64("set"), F.col("tiles"))
    others = F.array_remove(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1), F.col("own"))
    shared = F.pmod(F.xxhash64("near"), F.lit(max((total or 0) // TILE, sets // SHARED_SETS) + 1))
    return (
        members.join(sizes, "pivot")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("tiles") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(others)))
        .withColumn("bin", F.when(F.col("tiles") == 1, shared).otherwise(F.xxhash64("pivot", F.least("own", "other"), F.greatest("own", "other"))))
        .groupBy("bin", "set", "id")
        .agg(F.collect_set("pivot").alias("pivots"))
    )


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row.

    Two documents link when they share at least ``percent`` % of the distinct
    word n-grams that either has; ``component_id`` is the smallest id that
    links lead to. A document with fewer than ``words`` words is one n-gram.
    One without words, or with a null text, has none and links with nothing.
    Rows without an id are counted but link with nothing; their component is
    null. Repeated rows are in one component. Other columns are ignored.
    ``percent`` must be over 50: sets that differ in as many n-grams as they
    have need not agree in any part.
    """
    if not 50 < percent <= 100:
        raise ValueError(f"percent must be over 50 and at most 100, not {percent}")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.concat(F.coalesce(F.col(text_col), F.lit("")), F.lit("\n")).alias("text"))
    sets = texts.mapInArrow(_sets(words), "id bigint, n bigint, set bigint").checkpoint()
    firsts = sets.filter("id is not null and set is not null").groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"))

    # Dealt out by key once, for both uses below. Neither gathers the sets of a key.
    keyed = texts.filter("id is not null").mapInArrow(_keys(words, percent), "key bigint, set bigint").repartition("key")
    # A key of several sets is a block; its smallest set is the pivot.
    blocks = keyed.groupBy("key").agg(F.min("set").alias("pivot"), F.max("set").alias("top")).filter("pivot != top")
    members = keyed.join(blocks, "key").select("pivot", "set").distinct().checkpoint()
    members = _widest(members).join(firsts, "set").checkpoint()

    placed = _placed(members)
    packed = texts.filter("id is not null").mapInArrow(_packed, "id bigint, text binary")
    links = placed.join(packed, "id").select("bin", "pivots", "set", "text").groupBy("bin").applyInArrow(_links(words, percent), "a bigint, b bigint")

    roots = components(links)
    joined = firsts.select("set", "id").join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    lowest = joined.groupBy("root").agg(F.min("id").alias("component_id"))
    named = joined.join(lowest, "root").select("set", "component_id")
    return sets.join(named, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )


def near_equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their word trigrams."""
    return jaccard_groups(Tables(spark, tables_dir).table("documents"), words=3, percent=90)
