"""Find documents that contain passages of a benchmark.

A text is compared with an item through windows of the item's length, by their
word shingles, each weighing less the more items have it. An index of the
items' shingles finds all places where a text and an item agree. The best
window starts at such a place, or where the item itself would start, so these
windows are weighed and no others. None that reaches the threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.llm.shingles import hash_words, shingle, slices, text_bytes
from barogram.session import Tables

WORDS = 5
#: Weight of a shingle that one item has. Whole numbers add up the same in any order.
UNIT = 1 << 40
#: Repeated shingles looked at together.
REPEATS = 1 << 22
#: Words of benchmark items that one pass over the documents looks for.
PASS_WORDS = 2_000_000

#: Letters and digits make words; all other ASCII characters divide them.
_PLAIN = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def _texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and where each text's start and the last's end."""
    data, offsets = text_bytes(texts)
    words, starts = hash_words(data, _PLAIN)
    return words, np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class Items:
    """Benchmark items prepared for the search. Each distinct shingle of an item has one row."""

    ids: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None]) -> Items:
        words, first = _texts(pa.array([f"{t or ''}\n" for t in texts], pa.string()))
        hashes, owners = shingle(words, first, WORDS)
        places = np.arange(len(owners)) - np.searchsorted(owners, owners)
        order = np.lexsort((places, owners, hashes))
        hashes, owners, places = hashes[order], owners[order], places[order]
        new = (np.diff(hashes, prepend=~hashes[:1]) != 0) | (np.diff(owners, prepend=-1) != 0)
        hashes, owners, places = hashes[new], owners[new], places[new]
        _, which, having = np.unique(hashes, return_inverse=True, return_counts=True)
        weights = UNIT // having[which]
        totals = np.zeros(len(ids), np.int64)
        np.add.at(totals, owners, weights)
        return cls(np.array(ids, np.int64), np.diff(first), hashes, owners, places, weights, totals)

    def search(self, texts: pa.Array, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, item, similarity and first word of the best window for each pair that reaches ``least``."""
        words, first = _texts(texts)
        hashes, rows = shingle(words, first, WORDS)
        begins = np.searchsorted(rows, np.arange(len(first)))
        known = np.zeros(1 << 20, bool)
        known[(self.shingles & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        hits = np.flatnonzero(known[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        low, high = (np.searchsorted(self.shingles, hashes[hits], side) for side in ("left", "right"))
        n = high - low
        entry = np.arange(int(n.sum())) + np.repeat(low - np.cumsum(n) + n, n)
        if not len(entry):
            return (np.empty(0, np.int64),) * 4
        # Where texts and items agree, by item and place. Places count on from text to text.
        at = np.repeat(hits, n)
        order = np.lexsort((at, self.owners[entry]))
        entry, at = entry[order], at[order]
        width = len(hashes)
        keys = self.owners[entry] * width + at
        aligned = np.maximum(at - self.places[entry], begins[rows[at]])
        item, start = np.divmod(np.unique(np.concatenate((keys, self.owners[entry] * width + aligned))), width)
        end = np.minimum(start + np.maximum(self.lengths[item] - WORDS + 1, 1), begins[rows[start] + 1])
        low, high = np.searchsorted(keys, item * width + start), np.searchsorted(keys, item * width + end)
        sums = np.concatenate(([0], np.cumsum(self.weights[entry])))
        weight, wanted = sums[high] - sums[low], (least - 1e-9) * self.totals[item]
        near = weight >= wanted
        item, start, low, high, weight, wanted = (x[near] for x in (item, start, low, high, weight, wanted))
        # A shingle counts once in a window, however often the window has it.
        order = np.lexsort((at, entry))
        before = np.full(len(entry), -1)
        same = np.flatnonzero(np.diff(entry[order]) == 0)
        before[order[same + 1]] = at[order[same]]
        again = np.flatnonzero(before >= begins[rows[at]])
        low, high = np.searchsorted(again, low), np.searchsorted(again, high)
        ends = np.cumsum(high - low)
        for part in np.split(np.arange(len(item)), np.searchsorted(ends, np.arange(REPEATS, ends[-1] if len(ends) else 0, REPEATS))):
            n = (high - low)[part]
            window = np.repeat(part, n)
            repeat = again[np.arange(int(n.sum())) + np.repeat(low[part] - np.cumsum(n) + n, n)]
            inside = before[repeat] >= start[window]
            np.subtract.at(weight, window[inside], self.weights[entry[repeat[inside]]])
        near = weight >= wanted
        item, start, weight = item[near], start[near], weight[near]
        row = rows[start]
        order = np.lexsort((start, -weight, item, row))
        item, start, weight, row = item[order], start[order], weight[order], row[order]
        best = (np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)
        return row[best], item[best], (weight / self.totals[item])[best], (start - begins[row])[best]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``item_id``, ``similarity`` and ``first_word`` for each document and benchmark item it contains.

    ``benchmark`` has item_id and text. The similarity is the weighted share of
    the item's shingles of five words that one window of the document has;
    case and punctuation don't count. An item with fewer words is one shingle.
    Null and empty texts contain nothing and are contained in nothing. Repeated
    rows are found each time; other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").filter("text is not null")
    # A large benchmark is looked for in several passes, each with a bounded part of it.
    passes = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // (5 * PASS_WORDS)) + 1
    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("id"), F.concat(F.coalesce(F.col(text_col), F.lit("")), F.lit("\n")).alias("text"))
    found = None
    for i in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        prepared = Items.of([r.item_id for r in part], [r.text for r in part]) if part else None

        def run(batches: Iterator[pa.RecordBatch], prepared: Items | None = prepared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, end in slices(batch.column("text")) if prepared else ():
                    rows, items, alike, start = prepared.search(batch.column("text")[at:end], least)
                    yield pa.record_batch({"id": batch.column("id").take(pa.array(rows + at)), "item_id": pa.array(prepared.ids[items]), "similarity": pa.array(alike, pa.float64()), "first_word": pa.array(start, pa.int64())})

        leaks = chosen.mapInArrow(run, f"id {kind}, item_id bigint, similarity double, first_word bigint")
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnRenamed("id", id_col)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages."""
    tables = Tables(spark, tables_dir)
    return find_leaks(tables.table("documents"), tables.table("benchmark"))
