"""Judge urls by a list of host and path rules.

The list is an array of sorted 64-bit digests in a file that every executor
maps into memory. A url could be under a rule for each parent of its host and
each path length in the list; the digests of all these are looked up at once by
binary search, and a hit counts only if the stored rule is the same text.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barogram.session import Tables

#: (host and path, verdict). A rule holds for the host and all its subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def write_rules(rules: Sequence[tuple[str, str]], folder: str) -> tuple[str, str]:
    """Write the sorted digests and the rules' texts to two files of new names."""
    rows = sorted((xxh64_intdigest(rule), rule.encode(), verdict == "block") for rule, verdict in dict(rules).items())
    starts = np.cumsum([0, *(len(text) for _, text, _ in rows)])
    index = np.array([(d, starts[i], len(text), block) for i, (d, text, block) in enumerate(rows)], np.uint64).reshape(-1, 4).T
    texts = b"".join(text for _, text, _ in rows)
    name = uuid4().hex
    paths = os.path.join(folder, f"rules-{name}.npy"), os.path.join(folder, f"rules-{name}.txt")
    np.save(paths[0], np.ascontiguousarray(index))
    with open(paths[1], "wb") as file:
        file.write(texts)
    return paths


class RuleIndex:
    """The files of :func:`write_rules`, mapped into memory."""

    def __init__(self, index: str, texts: str):
        self.digests, self.starts, self.lengths, self.block = np.load(index, mmap_mode="r")
        self.texts = np.memmap(texts, np.uint8, "r") if os.path.getsize(texts) else np.empty(0, np.uint8)

    def find(self, wanted: list[str]) -> np.ndarray:
        """The place of each text in the list, or -1. Rules with equal digests lie side by side."""
        digests = np.fromiter(map(xxh64_intdigest, wanted), np.uint64, len(wanted))
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(wanted), -1)
        open_ = np.flatnonzero(at < len(self.digests))
        while len(open_ := open_[self.digests[at[open_]] == digests[open_]]):
            for i in open_:
                if self.text(at[i]) == wanted[i]:
                    found[i] = at[i]
            at[open_] += 1
            open_ = open_[(found[open_] < 0) & (at[open_] < len(self.digests))]
        return found

    def text(self, i: int) -> str:
        start = int(self.starts[i])
        return self.texts[start : start + int(self.lengths[i])].tobytes().decode()


def _parents(host: str, most: int) -> list[str]:
    labels = host.split(".")
    return [".".join(labels[-n:]) for n in range(1, min(most, len(labels)) + 1)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Id, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    The longest rule that fits decides, the one with the longer host among
    equally long ones. A url that no rule fits, a null url among them, has a
    null rule and is allowed. Repeated rows stay; other columns are ignored.
    Spark hands the rule files to each executor, also to one started later.
    """
    files = write_rules(rules, tempfile.mkdtemp(prefix="url-rules-"))
    for path in files:
        pages.sparkSession.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in files]
    most = max((rule.partition("/")[0].count(".") + 1 for rule, _ in rules), default=0)
    paths = sorted({len(rule) - len(rule.partition("/")[0]) for rule, _ in rules})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(*[SparkFiles.get(name) for name in names])
        for batch in batches:
            wanted, rows = [], []
            for i, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
                for parent in _parents(host, most):
                    own = [parent + path[:n] for n in paths if n <= len(path)]
                    wanted += own
                    rows += [(i, len(text), len(parent)) for text in own]
            found = index.find(wanted)
            best: dict[int, tuple[int, int, int]] = {}
            for at, (i, length, host_length) in zip(found.tolist(), rows):
                if at >= 0:
                    best[i] = max(best.get(i, (0, 0, -1)), (length, host_length, at))
            rule = [index.text(best[i][2]) if i in best else None for i in range(len(batch))]
            verdict = ["block" if i in best and index.block[best[i][2]] else "allow" for i in range(len(batch))]
            yield pa.record_batch({"id": batch.column("id"), "host": batch.column("host"), "path": batch.column("path"), "rule": pa.array(rule, pa.string()), "verdict": pa.array(verdict, pa.string())})

    host, path = host_and_path(F.col(url_col))
    kind = pages.schema[id_col].dataType.simpleString()
    split = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    return split.mapInArrow(run, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(Tables(spark, tables_dir).table("pages"))
