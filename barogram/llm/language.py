"""Recognise a text's language by hyperdimensional letter profiles.

Each letter has a random vector of +1 and -1. An n-gram's vector is the product
of its letters' vectors, each turned by its place, so the order counts. A text
is the sum of its trigrams' vectors, and a language the sum of its texts'. A
text has the language whose vector lies at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barogram.session import Tables

DIMENSIONS = 1024
#: Letters are told apart up to this count; rarer scripts share vectors.
LETTERS = 1021
UNKNOWN = "und"
#: Texts are cut into pieces of this length, and about as many characters, or so many pieces, are counted at once.
PIECE, PIECES = 1 << 19, 1000
#: N-grams whose vectors are made at once.
GRAMS = 1024


@cache
def _letter_codes() -> np.ndarray:
    """For each code point the number of its letter, 0 if it is none."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.arange(0x110000) % LETTERS + 1, 0)


@cache
def _letter_vectors() -> np.ndarray:
    signs = np.random.default_rng(7).integers(0, 2, (LETTERS + 1, DIMENSIONS))
    return (2 * signs - 1).astype(np.float32)


def _bundle(pieces: list[str]) -> np.ndarray:
    """The sum of each piece's trigram vectors; zero if it has no letter."""
    base = LETTERS + 1
    codes = _letter_codes()[np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    # Whatever stands between two words, or before the first, is one gap.
    keep = (codes > 0) | (np.roll(codes, 1) > 0) | (np.diff(owner, prepend=-1) > 0)
    codes, owner = codes[keep], owner[keep]
    if len(codes) < 3:
        return np.zeros((len(pieces), DIMENSIONS), np.float32)
    whole = (owner[2:] == owner[:-2]) & (codes[1:-1] > 0)
    grams = ((owner[2:] * base + codes[:-2]) * base + codes[1:-1]) * base + codes[2:]
    found, counts = np.unique(grams[whole], return_counts=True)
    owners, found = found // base**3, found % base**3
    distinct, column = np.unique(found, return_inverse=True)
    letters = _letter_vectors()
    out = np.zeros((len(pieces), DIMENSIONS), np.float32)
    for low in range(0, len(distinct), GRAMS):
        part = distinct[low : low + GRAMS]
        vectors = np.roll(letters, 2, 1)[part // base**2] * np.roll(letters, 1, 1)[part // base % base] * letters[part % base]
        chosen = (column >= low) & (column < low + GRAMS)
        table = np.zeros((len(pieces), len(part)), np.float32)
        table[owners[chosen], column[chosen] - low] = counts[chosen]
        out += table @ vectors
    return out


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The vector of each text, of length 1; zero for one without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    pieces, owners, held = [], [], 0

    def flush() -> None:
        if pieces:
            np.add.at(out, owners, _bundle(pieces))

    for i, text in enumerate(texts):
        text = f" {(text or '').lower()} "
        for at in range(0, max(len(text) - 2, 1), PIECE):
            pieces.append(text[at : at + PIECE + 2])
            owners.append(i)
            held += len(pieces[-1])
            if held >= PIECE or len(pieces) >= PIECES:
                flush()
                pieces, owners, held = [], [], 0
    flush()
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _in_parts(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """The vectors of a few texts after the other, as all of a batch take much memory."""
    for at in range(0, len(texts), PIECES):
        part = slice(at, at + PIECES)
        yield part, text_vectors(texts[part].to_pylist())


def fit_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The vector of each language in ``labelled``, from all its texts.

    Rows without a language or text aren't used.
    """
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text is not null")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for part, vectors in _in_parts(batch.column("text")):
                for lang in set(langs[part]):
                    total[lang] = total.get(lang, 0) + vectors[langs[part] == lang].sum(0, dtype=np.float64)
        for lang, vector in total.items():
            yield pa.record_batch({"lang": [lang], "vector": pa.array([vector])})

    parts = known.mapInArrow(sums, "lang string, vector array<double>")
    summed = parts.select("lang", F.posexplode("vector").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for row in summed.collect():
        profiles.setdefault(row.lang, np.zeros(DIMENSIONS))[row.place] = row.value
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def language_of(profiles: dict[str, np.ndarray]) -> Callable[[Column | str], Column]:
    """A function of a text column that gives ``lang_pred`` and ``score``, the cosine from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there are no profiles. Equal cosines go to the first language by
    name.
    """
    names = [*profiles]
    table = np.array([profiles[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.arrow_udf("lang_pred string, score double")
    def run(texts: pa.Array) -> pa.Array:
        found, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for part, vectors in _in_parts(texts) if names else ():
            cosines, known = vectors @ table.T, vectors.any(1)
            found[part] = np.where(known, np.array(names, object)[cosines.argmax(1)], UNKNOWN)
            scores[part] = np.where(known, cosines.max(1).clip(0, 1), 0)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    # Otherwise a filter on the result would compute it once more.
    return run.asNondeterministic()


def length_power(text: Column | str) -> Column:
    """The power of two that a text's length reaches."""
    return F.floor(F.log2(F.length(text))).cast("int")


def least_scores(scored: DataFrame) -> DataFrame:
    """``language``, ``power`` and ``least``: the score that 99 % of a language's own texts reach.

    ``scored`` has every text's ``lang``, its :func:`length_power` as ``power``
    and its result of :func:`language_of` as ``found``. For each power, texts of
    that length and down to an eighth of it count, so that a few long ones don't
    set a limit of their own.
    """
    # Scores in steps of 0.0001, so each length has few rows, however many texts there are.
    steps = scored.filter("found.lang_pred = lang and power is not null").groupBy(F.col("lang").alias("language"), "power", F.floor(F.col("found.score") * 10_000).alias("step")).count()
    reached = steps.withColumn("power", F.explode(F.sequence("power", F.col("power") + 3)))
    each = Window.partitionBy("language", "power")
    ranked = reached.select("language", "power", "step", F.sum("count").over(each.orderBy("step")).alias("up_to"), F.sum("count").over(each).alias("texts"))
    return ranked.filter("up_to * 100 >= texts").groupBy("language", "power").agg((F.min("step") / 10_000).alias("least"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of the fit."""
    docs = Tables(spark, tables_dir).table("documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    language = language_of(fit_profiles(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language("text").alias("found")).select("doc_id", "held_out", "found.*")
