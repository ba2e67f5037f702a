"""Hashed word shingles of whole Arrow columns, computed with numpy.

Texts reach the tasks as Arrow batches. A word is a run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return, after A-Z
are lower-cased; these separators never occur inside a UTF-8 sequence, so the
bytes can be scanned as they are. Words and shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"
#: Bytes hashed at once; a longer text is cut between words.
CHUNK = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE)
    out[0] = 1
    return np.cumprod(out)


def _hash_words(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of ``data``."""
    inside = is_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _LOWER[data[inside]] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)), starts


def hash_words(data: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of a byte array, ``CHUNK`` bytes at a time.

    ``is_word`` tells for each byte value whether it belongs to a word.
    """
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + CHUNK, len(data))
        while end < len(data) and is_word[data[end]]:
            end += 1
        h, s = _hash_words(data[at:end], is_word)
        hashes.append(h)
        starts.append(s + at)
        at = end
    return (np.concatenate(hashes), np.concatenate(starts)) if hashes else (np.empty(0, np.uint64), np.empty(0, np.int64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``CHUNK`` bytes, or one longer text."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, "right")) - 1)
        yield at, end
        at = end


def shingle(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each shingle of ``size`` words, repeats included.

    ``first`` tells where each row's words start in ``words`` and where the
    last row's end. A row with fewer words has them all as its one shingle; a
    row without words has none.
    """
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), made)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(made) - made, made) + first[:-1][rows]
    out = np.zeros(len(rows), np.uint64)
    for i in range(size):
        there = i < counts[rows]
        out = np.where(there, mix(out * np.uint64(3) + words[np.where(there, at + i, 0)] + np.uint64(i)), out) if len(rows) else out
    return out, rows


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, and where each text's start and the last's end.

    Every text must end with a separator, so that no word runs into the next text.
    """
    data, offsets = text_bytes(texts)
    words, starts = hash_words(data)
    hashes, rows = shingle(words, np.searchsorted(starts, offsets), size)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))
