"""Vectorised text access inside Arrow tasks: UTF-8 buffers, words, lines and hashes.

Spark hands a task its rows as Arrow batches. The helpers here look at a batch's text column
as one byte buffer, so words are found and hashed for thousands of documents at once without
a Python loop. Batches are cut into slices of a megabyte of text, which bounds a task's
memory whatever the number of rows; one very long document forms a slice of its own.
NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text column's bytes and the ``len + 1`` offsets of its values in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``limit`` bytes of text, or one row."""
    _, offsets = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def map_text(
    docs: DataFrame, column: str, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``transform`` to every text slice of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield transform(part)

    return docs.mapInArrow(run, schema)


def mix(keys: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit keys whose every output bit depends on every input bit."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def owned_keys(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of a document's number and a hash.

    The hash is multiplied first: hashes of single characters are scrambled small numbers, as those
    of the documents are, and a plain exclusive-or of both is equal for different pairs.
    """
    return hashes * _MULTIPLIER + mix(owner.astype(np.uint64) + np.uint64(1))


def _powers(count: int) -> np.ndarray:
    factors = np.full(max(count, 1), _MULTIPLIER)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty, ascending, disjoint byte span."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    where = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    where += np.arange(len(where))
    place = where - np.repeat(starts, lengths)
    terms = (data[where].astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place]
    sums = np.add.reduceat(terms, np.concatenate(([0], np.cumsum(lengths)[:-1])))
    return mix(sums + lengths.astype(np.uint64))


@dataclass
class Words:
    """The white-space separated words of a slice; document ``i`` has ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def words(column: pa.Array, lower: bool = False) -> Words:
    """Words as runs of bytes other than ASCII white space; ``lower`` folds A-Z only."""
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows inside documents, and each document's first window."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    start = np.repeat(first[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    total = np.zeros(bounds[-1], np.uint64)
    for step in range(size):
        total = total * _MULTIPLIER + hashes[start + step]
    return mix(total), bounds


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range ``first[i]:first[i + 1]`` (0 for an empty range)."""
    running = np.concatenate((np.zeros(1, np.result_type(values, np.int64)), np.cumsum(values)))
    return running[first[1:]] - running[first[:-1]]


def joined_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, pad: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's words with a space after each, behind ``pad`` line breaks and before one.

    Returns the characters and, for each document, where its text starts and where it ends
    (past the closing line break).
    """
    documents = len(first) - 1
    lengths = ends - starts + 1
    before = np.concatenate(([0], np.cumsum(lengths)))
    begin = before[first[:-1]] + np.arange(documents) * (pad + 1) + pad
    stop = begin + before[first[1:]] - before[first[:-1]] + 1
    joined = np.full(before[-1] + documents * (pad + 1), 10, data.dtype)
    if len(starts):
        owner = np.repeat(np.arange(documents), np.diff(first))
        place = np.arange(before[-1]) + np.repeat((owner * (pad + 1)) + pad, lengths)
        source = np.arange(before[-1]) + np.repeat(starts - before[:-1], lengths)
        joined[place] = data[np.minimum(source, len(data) - 1)]
        joined[place[before[1:] - 1]] = 32
    return joined, begin, stop


class HashIndex:
    """Positions of 64-bit keys in a sorted array of their scrambled values.

    Scrambled keys are uniform, so their leading bits point into the sorted array next to the
    key; a lookup of many keys is a few vectorised steps.
    """

    def __init__(self, keys: np.ndarray):
        hashed = mix(keys.astype(np.uint64))
        self.order = np.argsort(hashed, kind="stable")
        self.sorted = hashed[self.order]
        bits = max(1, int(len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.bucket = np.searchsorted(self.sorted >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64))
        self.bucket = self.bucket.astype(np.int32)
        self.steps = int(np.diff(self.bucket).max()) if len(keys) else 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """For each key, its position in the array the index was built from, or -1."""
        found = np.full(len(keys), -1, np.int64)
        if not len(self.sorted) or not len(keys):
            return found
        hashed = mix(keys)
        at = self.bucket[(hashed >> self.shift).astype(np.int64)]
        left = np.arange(len(keys))
        for _ in range(self.steps):
            seen = self.sorted[np.minimum(at, len(self.sorted) - 1)]
            hit = seen == hashed
            found[left[hit]] = self.order[at[hit]]
            on = seen < hashed
            on &= at < len(self.sorted) - 1
            left, hashed, at = left[on], hashed[on], at[on] + 1
            if not len(left):
                break
        return found
