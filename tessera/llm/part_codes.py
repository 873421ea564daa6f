"""Vector codes: each of a vector's equal parts becomes the number of its nearest codebook entry.

Vectors are compared as whole numbers, ``floor(SCALE * x)``, so results are exact and depend on no
order. A task sorts the distinct parts of a batch, which makes them the leaves of a trie over
their dimensions. Going through the leaves in order, parts with a common prefix share the
distances that this prefix has added up to every entry; a leaf picks the least and adds the part,
times its copies, to that entry's sum. The vectors stay where they are: a round of learning
sends only one small table of sums per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators.joins import small_lookup_join

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components beyond this bound count as the bound, so that no sum of squares overflows.
LARGEST = 1 << 26
#: Leaves whose distances are held at once.
LEAVES = 2048


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * float(SCALE)), -LARGEST, LARGEST).astype(np.int64)


def nearest_entries(leaves: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted distinct parts, the nearest entry (the first of several) and its squared distance."""
    codes, least = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for at in range(0, len(leaves), LEAVES):
        own = leaves[at : at + LEAVES]
        # A node begins where a part's prefix differs from the one before.
        begins = np.ones(len(own), bool)
        begins[1:] = False
        distances, node = np.zeros((1, len(codebook)), np.int64), np.zeros(len(own), np.int64)
        for dimension in range(leaves.shape[1]):
            begins[1:] |= own[1:, dimension] != own[:-1, dimension]
            first = np.flatnonzero(begins)
            distances = distances[node[first]] + (own[first, dimension, None] - codebook[:, dimension]) ** 2
            node = np.cumsum(begins) - 1
        codes[at : at + LEAVES] = distances.argmin(axis=1)
        least[at : at + LEAVES] = distances.min(axis=1)
    return codes, least


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, where each row is among them, and their copies."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    fresh = np.ones(len(parts), bool)
    fresh[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ranked[fresh], place, np.diff(np.append(np.flatnonzero(fresh), len(parts)))


def _parts(column: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """The parts of a batch of vectors: (position, vector, dimension)."""
    parts, _, size = codebooks.shape
    return whole_numbers(column.flatten().to_numpy().reshape(-1, parts, size)).transpose(1, 0, 2)


def _sums(codebooks: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For a task's vectors, the number and the sum of the parts nearest to each entry."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for position, parts in enumerate(_parts(batch.column("vector"), codebooks)):
                leaves, _, copies = _distinct(parts)
                codes, _ = nearest_entries(leaves, codebooks[position])
                np.add.at(counts[position], codes, copies)
                np.add.at(totals[position], codes, leaves * copies[:, None])
        position, entry, dimension = np.indices(codebooks.shape).reshape(3, -1)
        columns = [position, entry, dimension, np.repeat(counts.ravel(), codebooks.shape[2]), totals.ravel()]
        used = columns[3] > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[used]) for x in columns], ["position", "entry", "dimension", "n", "total"])

    return add_up


def _coded(codebooks: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    hexadecimal = np.array([f"{x:02x}" for x in range(256)])

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], np.zeros(batch.num_rows, np.int64)
            for position, parts in enumerate(_parts(batch.column("vector"), codebooks)):
                leaves, place, _ = _distinct(parts)
                found, least = nearest_entries(leaves, codebooks[position])
                codes.append(hexadecimal[found[place]])
                errors += least[place]
            text = np.array(codes).T.copy().view(f"<U{2 * len(codes)}").ravel() if batch.num_rows else []
            columns = [batch.column("row"), pa.array(text, pa.string()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "code", "error"])

    return code


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    """``row`` (all other columns) and ``vector`` of the vectors that can be coded."""
    others = [F.col(f"`{x}`") for x in vectors.columns if x not in (vector, "code", "error")]
    values = F.col(f"`{vector}`").cast("array<double>")
    rows = vectors.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), values.alias("vector"))
    lacking = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(~F.coalesce(lacking, F.lit(True)) & (F.size("vector") > 0))


def fit_codebooks(vectors: DataFrame, vector: str = "embedding", id_column: str = "vec_id") -> np.ndarray:
    """The codebooks of ``PARTS`` part positions: whole numbers by (position, entry, dimension).

    They start from the ``ENTRIES`` vectors with the smallest ids (all, if there are fewer) and
    learn from all vectors in ``ROUNDS`` rounds: every part goes to its nearest entry, then every
    entry becomes the mean of its parts, rounded down. Entries without parts stay. The vectors must
    have one length, a multiple of ``PARTS``; those that are NULL or hold a NULL or non-finite
    component take no part. Without any vector there are no entries.
    """
    rows = _usable(vectors, vector)
    order = [F.col(f"row.`{id_column}`").asc_nulls_last(), "vector"]
    first = np.array([x.vector for x in rows.orderBy(*order).limit(ENTRIES).collect()])
    if not len(first):
        return np.zeros((PARTS, 0, 1), np.int64)
    if first.ndim != 2 or first.shape[1] % PARTS:
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}")
    codebooks = whole_numbers(first).reshape(len(first), PARTS, -1).transpose(1, 0, 2).copy()
    for _ in range(ROUNDS):
        sums = rows.select("vector").mapInArrow(_sums(codebooks), "position long, entry long, dimension long, n long, total long")
        # One row for each number in the codebooks.
        sums = sums.groupBy("position", "entry", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        for x in sums.collect():
            codebooks[x.position, x.entry, x.dimension] = x.total // x.n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Every usable row of ``vectors`` with a ``code`` in place of its vector: two hexadecimal digits
    for each part. ``error`` is the squared distance between the vector and what the code stands
    for. Other columns stay; those named code or error are replaced."""
    rows = _usable(vectors, vector)
    schema = StructType([rows.schema["row"], StructField("code", StringType()), StructField("error", LongType())])
    coded = rows.mapInArrow(_coded(codebooks), schema)
    return coded.select("row.*", "code", "error").drop("_")


def decode(code: str, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    entries = np.frombuffer(bytes.fromhex(code), np.uint8)
    return codebooks[np.arange(len(entries)), entries].ravel() / SCALE


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks in order, written as decimals between commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_group_error(coded: DataFrame, group: str, name: str) -> DataFrame:
    """Add the error of all rows that have the same ``group``; rows without one form a group."""
    # As a struct, the key is never NULL, so that rows without a group find their sum.
    keyed = coded.withColumn("_group", F.struct(F.col(f"`{group}`").alias("group")))
    sums = keyed.groupBy("_group").agg(F.sum("error").alias(name))
    return small_lookup_join(keyed, sums, ["_group"]).drop("_group")
