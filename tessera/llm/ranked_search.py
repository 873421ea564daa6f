"""Ranked lexical search of a set of queries over all documents.

A document scores the sum, over a query's distinct terms, of the term's weight times how much the
document is about it (its impact, which grows with repeats and shrinks with length). Scoring
every document for every query exactly would be slow, so a task first folds the impacts of a
document's terms into a short sketch: each term hashes to one of ``WIDTH`` places, and a place
keeps the largest impact. Looking up a query's terms there gives an upper bound, for a batch of
documents and all queries by one matrix product. Documents are then scored exactly in order of
their bounds until no bound reaches the last place of the query's list. Results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrowtext import HashIndex, Words, mix, owned_keys, slices, utf8, words

WIDTH = 512
#: Documents scored exactly for a query before its bounds are looked at again.
STEP = 64
#: Text of the queries that are searched together; each such block reads the documents twice.
QUERY_BYTES = 4 << 20
LAST_ID = np.iinfo(np.int64).max

# ASCII letters (in lower case) and digits and all other characters' bytes are parts of terms.
_TERM_BYTES = np.array([x if x > 127 or chr(x).isalnum() else 32 for x in range(256)], np.uint8)
_TERM_BYTES[ord("A") : ord("Z") + 1] += 32


def terms(column: pa.Array) -> Words:
    """The terms of texts: longest runs of ASCII letters, digits and non-ASCII characters."""
    data, offsets = utf8(column)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_TERM_BYTES[data])]
    return words(pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers))


@dataclass
class Queries:
    """A block of queries: ``item`` and ``term`` say which query holds which entry of ``vocabulary``
    (sorted term hashes), ordered by query."""

    ids: list[int | None]
    vocabulary: np.ndarray
    item: np.ndarray
    term: np.ndarray

    @classmethod
    def read(cls, rows: list) -> Queries:
        """Queries from (id, text) rows; texts with one id are one query."""
        found = terms(pa.array([x[1] for x in rows], pa.string()))
        ids = list(dict.fromkeys(x[0] for x in rows))
        place = {x: i for i, x in enumerate(ids)}
        owner = np.array([place[x[0]] for x in rows], np.int64)[found.document]
        vocabulary, term = np.unique(found.hashes(), return_inverse=True)
        pairs = np.unique(owner * max(len(vocabulary), 1) + term)
        return cls(ids, vocabulary, *np.divmod(pairs, max(len(vocabulary), 1)))


@dataclass
class Collection:
    """Documents with a term, all their terms, and the weight of each entry of the vocabulary."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, repeats: np.ndarray, length: np.ndarray) -> np.ndarray:
        scale = 50 + (50 * length * self.documents) // self.terms
        return (1_000_000_000 * repeats) // (1000 * repeats + 20 * scale)


def _repeats(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct terms: the document, the term's hash and how often it occurs."""
    owner, hashes = found.document, found.hashes()
    _, first, count = np.unique(owned_keys(owner, hashes), return_index=True, return_counts=True)
    return owner[first], hashes[first], count


def _measure(docs: DataFrame, queries: Queries) -> Collection:
    """Count documents, terms, and the documents that hold each term of the queries."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, totals = HashIndex(queries.vocabulary), np.zeros(len(queries.vocabulary) + 2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found = terms(part.column("text"))
                place = index.find(found.hashes())
                held = np.unique(found.document[place >= 0] * len(totals) + place[place >= 0]) % len(totals)
                totals[:-2] += np.bincount(held, minlength=len(totals) - 2)[: len(totals) - 2]
                totals[-2:] += (found.counts > 0).sum(), found.counts.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    totals = dict(counted.collect())  # one row for each term of the queries
    size = len(queries.vocabulary)
    documents = totals.get(size, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(x, 0) + 1))) for x in range(size)]
    return Collection(documents, totals.get(size + 1, 0), np.array(weights, np.int64))


class Ranking:
    """The ``k`` best documents so far of every query, of those one task has seen."""

    def __init__(self, queries: Queries, collection: Collection, k: int):
        self.queries, self.collection, self.k = queries, collection, k
        self.index = HashIndex(queries.vocabulary)
        self.first = np.searchsorted(queries.item, np.arange(len(queries.ids) + 1))
        self.weights = collection.weights[queries.term]
        self.lookup = np.zeros((WIDTH, len(queries.ids)))
        np.add.at(self.lookup, (self._places(queries.vocabulary)[queries.term], queries.item), self.weights)
        self.item = self.document = self.score = np.zeros(0, np.int64)
        #: What a document must score to enter a query's list (or to tie with its last place).
        self.entry = np.ones(len(queries.ids), np.int64)

    @staticmethod
    def _places(hashes: np.ndarray) -> np.ndarray:
        return (mix(hashes) % np.uint64(WIDTH)).astype(np.int64)

    def add(self, ids: np.ndarray, found: Words) -> None:
        """Take in documents with their terms."""
        owner, hashes, count = _repeats(found)
        if not len(owner):
            return
        impact = self.collection.impacts(count, found.counts[owner])
        sketch = np.zeros(len(ids) * WIDTH)
        np.maximum.at(sketch, owner * WIDTH + self._places(hashes), impact.astype(float))
        # Whole numbers under 2**53, so the bounds are exact sums.
        bounds = sketch.reshape(-1, WIDTH) @ self.lookup

        place = self.index.find(hashes)
        asked = place >= 0
        keys = owner[asked] * len(self.queries.vocabulary) + place[asked]
        order = np.argsort(keys)
        keys, impact = keys[order], impact[asked][order]

        document, item = np.nonzero(bounds >= self.entry)
        order = np.lexsort((-bounds[document, item], item))
        document, item = document[order], item[order]
        while len(item):
            begin = np.searchsorted(item, item)
            now = np.arange(len(item)) - begin < STEP
            self._rank(item[now], ids[document[now]], self._exact(document[now], item[now], keys, impact))
            document, item = document[~now], item[~now]
            open_ = bounds[document, item] >= self.entry[item]
            document, item = document[open_], item[open_]

    def _exact(self, document: np.ndarray, item: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """The scores of pairs of a document and a query; ``keys`` say where each asked term occurs."""
        if not len(keys):
            return np.zeros(len(item), np.int64)
        sizes = self.first[item + 1] - self.first[item]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.first[item] - ends + sizes, sizes)
        wanted = np.repeat(document, sizes) * len(self.queries.vocabulary) + self.queries.term[at]
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        parts = np.where(keys[place] == wanted, impact[place] * self.weights[at], 0)
        return np.add.reduceat(parts, ends - sizes)

    def _rank(self, item: np.ndarray, document: np.ndarray, score: np.ndarray) -> None:
        enters = score >= self.entry[item]
        item, document, score = (
            np.concatenate((old, new[enters]))
            for old, new in ((self.item, item), (self.document, document), (self.score, score))
        )
        order = np.lexsort((document, -score, item))
        item, document, score = item[order], document[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.entry[item[last]] = score[last]
        self.item, self.document, self.score = (x[rank < self.k] for x in (item, document, score))


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    collection = _measure(docs, queries)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Ranking(queries, collection, k)
        for batch in batches:
            for part in slices(batch, "text"):
                best.add(part.column("doc_id").fill_null(LAST_ID).to_numpy(), terms(part.column("text")))
        ids = pa.array(queries.ids, pa.int64()).take(pa.array(best.item))
        yield pa.RecordBatch.from_arrays([ids, pa.array(best.document), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """The ``k`` documents that score highest for each row of ``items`` (an id and a text).

    Columns: item_id, rank (from 1), doc_id and score. Equal scores go to the smaller doc_id, and
    documents without an id come last. Only scores above 0 count, so a query may have fewer
    documents or none. NULL texts have no terms; rows of ``items`` with one id are one query.
    Terms are compared by 64-bit hashes.
    """
    docs = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    items = items.select(F.col(f"`{item_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        if rows:
            own = _search(docs, Queries.read(rows), k)
            found = own if found is None else found.unionByName(own)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    # Each task sends up to k documents for a query; they are cut in groups first.
    best = [F.desc("score"), "doc_id"]
    in_group = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*best)
    found = found.withColumn("rank", F.row_number().over(in_group)).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best)))
    named = F.nullif("doc_id", F.lit(int(LAST_ID))).alias("doc_id")
    return found.where(F.col("rank") <= k).select("item_id", "rank", named, "score")
