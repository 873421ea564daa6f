"""Text quality learned from trusted good documents and unlabelled web text only.

Good text is easy to name and bad text takes endless forms, so no bad examples are used. The
classifier minimises the non-negative unbiased risk of positive-unlabelled learning: what the
unlabelled documents cost as negatives, less what their good share would cost, never below
zero. The good share (class prior) is estimated from the best-scored bins of a first
classifier, where unlabelled documents are nearly all good.

A document is described by the style of its whole text (letter case, marks, repetition, word
and line lengths), each measure in quantile bins, so the model is a sum of step functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrowtext import map_text, mix, owned_keys, utf8, windows, words
from tessera.llm.sampling import bounded_sample
from tessera.sources.storage import materialize

BINS = 16
SAMPLE_ROWS = 20_000
LEVELS = 513
STEPS = 400
RATE = 0.1
DECAY = 1e-5

_GROUPS = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\v\f",
    b"\n",
    b".,;:",
    b"!?",
    b"'\"-()",
    b"|<>{}[]\\/=_",
    b"#*$%&@^~+`",
    bytes(range(128, 256)),
]
_GROUP = np.full(256, len(_GROUPS), np.int64)
for _place, _members in enumerate(_GROUPS):
    _GROUP[list(_members)] = _place


def _distinct(owner: np.ndarray, hashes: np.ndarray, documents: int) -> np.ndarray:
    keys = owned_keys(owner, hashes)
    _, first = np.unique(keys, return_index=True)
    return np.bincount(owner[first], minlength=documents)


def style(column: pa.Array) -> np.ndarray:
    """One row of style measures for each text; an empty text has zeros."""
    found = words(column)
    data, count, documents = found.data, found.counts, len(found.first) - 1
    bounds = utf8(column)[1]
    owner = np.repeat(np.arange(documents), np.diff(bounds))
    kinds = len(_GROUPS) + 1
    marks = np.bincount(owner * kinds + _GROUP[data], minlength=documents * kinds).reshape(documents, kinds)
    size = np.maximum(np.diff(bounds), 1)[:, None]
    hashes, owner = found.hashes(), found.document
    total = np.maximum(count, 1)
    per_word = lambda flags: np.bincount(owner, flags, documents) / total
    echo = np.zeros(len(hashes), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    first, last = (data[found.starts], data[found.ends - 1]) if len(hashes) else (data[:0], data[:0])
    capital = _GROUP[first] == 1
    triples, bounds = windows(hashes, found.first, 3)
    held = np.diff(bounds)
    distinct = _distinct(np.repeat(np.arange(documents), held), triples, documents)
    measures = [
        marks / size,
        np.log1p(count)[:, None],
        np.log1p(np.diff(utf8(column)[1]) / total)[:, None],
        np.log1p(total / (marks[:, 4] + 1))[:, None],
        per_word(echo)[:, None],
        per_word(capital)[:, None],
        per_word(capital & (_GROUP[last] == 1))[:, None],
        per_word((_GROUP[last] >= 8) & (_GROUP[last] <= 9))[:, None],
        per_word(_GROUP[last] == 6)[:, None],
        (_distinct(owner, hashes, documents) / np.sqrt(total))[:, None],
        (1 - distinct / np.maximum(held, 1))[:, None],
    ]
    return np.concatenate(measures, axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Bin edges of each style measure, and a weight for each bin."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def places(self, measures: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(e, m, side="left") for e, m in zip(self.edges, measures.T, strict=True)]
        return np.array(bins).T + np.arange(len(self.edges)) * BINS

    def score(self, column: pa.Array) -> np.ndarray:
        return _sigmoid(self.weights[self.places(style(column))].sum(axis=1) + self.bias)


def _loss(places: np.ndarray, weights: np.ndarray, sign: int) -> np.ndarray:
    """The summed logistic loss for labels ``sign``: its gradient, then its value."""
    margin = sign * (weights[places].sum(axis=1) + weights[-1])
    pull = -sign * _sigmoid(-margin)
    sums = np.bincount(places.ravel(), np.repeat(pull, places.shape[1]), len(weights) + 1)
    sums[-2:] = pull.sum(), np.logaddexp(0, -margin).sum()
    return sums


def _fit(
    good: np.ndarray, mixed: np.ndarray, start: np.ndarray, prior: float | None = None, gap: np.ndarray | float = 0.0
) -> np.ndarray:
    """Weights, the bias last, by Adam; without a prior, a plain classifier of good against mixed.

    ``gap`` is what the mean loss over all unlabelled documents has more than that over
    ``mixed`` at ``start``. It is carried along as a linear term, which leads a bounded sample
    to the weights that all documents ask for.
    """
    weights, gap = start.copy(), np.zeros(len(start) + 1) + gap
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        good_up = _loss(good, weights, 1) / len(good)
        negative = _loss(mixed, weights, -1) / len(mixed) + gap
        negative[-1] += gap[:-1] @ (weights - start)
        if prior is None:
            gradient = (good_up + negative)[:-1]
        else:
            negative -= prior * _loss(good, weights, -1) / len(good)
            gradient = (prior * good_up + negative if negative[-1] >= 0 else -negative)[:-1]
        gradient[:-1] += DECAY * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def reached(ranks: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """How many ranks reach each of the ascending levels."""
    below = np.bincount(np.searchsorted(levels, ranks, side="right"), minlength=len(levels) + 1)
    return below[::-1].cumsum()[::-1][1:]


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good documents among unlabelled ones, from the shares that reach each level.

    Above any score, the unlabelled documents hold at least their good share of what the good
    ones hold there; the smallest such ratio estimates the share.
    """
    return float(np.clip((mixed / good).min(), 0.01, 0.99))


def _halves(measures: np.ndarray) -> np.ndarray:
    """Which half of the documents each belongs to; copies of a text go together."""
    bits = np.ascontiguousarray(measures, np.float32).view(np.uint32)
    return (mix(bits.sum(axis=1, dtype=np.uint64)) & np.uint64(1)).astype(bool)


def _rows(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1 if len(column) else 0)


def _summed(measured: DataFrame, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``add(measures)`` over all documents; each task hands on one array."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(add(_rows(x.column(0))) for x in batches if x.num_rows)
        if isinstance(total, np.ndarray):
            columns = [pa.array(np.arange(len(total))), pa.array(total.astype(np.float64))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "total"])

    parts = measured.select("measures").mapInArrow(run, "place long, total double")
    sums = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow()
    return sums.column("total").to_numpy()


def fit_quality_model(
    good: DataFrame, mixed: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> QualityModel:
    """Learn from a bounded sample of trusted good texts and from all unlabelled texts.

    The style of every unlabelled text is measured and stored once, about a hundred bytes each.
    Bin edges, the class prior and the final slope of the risk are taken over all of them; a
    sample of at most twice ``SAMPLE_ROWS`` reaches the driver and only shapes the steps towards
    the solution. Without good or unlabelled texts there is nothing to learn from, and every
    text scores the prior 0.5.
    """

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = pa.array(list(style(batch.column(1))), pa.list_(pa.float32()))
        return pa.RecordBatch.from_arrays([batch.column(0), rows], ["id", "measures"])

    def measured(docs: DataFrame) -> DataFrame:
        texts = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"))
        return map_text(texts, "text", measure, "id string, measures array<float>")

    def collected(rows: DataFrame) -> np.ndarray:
        return _rows(rows.select("measures").toArrow().column(0).combine_chunks())

    every = materialize(measured(mixed), "text-style")
    good_rows, mixed_rows = collected(measured(good)), collected(bounded_sample(every, "id", SAMPLE_ROWS))
    if not len(good_rows) or not len(mixed_rows):
        width = style(pa.array([""])).shape[1]
        return QualityModel(np.zeros((width, BINS - 1)), np.zeros(width * BINS), 0.0, 0.5)
    shares = [x / BINS for x in range(1, BINS)]
    cuts = every.select([F.percentile_approx(F.col("measures")[x], shares, 1000) for x in range(good_rows.shape[1])])
    edges = np.array(cuts.first(), np.float32)
    model = QualityModel(edges, np.zeros(edges.shape[0] * BINS), 0.0, 0.5)
    good_at, mixed_at, start = model.places(good_rows), model.places(mixed_rows), np.zeros(len(model.weights) + 1)

    good_half, mixed_half = _halves(good_rows), _halves(mixed_rows)
    if all(0 < x.sum() < len(x) for x in (good_half, mixed_half)):
        # Each half of the documents is ranked by a classifier that has learned from the other.
        by = [_fit(good_at[good_half != x], mixed_at[mixed_half != x], start) for x in (False, True)]

        def ranks(measures: np.ndarray) -> np.ndarray:
            at = model.places(measures)
            return np.where(_halves(measures), *(x[at].sum(axis=1) + x[-1] for x in reversed(by)))

        own = ranks(good_rows)
        levels = np.unique(np.quantile(own, np.linspace(0, 0.5, LEVELS), method="lower"))
        counts = _summed(every, lambda x: np.append(reached(ranks(x), levels), len(x)))
        model.prior = class_prior(reached(own, levels) / len(own), counts[:-1] / counts[-1])

    first = _fit(good_at, mixed_at, start, model.prior)
    sums = _summed(every, lambda x: np.append(_loss(model.places(x), first, -1), len(x)))
    gap = sums[:-1] / sums[-1] - _loss(mixed_at, first, -1) / len(mixed_at)
    weights = _fit(good_at, mixed_at, first, model.prior, gap)
    model.weights, model.bias = weights[:-1], float(weights[-1])
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, score) for each document, higher for better text, over the whole text.

    NULL texts count as empty and are scored like any other; ids are passed through.
    """

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)))], names)

    names = [id_column, "score"]
    texts = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = texts.schema[0].dataType.simpleString()
    return map_text(texts, "text", score, f"`{id_column}` {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least``."""
    return map_text(
        docs, text_column, lambda x: x.filter(pa.array(model.score(x.column(text_column)) >= least)), docs.schema
    )
