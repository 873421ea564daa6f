"""Language identification by interpolated Kneser-Ney character models, one for each language.

Texts are read as lower-case letters and single spaces. Every language's model gives each
character a probability from the three before it; the language with the lowest cross-entropy
for each character wins. All models share sorted hash arrays of their character sequences, so
one lookup serves every language. A text is rejected when its cross-entropy is higher than
nearly all training texts of the winning language have.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrowtext import HashIndex, joined_words, map_text

ORDER = 4
DISCOUNT = 0.75
SAMPLE_ROWS = 2_000
UNSEEN = np.log(1 / 65_536)
KEPT_TEXTS = 0.995
UNKNOWN = "und"

_STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(x).isalpha() for x in range(0x110000)), bool, 0x110000)


def _characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters and spaces of all texts, and where each text starts and stops."""
    texts = [(x or "").lower() for x in column.to_pylist()]
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = np.concatenate(([False], _letters()[data], [False]))
    starts = np.flatnonzero(is_letter[1:] & ~is_letter[:-1])
    ends = np.flatnonzero(~is_letter[1:] & is_letter[:-1])
    bounds = np.concatenate(([0], np.cumsum([len(x) + 1 for x in texts], dtype=np.int64)))
    return joined_words(data, starts, ends, np.searchsorted(starts, bounds), ORDER - 1)


def _keys(joined: np.ndarray, at: np.ndarray, oldest: int, newest: int = 0) -> np.ndarray:
    """Hashes of the characters from ``oldest`` to ``newest`` places before each position."""
    keys = np.full(len(at), oldest - newest + 1, np.uint64)
    for back in range(oldest, newest - 1, -1):
        keys = keys * _STEP + joined[at - back].astype(np.uint64) + np.uint64(1)
    return keys


def _inside(begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the texts but their closing break, and each text's first one in them."""
    count = stop - begin - 1
    first = np.concatenate(([0], np.cumsum(count)))
    return np.arange(first[-1]) + np.repeat(begin - first[:-1], count), first


@dataclass
class LanguageModel:
    """For each order, the log probabilities of known sequences and the weights of contexts."""

    languages: list[str]
    sequences: list[tuple[HashIndex, np.ndarray]]
    contexts: list[tuple[HashIndex, np.ndarray]]
    sharpness: float = 1.0
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def entropy(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats for each character under each language, and the number of characters."""
        joined, begin, stop = _characters(column)
        at, first = _inside(begin, stop)
        total = np.zeros((len(at), len(self.languages)), np.float32)
        left = np.arange(len(at))
        for order in range(ORDER, 0, -1):
            index, chances = self.sequences[order - 1]
            found = index.find(_keys(joined, at[left], order - 1))
            hit = found >= 0
            total[left[hit]] += chances[found[hit]]
            left = left[~hit]
            index, weights = self.contexts[order - 1]
            found = index.find(_keys(joined, at[left], order - 1, 1))
            known = found >= 0
            total[left[known]] += weights[found[known]]
        total[left] += UNSEEN
        running = np.concatenate((np.zeros((1, total.shape[1])), np.cumsum(total, axis=0, dtype=np.float64)))
        count = np.diff(first)
        return -(running[first[1:]] - running[first[:-1]]) / np.maximum(count, 1)[:, None], count

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best language's number (-1 without letters), its probability, and rejection."""
        entropy, count = self.entropy(column)
        if not self.languages:
            return np.full(len(count), -1), np.zeros(len(count)), np.ones(len(count), bool)
        best = entropy.argmin(axis=1)
        lead = (entropy - entropy.min(axis=1, keepdims=True)) * count[:, None] * self.sharpness
        score = np.where(count > 0, 1 / np.exp(-np.minimum(lead, 50)).sum(axis=1), 0.0)
        rejected = (count == 0) | (entropy.min(axis=1) > self.limits[best])
        return np.where(count > 0, best, -1), score, rejected


def _kneser_ney(grams: np.ndarray, counts: np.ndarray, wanted: list[np.ndarray], contexts: list[np.ndarray]):
    """One language's log probabilities of ``wanted`` sequences and log weights of ``contexts``.

    ``grams`` holds the language's sequences of ORDER characters, oldest first.
    """
    hashed = lambda rows: _keys(rows.ravel(), np.arange(len(rows)) * rows.shape[1] + rows.shape[1] - 1, rows.shape[1] - 1)
    chances, weights, lower = [], [], None
    levels = [(grams, counts)]
    for _ in range(ORDER - 1):  # a shorter sequence counts once for each character before it
        levels.append(np.unique(levels[-1][0][:, 1:], axis=0, return_counts=True))
    for order, (rows, count) in enumerate(reversed(levels), 1):
        before = np.zeros(len(rows), np.uint64) if order == 1 else hashed(np.ascontiguousarray(rows[:, :-1]))
        context, at = np.unique(before, return_inverse=True)
        total, kinds = np.bincount(at, count), np.bincount(at)
        weight = DISCOUNT * kinds / total
        own, ahead = HashIndex(hashed(rows)), HashIndex(context)

        def chance(asked: np.ndarray, order=order, count=count, total=total, weight=weight, own=own, ahead=ahead, lower=lower):
            if order == 1:
                where = np.zeros(len(asked), np.int64)
                rest = np.full(len(asked), np.exp(UNSEEN))
            else:
                where = ahead.find(hashed(np.ascontiguousarray(asked[:, :-1])))
                rest = lower(np.ascontiguousarray(asked[:, 1:]))
            found = own.find(hashed(asked))
            seen = np.where(found >= 0, np.maximum(count[found] - DISCOUNT, 0) / total[where], 0.0)
            return np.where(where >= 0, seen + weight[where] * rest, rest)

        chances.append(np.log(chance(wanted[order - 1])))
        if order == 1:
            weights.append(np.log(weight))
        else:
            where = ahead.find(hashed(contexts[order - 1]))
            weights.append(np.where(where >= 0, np.log(weight[where]), 0.0))
        lower = chance
    return chances, weights


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from a bounded sample of documents: columns text and lang (not NULL).

    Spark counts the character sequences; their counts and one row of cross-entropies for
    each document reach the driver. An empty sample gives a model that knows no language.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        joined, begin, stop = _characters(batch.column("text"))
        at, first = _inside(begin, stop)
        names, lang = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        rows = np.stack([np.repeat(lang, np.diff(first)), *(joined[at - x] for x in range(ORDER - 1, -1, -1))], 1)
        packed = np.ascontiguousarray(rows.astype(np.uint32)).view(f"V{4 * (ORDER + 1)}").ravel()
        _, where, held = np.unique(packed, return_index=True, return_counts=True)
        rows = rows[where]
        arrays = [pa.array(names[rows[:, 0]], pa.string()), pa.array(list(rows[:, 1:].astype(np.int32)), pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(held)], ["lang", "gram", "n"])

    docs = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = map_text(docs, "text", count, "lang string, gram array<int>, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not counts.num_rows:
        return LanguageModel([], [(HashIndex(np.zeros(0, np.uint64)), np.zeros((0, 0)))] * ORDER,
                             [(HashIndex(np.zeros(0, np.uint64)), np.zeros((0, 0)))] * ORDER)
    lang = np.array(counts.column("lang").to_pylist())
    grams = counts.column("gram").combine_chunks().values.to_numpy().astype(np.uint32).reshape(-1, ORDER)
    number = counts.column("n").to_numpy()
    wanted = [np.unique(grams[:, ORDER - x :], axis=0) for x in range(1, ORDER + 1)]
    contexts = [np.zeros((1, 0), np.uint32)] + [np.unique(x[:, :-1], axis=0) for x in wanted[1:]]
    languages = sorted(set(lang.tolist()))
    parts = [_kneser_ney(grams[lang == x], number[lang == x], wanted, contexts) for x in languages]
    index = lambda rows: HashIndex(
        _keys(rows.ravel(), np.arange(len(rows)) * rows.shape[1] + rows.shape[1] - 1, rows.shape[1] - 1)
        if rows.shape[1]
        else np.zeros(1, np.uint64)
    )
    table = lambda which, order: np.stack([x[which][order] for x in parts], axis=1).astype(np.float32)
    model = LanguageModel(
        languages,
        [(index(rows), table(0, order)) for order, rows in enumerate(wanted)],
        [(index(rows), table(1, order)) for order, rows in enumerate(contexts)],
    )

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        entropy, length = model.entropy(batch.column("text"))
        rows = [pa.array(list(entropy), pa.list_(pa.float64())), pa.array(length), batch.column("lang")]
        return pa.RecordBatch.from_arrays(rows, ["entropy", "length", "lang"])

    seen = map_text(docs, "text", measure, "entropy array<double>, length long, lang string").where("length > 0").toArrow()
    entropy = seen.column("entropy").combine_chunks().values.to_numpy().reshape(seen.num_rows, -1)
    truth = np.searchsorted(languages, seen.column("lang").to_pylist())
    own = entropy[np.arange(len(truth)), truth]
    model.limits = np.array(
        [np.quantile(own[truth == x], KEPT_TEXTS) + 0.1 if (truth == x).any() else np.inf for x in range(len(languages))]
    )
    lead = (entropy - own[:, None]) * seen.column("length").to_numpy()[:, None]
    options = 2.0 ** np.arange(-8, 1)  # neighbouring characters depend on each other, so evidence is discounted
    cost = [np.log(np.exp(np.minimum(-lead * x, 50)).sum(axis=1)).mean() for x in options]
    model.sharpness = float(options[int(np.argmin(cost))])
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, lang_pred, score, rejected) for each document, over its whole text.

    ``lang_pred`` is the best language even when ``rejected`` says that the text resembles none;
    it is ``und`` for a NULL text or one without letters. ``score`` is its probability.
    """

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        best, score, rejected = model.predict(batch.column(1))
        names = np.array([*model.languages, UNKNOWN], object)[best]
        columns = [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)]
        return pa.RecordBatch.from_arrays(columns, [id_column, "lang_pred", "score", "rejected"])

    texts = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = texts.schema[0].dataType.simpleString()
    return map_text(texts, "text", predict, f"`{id_column}` {kind}, lang_pred string, score double, rejected boolean")
