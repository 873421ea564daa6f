"""Toxic spans by a linear-chain conditional random field over the words of a text.

Documents are labelled, words are not. Words that occur in many toxic documents and in hardly
any other become the labelled tokens; the field then learns from windows of text around them
and from clean text which word forms, beginnings and neighbours mark a toxic span.
Forward-backward gives every word its marginal probability; runs of likely words are the
offending spans, and the strongest one, calibrated on labelled documents, is the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrowtext import Words, map_text, mix, span_hashes, utf8, words
from tessera.sources.storage import materialize

SAMPLE_ROWS = 12_000
BEGINNINGS = (4, 5, 6)
FEATURES = 1 << 20
LEAST_DOCUMENTS = 6
LEAST_SHARE = 0.02
LEAST_RATIO = 25.0
AROUND = 8
CLEAN_WINDOWS = 1
MOST_WINDOWS = 150_000
TRAINED_TOGETHER = 10_000
STEPS = 100
SEGMENT = 512
OVERLAP = 64
SPAN_LEVEL = 0.5
LIMIT = 25.0


def features(found: Words) -> np.ndarray:
    """For each word, the numbers of its form without end marks and of its first bytes."""
    if not len(found.starts):
        return np.zeros((0, 1 + len(BEGINNINGS)), np.int64)
    data, starts, ends = found.data, found.starts, found.ends
    is_mark = np.isin(data, np.frombuffer(b".,;:!?\"')(#*$%&", np.uint8))
    for _ in range(3):
        ends = np.where((ends - starts > 1) & is_mark[ends - 1], ends - 1, ends)
        starts = np.where((ends - starts > 1) & is_mark[starts], starts + 1, starts)
    keys = [span_hashes(data, starts, ends)]
    begun = np.zeros(len(starts), np.uint64)
    for place in range(max(BEGINNINGS)):
        at = starts + place
        byte = data[np.minimum(at, len(data) - 1)].astype(np.uint64) * (at < ends)
        begun = begun | (byte << np.uint64(8 * place))
        if place + 1 in BEGINNINGS:
            keys.append(mix(begun + np.uint64((place + 1) << 56)))
    return (np.array(keys).T >> np.uint64(64 - 20)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Feature weights, log transition weights [from, to] and the score's calibration."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    level: float = 0.0

    def odds(self, found: Words) -> np.ndarray:
        """Log odds of each word's marginal probability of being toxic.

        The words of all documents form one chain that starts anew at each document. It is cut
        into overlapping segments that are worked through side by side; a message forgets
        where it began long before the overlap ends.
        """
        count = len(found.starts)
        if not count:
            return np.zeros(0)
        lift = np.exp(np.clip(self.weights[features(found)].sum(axis=1) + self.weights[-1], -LIMIT, LIMIT))
        opens = np.zeros(count + 1, bool)
        opens[found.first[found.first <= count]] = True
        (oo, ot), (to, tt) = np.exp(self.moves)
        at = np.arange(0, count, SEGMENT)[None, :] + np.arange(-OVERLAP, SEGMENT + OVERLAP)[:, None]
        inside = np.clip(at, 0, count - 1)
        lift_at = lift[inside]
        begins, stops = opens[inside] | (at <= 0), opens[inside + 1] | (at >= count - 1)
        ahead = np.empty_like(lift_at)
        message = np.ones(at.shape[1])
        for step in range(len(at)):
            moved = (message * tt + ot) / (message * to + oo)
            message = lift_at[step] * np.where(begins[step], 1.0, moved)
            ahead[step] = message
        message = np.ones(at.shape[1])
        for step in range(len(at) - 1, -1, -1):
            message = np.where(stops[step], 1.0, message)
            ahead[step] *= message
            coming = lift_at[step] * message
            message = (tt * coming + to) / (ot * coming + oo)
        own = ahead[OVERLAP : OVERLAP + SEGMENT].T.ravel()[:count]
        return np.log(own)

    def strongest(self, found: Words, odds: np.ndarray) -> np.ndarray:
        """The highest log odds in each document; no words count as none toxic."""
        best = np.full(len(found.first) - 1, -LIMIT)
        np.maximum.at(best, found.document, np.clip(odds, -LIMIT, LIMIT))
        return best

    def score(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * strongest + self.level, -30, 30)))


def _train(places: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Maximum likelihood of labelled windows (window, word, feature) by Adam.

    Every step goes over all windows, ``TRAINED_TOGETHER`` at a time to bound its memory.
    Words are labelled 1 or 0; -1 fills up the windows of short documents, at their end.
    """
    windows, length, _ = places.shape
    weights, moves = np.zeros(FEATURES + 1), np.zeros((2, 2))
    is_used = np.zeros(FEATURES, bool)
    is_used[places] = True
    used = np.flatnonzero(is_used)
    number = np.cumsum(is_used, dtype=np.int32) - np.int32(1)
    own = np.zeros(len(used) + 4)  # the used features' weights, the bias and three moves
    mean, square = np.zeros_like(own), np.zeros_like(own)
    pairs = [(0, 1), (1, 0), (1, 1)]

    def excess_of(at: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """How much more of each feature and move the field expects than these windows hold."""
        seen = [((toxic[:, :-1] == a) & (toxic[:, 1:] == b)).sum() for a, b in pairs]
        lift = np.exp(np.clip(own[at].sum(axis=2) + own[-4], -LIMIT, LIMIT))
        (oo, ot), (to, tt) = np.exp([[0.0, own[-3]], [own[-2], own[-1]]])
        real = toxic >= 0
        ahead, back = np.empty_like(lift), np.ones_like(lift)
        ahead[:, 0] = lift[:, 0]
        for k in range(1, length):
            ahead[:, k] = lift[:, k] * (ahead[:, k - 1] * tt + ot) / (ahead[:, k - 1] * to + oo)
        for k in range(length - 2, -1, -1):
            coming = lift[:, k + 1] * back[:, k + 1]
            back[:, k] = np.where(real[:, k + 1], (tt * coming + to) / (ot * coming + oo), 1.0)
        chance = ahead * back / (1 + ahead * back)
        coming = lift[:, 1:] * back[:, 1:]
        joint = [oo + 0 * coming, ot * coming, to * ahead[:, :-1], tt * ahead[:, :-1] * coming]
        total = sum(joint)
        expected = [(x / total)[real[:, 1:]].sum() for x in joint[1:]]
        excess = np.where(real, chance - toxic, 0.0).ravel()
        gradient = np.bincount(at.ravel(), np.repeat(excess, at.shape[2]), len(own))
        gradient[-4:] = [excess.sum(), *(e - s for e, s in zip(expected, seen, strict=True))]
        return gradient

    parts = [slice(x, x + TRAINED_TOGETHER) for x in range(0, windows, TRAINED_TOGETHER)]
    for step in range(1, STEPS + 1):
        gradient = sum(excess_of(number[places[x]], toxic[x]) for x in parts) / windows + 1e-6 * own
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        own -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[used], weights[-1] = own[:-4], own[-4]
    moves[0, 1], moves[1] = own[-3], own[-2:]
    return ToxicityModel(weights.astype(np.float32), moves)


def _telling(docs: DataFrame) -> np.ndarray:
    """Features that mark toxic documents, from how many documents of each kind hold them."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column("text"), lower=True)
        places = features(found)
        owner = np.repeat(found.document, places.shape[1])
        held = np.unique(owner * FEATURES + places.ravel())
        feature, toxic = held % FEATURES, batch.column("toxic").to_numpy()[held // FEATURES]
        feature, at = np.unique(feature, return_inverse=True)
        bad = np.bincount(at, toxic, len(feature)).astype(np.int64)
        every = np.bincount(at, minlength=len(feature))
        return pa.RecordBatch.from_arrays(
            [pa.array(feature), pa.array(bad), pa.array(every - bad)], ["feature", "bad", "clean"]
        )

    totals = docs.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_bad, n_clean = (max(1, x or 0) for x in totals)
    counts = map_text(docs, "text", count, "feature long, bad long, clean long")
    counts = counts.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean"))
    ratio = (F.col("bad") / n_bad) / ((F.col("clean") + 0.5) / n_clean)
    # In a small sample a few documents are many; a single one never tells.
    least = max(2, min(LEAST_DOCUMENTS, round(LEAST_SHARE * n_bad)))
    found = counts.where((F.col("bad") >= least) & (ratio >= LEAST_RATIO))
    return found.select("feature").toArrow().column(0).to_numpy()


def fit_toxicity_model(docs: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of labelled documents: columns text and toxic (0 or 1).

    What reaches the driver is bounded by the sample: the features that mark toxic documents,
    short windows of feature numbers, and one number for each document. All windows are learned
    from; only if very long documents give more than ``MOST_WINDOWS`` with marked words, or
    without, an even share of that kind is chosen by a hash of text and position.
    Without documents of both kinds no word is toxic and every text scores low.
    """
    docs = docs.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("long").alias("toxic"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    telling = np.zeros(FEATURES, bool)
    telling[_telling(docs)] = True
    if not telling.any():
        weights = np.zeros(FEATURES + 1, np.float32)
        weights[-1] = -LIMIT
        return ToxicityModel(weights, np.zeros((2, 2)))
    length = 2 * AROUND + 1

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column("text"), lower=True)
        places = features(found)
        bad = batch.column("toxic").to_numpy()[found.document] == 1
        marked = bad & telling[places].any(axis=1)
        spread = np.linspace(0, 1, CLEAN_WINDOWS + 2)[1:-1]
        clean = (found.first[:-1, None] + found.counts[:, None] * spread).astype(np.int64)[found.counts > 0].ravel()
        middle = np.concatenate((np.flatnonzero(marked), clean))
        owner = np.searchsorted(found.first, middle, side="right") - 1
        start = np.minimum(middle - AROUND, found.first[owner + 1] - length)
        start = np.unique(np.maximum(start, found.first[owner]))
        owner = np.searchsorted(found.first, start, side="right") - 1
        text = batch.column("text_hash").to_numpy()[owner].view(np.uint64)
        place = mix(text ^ mix((start - found.first[owner] + 1).astype(np.uint64))) >> np.uint64(2)
        at = start[:, None] + np.arange(length)
        real = at < found.first[owner + 1][:, None]
        at = np.where(real, at, start[:, None])
        kinds = np.where(real, marked[at], -1)
        rows = np.concatenate((places[at].reshape(len(at), -1), kinds), axis=1).astype(np.int32)
        columns = [pa.array(list(rows), pa.list_(pa.int32())), pa.array((kinds == 1).any(axis=1))]
        columns.append(pa.array(place.view(np.int64)))
        return pa.RecordBatch.from_arrays(columns, ["window", "marked", "place"])

    found = map_text(docs, "text", cut, "window array<int>, marked boolean, place long")
    found = materialize(found, "toxicity-windows")
    sizes = {x.marked: x["count"] for x in found.groupBy("marked").count().collect()}
    below = {x: int(min(1.0, MOST_WINDOWS / max(1, sizes.get(x, 0))) * (1 << 62)) for x in (True, False)}
    chosen = F.col("place") < F.when(F.col("marked"), F.lit(below[True])).otherwise(F.lit(below[False]))
    table = found.where(chosen).select("place", "window").toArrow()
    rows = table.column("window").combine_chunks().values.to_numpy().reshape(table.num_rows, -1)
    rows = rows[np.argsort(table.column("place").to_numpy(), kind="stable")]
    model = _train(rows[:, :-length].reshape(len(rows), length, -1), rows[:, -length:])

    def strongest(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column("text"), lower=True)
        best = model.strongest(found, model.odds(found))
        return pa.RecordBatch.from_arrays([pa.array(best), batch.column("toxic")], ["best", "toxic"])

    table = map_text(docs, "text", strongest, "best double, toxic long").toArrow()
    best, toxic = (table.column(x).to_numpy() for x in ("best", "toxic"))
    line = np.zeros(2)
    inputs = np.stack((best, np.ones(len(best))), axis=1)
    for _ in range(25):  # logistic regression by Newton's steps, with a weak pull to zero
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag([1.0, 0.01])
        line += np.linalg.solve(curve, inputs.T @ (toxic - chance) - np.array([1.0, 0.01]) * line)
    model.slope, model.level = float(max(line[0], 0)), float(line[1])
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_spans: bool = True,
) -> DataFrame:
    """(id, score, spans) for each document, over its whole text.

    ``spans`` are the offending runs of words as (start, stop) offsets in the text's UTF-8
    bytes. NULL and empty texts have no spans and the lowest score; ids are passed through.
    """

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column(1), lower=True)
        odds = model.odds(found)
        columns = [batch.column(0), pa.array(model.score(model.strongest(found, odds)))]
        if with_spans:
            hit = np.flatnonzero(odds >= np.log(SPAN_LEVEL / (1 - SPAN_LEVEL)))
            owner = found.document[hit]
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(hit) > 1) | (np.diff(owner) > 0)
            last = np.concatenate((np.flatnonzero(new)[1:], [len(hit)])) - 1 if len(hit) else hit
            owner, base = owner[new], utf8(batch.column(1))[1]
            edges = [found.starts[hit[new]] - base[owner], found.ends[hit[last]] - base[owner]]
            spans = pa.StructArray.from_arrays([pa.array(x) for x in edges], ["start", "stop"])
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(first, spans))
        return pa.RecordBatch.from_arrays(columns, names)

    names = [id_column, "score"] + ["spans"] * with_spans
    texts = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = texts.schema[0].dataType.simpleString()
    spans = ", spans array<struct<start: long, stop: long>>" * with_spans
    return map_text(texts, "text", score, f"`{id_column}` {kind}, score double{spans}")


def keep_civil(docs: DataFrame, model: ToxicityModel, most: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``most``."""

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column(text_column), lower=True)
        return batch.filter(pa.array(model.score(model.strongest(found, model.odds(found))) < most))

    return map_text(docs, text_column, keep, docs.schema)
