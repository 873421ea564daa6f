"""Prediction by partial matching: the probability of a text under a byte-context trie.

The trie holds, for every context of up to ``DEPTH`` bytes, how often each byte followed it in
the training texts. A text is coded byte by byte from the longest context that is known. If the
byte never followed there, the coder escapes to the next shorter context, at a price estimated
from how many different bytes have followed (method C), and the bytes already ruled out are
excluded from the shorter context's counts.

The model is the whole trie of all training text and grows with it. Each task receives the
probabilities of the sequences that make up at least ``LEAST_SHARE`` of the text, at most
``1 / LEAST_SHARE`` however large the corpus is. All other sequences of the texts are looked up
once each: they meet the stored counts in a shuffle by the newest ``SHORT`` bytes of context, as
the counts of every longer context with that ending are then in one place, and those of the
shorter ones are few. Only distinct sequences take part, of which an ending has a bounded number
however often it occurs. Their probabilities are then joined with the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrowtext import HashIndex, Words, joined_words, slices, sums, words
from tessera.sources.storage import materialize

DEPTH = 5
LEAST_SHARE = 2e-7
FREQUENT_SHARE = 1e-6
GATHERED_KEYS = 2_000_000
LOOKED_UP_ROWS = 1_000_000
SHORT = 3


def _low(keys: np.ndarray, characters: int) -> np.ndarray:
    return keys & np.uint64((1 << (8 * characters)) - 1)


def _sequences(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the joined words with the ``DEPTH`` bytes before it, newest lowest.

    Also returns each document's first position. Every document starts afresh after line
    breaks and ends with one.
    """
    joined, begin, stop = joined_words(found.data, found.starts, found.ends, found.first, DEPTH)
    first = np.concatenate(([0], np.cumsum(stop - begin)))
    at = np.arange(first[-1]) + np.repeat(begin - first[:-1], stop - begin)
    keys = np.zeros(len(joined), np.uint64)
    wide = joined.astype(np.uint64)
    for back in range(DEPTH + 1):
        keys[back:] |= wide[: len(wide) - back] << np.uint64(8 * back)
    return keys[at], first


class _Tally:
    """Counts of 64-bit keys; equal keys of different parts are merged on demand."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        if counts is None:
            keys, counts = np.unique(keys, return_counts=True)
        self.parts.append((keys, counts))
        self.held += len(keys)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys = np.concatenate([x[0] for x in self.parts])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
        counts = np.add.reduceat(np.concatenate([x[1] for x in self.parts])[order], first) if len(keys) else order
        self.parts, self.held = [(keys[first], counts)], len(first)
        return self.parts[0]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts: kind 0 for words, kind 1 for byte sequences, of one task's texts."""
    tallies, full = [_Tally(), _Tally()], False

    def flush() -> Iterator[pa.RecordBatch]:
        for kind, tally in enumerate(tallies):
            keys, counts = tally.merged()
            tallies[kind] = _Tally()
            columns = [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "key", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            found = words(part.column("text"), lower=True)
            for tally, keys in zip(tallies, (found.hashes(), _sequences(found)[0]), strict=True):
                tally.add(keys)
                if tally.held > GATHERED_KEYS:
                    tally.merged()
                    full |= tally.held > GATHERED_KEYS // 2
            if full:
                yield from flush()
                full = False
    yield from flush()


@dataclass
class _Level:
    """The trie at one depth. ``plain``: log probabilities of its sequences in their context;
    ``counts``: log counts; ``escape``: log escape probability of each context; ``below`` and
    ``below_escape``: log total and log escape probability of the next shorter context once
    the bytes seen in this one are excluded."""

    sequences: HashIndex
    plain: np.ndarray
    counts: np.ndarray
    contexts: HashIndex
    escape: np.ndarray
    below: np.ndarray
    below_escape: np.ndarray


class Trie:
    """Escape estimates and exclusions for counted byte sequences of 1 to ``DEPTH + 1`` bytes.

    ``totals`` holds, for each length, the contexts and how many bytes followed them in all,
    those of pruned sequences included.
    """

    def __init__(
        self,
        sequences: list[np.ndarray],
        counts: list[np.ndarray],
        totals: list[tuple[np.ndarray, np.ndarray]],
    ):
        self.levels: list[_Level] = []
        shorter = None
        with np.errstate(divide="ignore", invalid="ignore"):
            for depth, (keys, count, (followed, number)) in enumerate(zip(sequences, counts, totals, strict=True)):
                context, at = np.unique(keys >> np.uint64(8), return_inverse=True)
                kinds = np.bincount(at, minlength=len(context))
                total = number[HashIndex(followed).find(context)]
                pruned = total - np.bincount(at, count, len(context))
                below = np.zeros(len(context))
                below_escape = np.zeros(len(context))
                if shorter is not None:
                    index, held, parents, all_total, all_kinds, all_pruned = shorter
                    excluded = np.bincount(at, held[index.find(_low(keys, depth))], len(context))
                    parent = parents.find(_low(context, depth - 1))
                    rest = all_kinds[parent] - kinds
                    below = all_total[parent] - excluded + rest
                    rest = rest + all_pruned[parent]
                    below_escape = np.where(rest > 0, np.log(rest / below), 0.0)
                index, parents = HashIndex(keys), HashIndex(context)
                plain = np.log(count / (total + kinds)[at])
                escape = np.log((kinds + pruned) / (total + kinds))
                self.levels.append(_Level(index, plain, np.log(count), parents, escape, np.log(below), below_escape))
                shorter = index, count, parents, total, kinds, pruned
        root = len(sequences[0]) if sequences else 0
        self.unseen = -np.log(max(1, 256 - root))

    def log_chances(self, keys: np.ndarray) -> np.ndarray:
        """The natural log probability of each sequence's newest byte after the bytes before it."""
        chance = np.zeros(len(keys))
        left = np.arange(len(keys))
        escaped = np.full(len(keys), -1)  # the context just escaped from, one level up
        for depth in range(len(self.levels) - 1, -1, -1):
            level, asked = self.levels[depth], _low(keys[left], depth + 1)
            found = level.sequences.find(asked)
            hit, fresh = found >= 0, escaped < 0
            plain = hit & fresh
            chance[left[plain]] += level.plain[found[plain]]
            if depth + 1 < len(self.levels):
                above = self.levels[depth + 1]
                narrowed = hit & ~fresh
                chance[left[narrowed]] += level.counts[found[narrowed]] - above.below[escaped[narrowed]]
                missed = ~hit & ~fresh
                chance[left[missed]] += above.below_escape[escaped[missed]]
            left, asked, fresh = left[~hit], asked[~hit], fresh[~hit]
            escaped = level.contexts.find(asked >> np.uint64(8))
            new = fresh & (escaped >= 0)
            chance[left[new]] += level.escape[escaped[new]]
        chance[left] += self.unseen
        return chance


def _whole_trie(short: tuple[np.ndarray, np.ndarray], keys: np.ndarray, counts: np.ndarray) -> Trie:
    """The unpruned trie: up to ``SHORT`` bytes from ``short``, longer sequences from ``keys``."""
    sequences, numbers, totals = [], [], []
    for size in range(1, DEPTH + 2):
        held, number = short if size <= SHORT else (keys, counts)
        sequence, at = np.unique(_low(held, size), return_inverse=True)
        number = np.bincount(at, number, len(sequence)).astype(np.int64)
        context, at = np.unique(sequence >> np.uint64(8), return_inverse=True)
        sequences.append(sequence)
        numbers.append(number)
        totals.append((context, np.bincount(at, number, len(context)).astype(np.int64)))
    return Trie(sequences, numbers, totals)


def _looked_up(
    batches: Iterable[pa.RecordBatch], short: tuple[np.ndarray, np.ndarray], limit: int
) -> Iterator[pa.RecordBatch]:
    """The log10 probability of each sequence asked for.

    The columns are ending, asked (0 or 1), key and n, sorted by ending and asked. So trained
    sequences come before everything that is asked about contexts with their ending, and only
    those of the last ending are still needed when the next ``limit`` rows are read.
    """

    def answers(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, list[pa.RecordBatch]]:
        table = pa.Table.from_batches(parts).combine_chunks()
        ending, asked, key, n = (x.to_numpy() for x in table.columns)
        trained, key = asked == 0, key.astype(np.uint64)
        wanted, chance = key[~trained], np.zeros(0)
        if len(wanted):
            chance = _whole_trie(short, key[trained], n[trained]).log_chances(wanted) / np.log(10)
        rest = table.filter(pa.array(trained & (ending == ending[-1]))).combine_chunks().to_batches()
        return pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(chance)], ["key", "chance"]), rest

    parts, fresh = [], 0
    for batch in batches:
        if batch.num_rows:
            parts.append(batch)
            fresh += batch.num_rows
        if fresh >= limit:
            found, parts = answers(parts)
            fresh = 0
            yield found
    if fresh:
        yield answers(parts)[0]


def score_texts(docs: DataFrame, trained: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts with models of all ``trained`` texts; one row for each row of ``docs``.

    A-Z are lower-cased and a text is its words and one end mark; NULL texts are empty.
    Columns: the id, n_tokens (words and end), n_known (those among the training tokens),
    train_tokens, base_score (log10 probability by word frequencies, one added to every count)
    and score (log10 probability by partial matching). Without training texts nothing is known
    and every byte is equally likely.

    Counts of the most frequent words, at most ``1 / FREQUENT_SHARE``, go to every task; the
    other words of each text are joined with the full table of counts. So are byte sequences.
    """
    texts = trained.select(F.col(text_column).cast("string").alias("text"))
    n_texts = texts.count()
    counts = texts.mapInArrow(_counted, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "text-counts")
    word_counts = counts.where("kind = 0").select("key", "n")
    n_words, n_distinct = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_tokens, n_distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    share = np.log10(n_tokens + n_distinct + 1)

    frequent = word_counts.where(F.col("n") >= max(2, int(FREQUENT_SHARE * n_words))).toArrow()
    sequences = counts.where("kind = 1").select("key", "n")
    n_bytes = sequences.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = LEAST_SHARE * n_bytes
    contexts = sequences.groupBy(F.shiftrightunsigned("key", 8).alias("key"))
    contexts = contexts.agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).where(F.col("n") >= least)
    # No more than 256 ** SHORT rows, and far fewer in any text.
    endings = sequences.groupBy(F.col("key").bitwiseAND((1 << 8 * SHORT) - 1).alias("key")).agg(F.sum("n").alias("n"))

    def columns(counted: DataFrame) -> list[np.ndarray]:
        key, *numbers = (x.to_numpy() for x in counted.toArrow().columns)
        return [key.astype(np.uint64), *numbers]

    key, n = columns(sequences.where(F.col("n") >= least))
    context, total, kinds = columns(contexts)
    at = HashIndex(context).find(key >> np.uint64(8))
    common = HashIndex(key), np.log10(n / (total + kinds)[at])
    short = docs.sparkSession.sparkContext.broadcast(tuple(columns(endings)))
    known = HashIndex(frequent.column("key").to_numpy().view(np.uint64)), frequent.column("n").to_numpy()
    model = docs.sparkSession.sparkContext.broadcast((common, known))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common, chances), (index, often) = model.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part.column("text"), lower=True)
                keys, first = _sequences(found)
                place = common.find(keys)
                stored = place >= 0
                chance = np.zeros(len(keys))
                chance[stored] = chances[place[stored]]
                asked = np.concatenate(([0], np.cumsum(~stored)))[first].astype(np.int32)
                hashes = found.hashes()
                place = index.find(hashes)
                seen = place >= 0
                base = np.zeros(len(hashes))
                base[seen] = np.log10(often[place[seen]] + 1)
                rare = np.concatenate(([0], np.cumsum(~seen)))[found.first].astype(np.int32)
                columns = [
                    pa.array(row + np.arange(part.num_rows)),
                    part.column(0),
                    pa.array(found.counts + 1),
                    pa.array(sums(seen.astype(np.int64), found.first) + (n_texts > 0)),
                    pa.array(sums(base, found.first) + np.log10(n_texts + 1) - (found.counts + 1) * share),
                    pa.array(sums(chance, first)),
                    pa.ListArray.from_arrays(rare, hashes[~seen].view(np.int64)),
                    pa.ListArray.from_arrays(asked, keys[~stored].view(np.int64)),
                ]
                row += part.num_rows
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row", "id", "n_tokens", "n_known", "base_score", "score", "rare", "asked"]
    asked = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = asked.schema[0].dataType.simpleString()
    schema = f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double"
    schema += ", rare array<long>, asked array<long>"
    scored = materialize(asked.mapInArrow(score, schema), "text-scores")
    more = scored.select("row", F.explode("rare").alias("key")).join(word_counts, "key")
    gain = F.log10(F.col("n") + 1).alias("gain")
    more = more.select("row", F.lit(1).alias("found"), gain, F.lit(0.0).alias("chance"))

    ending = F.shiftrightunsigned("key", 8).bitwiseAND((1 << 8 * SHORT) - 1).alias("ending")
    asked = scored.select("row", F.explode("asked").alias("key"))
    trained_rows = sequences.select(ending, F.lit(0).alias("asked"), "key", "n")
    asked_rows = asked.select("key").distinct().select(ending, F.lit(1).alias("asked"), "key", F.lit(0).cast("long").alias("n"))
    together = trained_rows.unionByName(asked_rows).repartition("ending").sortWithinPartitions("ending", "asked")
    limit = LOOKED_UP_ROWS
    chances = together.mapInArrow(lambda batches: _looked_up(batches, short.value, limit), "key long, chance double")
    looked_up = asked.join(chances, "key")
    more = more.unionByName(looked_up.select("row", F.lit(0).alias("found"), F.lit(0.0).alias("gain"), "chance"))
    more = more.groupBy("row").agg(*(F.sum(x).alias(x) for x in ("found", "gain", "chance")))
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("chance", F.lit(0.0))).alias("score"),
    )
