"""Text probabilities against a plain model that keeps one dictionary for each context."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tessera.llm import ppm

WORDS = "river stone market window Été 市場 x a ab abc".split()


def padded(text: str | None) -> bytes:
    words = "".join(f"{x} " for x in (text or "").encode().lower().decode().split())
    return b"\n" * ppm.DEPTH + words.encode() + b"\n"


class PlainModel:
    def __init__(self, texts):
        self.followed = defaultdict(Counter)
        for text in map(padded, texts):
            for at in range(ppm.DEPTH, len(text)):
                for size in range(ppm.DEPTH + 1):
                    self.followed[text[at - size : at]][text[at]] += 1

    def score(self, text) -> float:
        text = padded(text)
        return sum(self.chance(text[at - ppm.DEPTH : at], text[at]) for at in range(ppm.DEPTH, len(text)))

    def chance(self, context: bytes, byte: int) -> float:
        """Log10 probability of ``byte``, escaping to shorter contexts without the bytes ruled out."""
        ruled_out, chance = set(), 0.0
        for size in range(ppm.DEPTH, -1, -1):
            counts = self.followed.get(context[ppm.DEPTH - size :], {})
            counts = {x: n for x, n in counts.items() if x not in ruled_out}
            if not counts:
                continue
            whole = sum(counts.values()) + len(counts)
            if byte in counts:
                return chance + math.log10(counts[byte] / whole)
            chance += math.log10(len(counts) / whole)
            ruled_out |= counts.keys()
        return chance - math.log10(256 - len(ruled_out))


@pytest.mark.parametrize("share", [ppm.LEAST_SHARE, 0.01])
def test_scores_equal_the_plain_model(spark, monkeypatch, share):
    monkeypatch.setattr(ppm, "LEAST_SHARE", share)  # with 0.01, most sequences are looked up
    monkeypatch.setattr(ppm, "LOOKED_UP_ROWS", 500)
    rng = random.Random(3)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    texts += [None, "", " \n", "zebra quartz", "zebra quartz", "a" * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    model = PlainModel(texts[:40] + texts[60:62])
    trained = docs.where("doc_id < 40 or doc_id in (60, 61)")
    found = {r.doc_id: r for r in ppm.score_texts(docs, trained).collect()}
    assert len(found) == len(texts)
    known = Counter(x for text in texts[:40] for x in text.encode().lower().decode().split())
    tokens = sum(known.values()) + 42
    for i, text in enumerate(texts):
        assert found[i].score == pytest.approx(model.score(text), rel=1e-6), text
        words = (text or "").encode().lower().decode().split()
        counts = [*(known[x] for x in words), 42]
        base = sum(math.log10((n + 1) / (tokens + len(known) + 2)) for n in counts)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(counts), tokens)
        assert found[i].n_known == sum(n > 0 for n in counts) and found[i].base_score == pytest.approx(base)
