"""The word-pair model against dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from salesmetrics.llm import language_model as lm


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]  # None is the end


class Plain:
    def __init__(self, texts):
        self.pairs = Counter((v, w) for t in texts for v, w in zip([None, *tokens(t)], tokens(t)))
        self.words = Counter(w for t in texts for w in tokens(t))
        self.before = Counter(w for _, w in self.pairs)
        self.off, self.less = (self.discounts(c.values()) for c in (self.pairs, self.before))

    @staticmethod
    def discounts(counts):
        n = Counter(counts)
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            off = [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]
            if min(off[1:]) > 0:
                return off
        return [0, 0.5, 1, 1.5]

    def single(self, w):
        if not self.pairs:
            return 1
        left = sum(self.less[min(n, 3)] for n in self.before.values()) / len(self.pairs)
        n = self.before[w]
        return (n - self.less[min(n, 3)]) / len(self.pairs) + left / (len(self.words) + 1)

    def chance(self, v, w):
        after = [n for (x, _), n in self.pairs.items() if x == v]
        if not after:
            return self.single(w)
        n = self.pairs[v, w]
        left = sum(self.off[min(m, 3)] for m in after)
        return (n - self.off[min(n, 3)] + left * self.single(w)) / sum(after)

    def row(self, text):
        base = lambda w: (self.words[w] + 0.5) / (self.words.total() + 0.5 * (len(self.words) + 1))
        words = tokens(text)
        known = sum(w in self.words for w in words)
        score = sum(math.log10(self.chance(v, w)) for v, w in zip([None, *words], words))
        return [len(words), known, sum(math.log10(base(w)) for w in words), score, 10 ** (-score / len(words))]


def texts(seed, n):
    rng = random.Random(seed)
    words = ["the", "The", "a", "é", "x1", *[f"w{i}" for i in range(30)]]
    return [" ".join(rng.choice(words[: rng.randrange(1, 35)]) for _ in range(rng.randrange(25))) for _ in range(n)]


@pytest.mark.parametrize("part_bytes", [1 << 20, 1 << 14])
def test_scores_equal_dictionaries(documents, monkeypatch, part_bytes):
    monkeypatch.setattr(lm, "PART_BYTES", part_bytes)
    monkeypatch.setattr(lm, "HELD", 300)
    train = [*texts(1, 80), None, "", " \n", "again and again", "again and again", "long " * 30_000]
    other = [*texts(2, 20), None, "", "never seen before", "the never the", "again " * 5_000]
    plain = Plain(train)
    model = lm.train_pairs(documents(train).repartition(3))
    assert (model.tokens, model.words) == (plain.words.total(), len(plain.words))
    found = sorted(lm.score_texts(documents(train + other), model).collect())
    for row, text in zip(found, train + other, strict=True):
        assert list(row)[1:] == pytest.approx(plain.row(text), rel=1e-6)


def test_chances_add_up_to_one():
    plain = Plain(texts(4, 60))
    for v in (None, "the", "w7", "never seen"):
        assert sum(plain.chance(v, w) for w in [*plain.words, "unknown"]) == pytest.approx(1)


def test_without_training_texts(documents):
    model = lm.train_pairs(documents(["x"]).where("false"))
    assert [list(r)[1:] for r in lm.score_texts(documents(["a b", None]), model).collect()] == [[3, 0, 0, 0, 1], [1, 0, 0, 0, 1]]
    assert lm.score_texts(documents(["x"]).where("false"), model).collect() == []
