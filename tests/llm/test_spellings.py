"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from salesmetrics.llm.spellings import Acceptor, spelling_variants, vocabulary


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=5):
    form, near = {}, {}
    for word in counts:
        others = [x for x in counts if one_edit(word, x)]
        near[word] = len(others)
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, near[word], counts.get(form[word])))
    return rows


def test_variants_equal_a_comparison_of_every_two_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(400)}
    counts = {w: rng.choice([1, 2, 5, 9, 10, 25, 60, 300]) for w in words}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == expected(counts)
    assert found.count() == len(counts)


def test_words_of_texts(spark):
    letters = "x" * 30_000  # a very long word
    texts = ["Straße STRASSE straße", None, "", "12 34", "Straße" + chr(0x1F600) + "straße straße", *[letters] * 5, *["abcdefł"] * 5]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 6)
    want = {w: n for w, n in counts.items() if n >= 5}
    assert {r["word"]: r["n"] for r in vocabulary(docs).collect()} == want
    assert {r["word"] for r in spelling_variants(vocabulary(docs)).collect()} == set(want)


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_equal_continuations_share_a_state():
    acceptor = Acceptor()
    start = acceptor.initial(["bad", "bed", "sad", "sed"])
    assert acceptor.initial(["ad", "ed"]) == acceptor.ways[start]["b"] == acceptor.ways[start]["s"]
    assert len(acceptor.ways) == 4
