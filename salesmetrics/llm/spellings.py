"""Spelling variants of a corpus's words, found by finite-state composition.

The vocabulary is a minimal acceptor. Composed with a transducer that makes
exactly one edit, and with the acceptor again, it accepts the pairs of words
that are one edit apart.

Two such words have the same first half, or the same last half, so each half is
an initial state of its own and the pairs behind it are enumerated apart from
all others. Initial states are dealt over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.session import checkpoint_root

# Maximal runs of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
ROWS_PER_BATCH = 20_000


class Acceptor:
    """Minimal acceptor: equal sets of continuations are one state, whatever leads there."""

    def __init__(self) -> None:
        self.ways: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}

    def _state(self, ways: dict[str, int], final: bool) -> int:
        key = (final, *ways.items())
        if key not in self._known:
            self._known[key] = len(self.ways)
            self.ways.append(ways)
            self.final.append(final)
        return self._known[key]

    def initial(self, strings: Iterable[str]) -> int:
        """The state from which exactly ``strings``, given in order, are accepted."""
        path, last = [[{}, False]], ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._state(*path.pop())
                path[-1][0][last[len(path) - 1]] = state

        for string in strings:
            same = len(commonprefix([last, string]))
            close(same)
            path.extend([{}, False] for _ in string[same:])
            path[-1][1] = True
            last = string
        close(0)
        return self._state(*path[0])

    def one_edit_apart(self, short: int, long: int) -> Iterator[tuple[str, str]]:
        """Pairs accepted by acceptor, one edit, acceptor; each pair once.

        Either both are accepted from ``short`` and differ in one character, the
        smaller first, or the second is accepted from ``long`` and has one more. Of
        equal characters in a row the last one counts as added.
        """
        # (state of the first, state of the second, what they have read, character just added)
        before = [(short, short, "", "")]
        edited: list[tuple[int, int, str, str, str]] = []
        while before:
            a, _, read, _ = before.pop()
            ways = sorted(self.ways[a].items())
            for i, (c, to) in enumerate(ways):
                before.append((to, to, read + c, ""))
                edited.extend((to, other, read + c, read + d, "") for d, other in ways[i + 1 :])
        before = [(short, long, "", "")]
        while before:
            a, b, read, _ = before.pop()
            for c, to in self.ways[b].items():
                edited.append((a, to, read, read + c, c))
                if c in self.ways[a]:
                    before.append((self.ways[a][c], to, read + c, ""))
        while edited:
            a, b, first, second, added = edited.pop()
            if self.final[a] and self.final[b]:
                yield first, second
            for c in self.ways[a].keys() & self.ways[b].keys():
                if c != added:
                    edited.append((self.ways[a][c], self.ways[b][c], first + c, second + c, ""))


def vocabulary(docs: DataFrame, min_length: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n): runs of letters, A-Z lower-cased, that are long and frequent enough. A null text has none."""
    runs = F.regexp_extract_all(F.translate(text_col, ascii_uppercase, ascii_lowercase), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).where(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two of ``words`` (word, n) that are one edit apart, both ways round."""
    length = F.length("word")

    def halves(longer: int) -> list:
        """Initial states where a word meets words of its length, or of one less."""
        size = length - longer
        head = F.floor(size / 2).cast("int")
        return [
            F.struct(
                size.alias("size"),
                F.lit(same_head).alias("same_head"),
                (F.substr("word", F.lit(1), head) if same_head else F.substr("word", head + 1 + longer)).alias("half"),
                (F.substr("word", head + 1) if same_head else F.substr("word", F.lit(1), head + longer)).alias("rest"),
                F.lit(bool(longer)).alias("longer"),
            )
            for same_head in (True, False)
        ]

    states = words.select("n", F.explode(F.array(*halves(0), *halves(1))).alias("at")).select("at.*", "n").where("size > 0")
    keys = ["size", "same_head", "half"]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor, found = Acceptor(), []
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for (_, same_head, half), group in groupby(rows, key=lambda row: row[:3]):
            short, long = {}, {}
            for *_, rest, longer, n in group:
                (long if longer else short)[rest] = n
            if not short:
                continue
            for a, b in acceptor.one_edit_apart(acceptor.initial(short), acceptor.initial(long)):
                if not same_head and b.startswith(a):
                    continue  # they have the same first half too
                (x, n), (y, m) = ((half + r if same_head else r + half, short.get(r) or long.get(r)) for r in (a, b))
                found += [(x, y, m), (y, x, n)]
            if len(found) >= ROWS_PER_BATCH:
                yield pa.record_batch(list(zip(*found)), names=["word", "near", "near_n"])
                found = []
        if found:
            yield pa.record_batch(list(zip(*found)), names=["word", "near", "near_n"])

    dealt = states.repartition(*keys).sortWithinPartitions(*keys, "longer", "rest")
    return dealt.mapInArrow(compose, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each of ``forms`` (word, form) ends; every round doubles the distance followed."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.join(links.select(F.col("word").alias("root"), F.col("root").alias("further")), "root", "left").checkpoint()
        if not further.where("further is not null").head(1):
            return links
        links = further.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per word: word, form, root, n, ``n_near`` and ``form_n``.

    ``words`` has distinct words and their counts, as from ``vocabulary``. A word's
    form is the most frequent word one edit away (of equally frequent ones the
    first), if it is at least ``ratio`` times as frequent; ``ratio`` is over 1.
    ``root`` is where the forms lead, or the word itself. No words give no rows.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    formed = F.col("n") * ratio <= -F.col("best.less")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
