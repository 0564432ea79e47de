"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items that share a run of five words are compared by
tiling: the longest match that overlaps no earlier one is marked, again and
again. An item counts as leaked when the tiles cover enough of its words, in
whatever order its passages stand in the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from salesmetrics.llm.words import shingles_of, text_slices, words_of

SEED_WORDS = 5
MIN_COVERAGE = 0.8
# Words of benchmark items that tasks hold at once; a larger benchmark takes several passes.
BLOCK_WORDS = 1_000_000


def tile(item: np.ndarray, doc: np.ndarray, at_item: np.ndarray, at_doc: np.ndarray, least: int) -> int:
    """How many words of ``item`` the greedy tiles cover.

    ``at_item`` and ``at_doc`` are the positions where runs of ``least`` equal
    words begin in both. Runs on one diagonal join into maximal matches.
    """
    diagonal = at_doc - at_item
    order = np.lexsort((at_item, diagonal))
    diagonal, at_item = diagonal[order], at_item[order]
    new = np.flatnonzero(np.r_[True, (np.diff(diagonal) != 0) | (np.diff(at_item) != 1)])
    length = np.diff(np.r_[new, len(order)]) + least - 1
    heap = [(-int(n), int(at_item[i]), int(at_item[i] + diagonal[i])) for n, i in zip(length, new)]
    heapq.heapify(heap)
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    while heap and free_item.any():
        n, a, b = heapq.heappop(heap)
        n = -n
        free = free_item[a : a + n] & free_doc[b : b + n]
        if free.all():
            free_item[a : a + n] = free_doc[b : b + n] = False
            continue
        edge = np.diff(np.r_[0, free.astype(np.int8), 0])
        for lo, hi in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
            if hi - lo >= least:
                heapq.heappush(heap, (int(lo - hi), int(a + lo), int(b + lo)))
    return int((~free_item).sum())


class Items:
    """A block of benchmark items: their words, and where each seed occurs in them."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids, self.words, hashes, item, at = ids, [], [], [], []
        for slice_ in text_slices(pa.array(texts, pa.large_string())):
            words = words_of(slice_)
            seeds, first = shingles_of(words, SEED_WORDS)
            for t in range(len(slice_)):
                own = seeds[first[t] : first[t + 1]]
                hashes.append(own)
                item.append(np.full(len(own), len(self.words)))
                at.append(np.arange(len(own)))
                self.words.append(words.hash[words.first[t] : words.first[t + 1]].copy())
        hashes, item, at = (np.concatenate([np.empty(0, d), *x]) for x, d in ((hashes, np.uint64), (item, int), (at, int)))
        order = np.argsort(hashes, kind="stable")
        self.item, self.at = item[order].astype(int), at[order].astype(int)
        self.seeds, self.start, self.count = np.unique(hashes[order], return_index=True, return_counts=True)

    def leaks(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float]]:
        """(text, item, covered share) of each item that a text covers enough."""
        if not len(self.seeds):
            return
        for slice_ in text_slices(texts):
            words = words_of(slice_)
            seeds, first = shingles_of(words, SEED_WORDS)
            found = np.searchsorted(self.seeds, seeds).clip(max=len(self.seeds) - 1)
            hits = np.flatnonzero(self.seeds[found] == seeds)
            doc = np.searchsorted(first, hits, side="right") - 1
            for t in np.unique(doc):
                own = hits[doc == t] if len(hits) < 1000 else hits[slice(*np.searchsorted(doc, [t, t + 1]))]
                yield from self._compare(slice_.first + int(t), words.hash[words.first[t] : words.first[t + 1]], own - first[t], found[own], coverage)

    def _compare(self, text: int, doc: np.ndarray, position: np.ndarray, seed: np.ndarray, coverage: float):
        times = self.count[seed]
        at_doc = np.repeat(position, times)
        entry = np.repeat(self.start[seed] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        items, at_item = self.item[entry], self.at[entry]
        for i in np.unique(items):
            a, b, words = at_item[items == i], at_doc[items == i], self.words[i]
            least = min(SEED_WORDS, len(words))
            reach = np.zeros(len(words) + 1, int)  # no tiling covers more than all shared seeds do
            np.add.at(reach, a, 1)
            if (np.convolve(reach[:-1] > 0, np.ones(least))[: len(words)] > 0).sum() < coverage * len(words):
                continue
            if (share := tile(words, doc, a, b, least) / len(words)) >= coverage:
                yield text, int(i), share


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[Items]:
    """The benchmark in blocks of about ``block_words`` words, read one partition at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(id_col, text_col).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len((row[1] or "").split())
        if size >= block_words:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts)


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    coverage: float = MIN_COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """(id, item, coverage): benchmark items of which a document holds at least ``coverage``.

    Words are compared with A-Z folded to a-z. An item of fewer than five words
    is only found in a document that consists of just these words. Null and
    empty texts hold nothing and are held by nothing. Repeated rows of either
    table come back as often as they occur.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = f"`{id_col}` {id_type.simpleString()}, `{item_col}` {item_type.simpleString()}, coverage double"
    arrow_item = to_arrow_type(item_type)
    out = spark.createDataFrame([], schema)
    for block in item_blocks(benchmark, item_col, item_text_col, block_words):
        shared = spark.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                found = list(items.leaks(batch.column(1), coverage))
                text, item, share = zip(*found) if found else ((), (), ())
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(text, pa.int64())),
                        pa.array([items.ids[i] for i in item], arrow_item),
                        pa.array(share, pa.float64()),
                    ],
                    names=[id_col, item_col, "coverage"],
                )

        out = out.unionByName(docs.select(id_col, text_col).mapInArrow(find, schema))
    return out


def drop_leaked(
    docs: DataFrame,
    benchmark: DataFrame,
    coverage: float = MIN_COVERAGE,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` without the documents in which ``leaked_items`` finds an item; all columns stay."""
    at = docs.columns.index(text_col)
    for block in item_blocks(benchmark, item_col, item_text_col, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[text for text, _, _ in shared.value.leaks(batch.column(at), coverage)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
