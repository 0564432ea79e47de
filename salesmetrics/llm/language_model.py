"""A language model of word pairs with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs of neighbouring words. The model is a folder of
sorted hash arrays with a value beside each hash, split by the first bits of the
hash. Workers map the arrays into memory and so read only the pages they need,
which all workers of a machine share.

The folder lies under ``spark.checkpoint.dir``. Where that is no mounted folder but
a store of its own, each worker maps a copy in its temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.words import Texts, text_slices, words_of
from salesmetrics.session import work_path

# Stands for the end of a text, and as the first word's neighbour for its beginning.
END = np.uint64(1)
# Bytes of training text for each part of the model's arrays.
PART_BYTES = 64 << 20
# Hashes that a task gathers before it passes their counts on.
HELD = 4_000_000
# Multiplied by an odd number, pairs of word numbers spread over all parts; its inverse gives them back.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
GATHER = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
HALF = np.uint64(32)


@dataclass(frozen=True)
class PairModel:
    """Where the arrays are, the length of each part, and the totals that smoothing needs."""

    folder: str
    word_parts: tuple[int, ...] = (0,)
    pair_parts: tuple[int, ...] = (0,)
    tokens: int = 0
    discounts: tuple[float, ...] = (0.0,) * 8
    unseen: float = 1.0

    @property
    def words(self) -> int:
        return sum(self.word_parts)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write a plain array; it appears under its name only when it is complete."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    begun = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(begun) as out:
        out.write(np.ascontiguousarray(values))
    store.move(begun, f"{path}/{name}")


@lru_cache(maxsize=4096)
def mapped_array(folder: str, name: str, kind: str) -> np.ndarray:
    """An array of a model, mapped into memory."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with store.open_input_stream(f"{path}/{name}") as source, tempfile.TemporaryFile() as copy:
        while piece := source.read(1 << 24):
            copy.write(piece)
        copy.flush()
        return np.memmap(copy, kind, "r")  # outlives the file's name


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that a hash lies in; ``parts`` is a power of two."""
    return (hashes >> np.uint64(65 - parts.bit_length())).astype(np.int64) if parts > 1 else np.zeros(len(hashes), np.int64)


def look_up(folder: str, name: str, sizes: tuple[int, ...], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, value) of each hash in the sorted arrays ``name``; (-1, 0) where it is missing."""
    place, value = np.full(len(hashes), -1), np.zeros(len(hashes))
    order = np.argsort(hashes)
    wanted = hashes[order]
    cuts = np.searchsorted(part_of(wanted, len(sizes)), np.arange(len(sizes) + 1))
    for part, before in enumerate(accumulate(sizes[:-1], initial=0)):
        own = slice(cuts[part], cuts[part + 1])
        if sizes[part] and own.start < own.stop:
            at = np.searchsorted(keys := mapped_array(folder, f"{name}-{part}", "u8"), wanted[own])
            at[at == len(keys)] = 0
            there = keys[at] == wanted[own]
            place[order[own]] = np.where(there, at + before, -1)
            value[order[own]] = np.where(there, mapped_array(folder, f"{name}-{part}-counts", "f8" if name == "words" else "f4")[at], 0)
    return place, value


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the words of each text and its end, and where each text begins."""
    words = words_of(texts)
    return np.insert(words.hash, words.first[1:], END), words.first + np.arange(len(words.first))


def neighbours(tokens: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """What stands before each token; before the first one of a text, ``end``."""
    before = np.roll(tokens, 1)
    before[first[:-1]] = end
    return before


def summed(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs or the sum of its ``n``."""
    if n is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[new], np.diff(np.append(new, len(keys))) if n is None else np.add.reduceat(n, new) if len(n) else n


def counted(docs: DataFrame, text_col: str, parts: int, words: PairModel | None = None) -> DataFrame:
    """(part, keys, n): counted words, or with ``words`` counted pairs of their numbers, packed by part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            keys, n = summed(np.concatenate(held))
            cuts = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
            some = [p for p in range(parts) if cuts[p] < cuts[p + 1]]
            split = lambda x: [x[cuts[p] : cuts[p + 1]].tobytes() for p in some]
            return pa.record_batch([some, split(keys), split(n.astype(np.uint32))], ["part", "keys", "n"])

        for batch in batches:
            for texts in text_slices(batch.column(0)):
                tokens, first = tokens_of(texts)
                if words:
                    numbers = look_up(words.folder, "words", words.word_parts, np.append(tokens, END))[0].astype(np.uint64)
                    before = neighbours(numbers[:-1], first, numbers[-1])
                    tokens = (before << HALF | numbers[:-1]) * SPREAD
                held.append(tokens)
                size += len(tokens)
                if size >= HELD:
                    yield packed()
                    held, size = [], 0
        if size:
            yield packed()

    return docs.select(text_col).mapInArrow(count, "part long, keys binary, n binary")


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(part, keys, sums) of the parts that a task has got."""
    held: dict[int, tuple[list, list]] = {}
    for batch in batches:
        for part, keys, n in zip(*[c.to_pylist() for c in batch.columns]):
            own = held.setdefault(part, ([], []))
            own[0].append(np.frombuffer(keys, np.uint64))
            own[1].append(np.frombuffer(n, np.uint32))
    for part in sorted(held):
        keys, n = held.pop(part)
        yield part, *summed(np.concatenate(keys), np.concatenate(n).astype(np.int64))


def discounts(often: list[int]) -> tuple[float, ...]:
    """What is taken off a count of 0, 1, 2, and 3 or more, given how many counts are 1, 2, 3 and 4."""
    if all(often[:3]):
        share = often[0] / (often[0] + 2 * often[1])
        off = [k - (k + 1) * share * often[k] / often[k - 1] for k in (1, 2, 3)]
        if min(off) > 0:
            return (0.0, *off)
    return (0.0, 0.5, 1.0, 1.5)  # usual where there are too few to tell


def train_pairs(docs: DataFrame, text_col: str = "text") -> PairModel:
    """Count the words and neighbouring pairs of all ``docs`` and store the model.

    Words are runs without white space, A-Z lower-cased; each text has one end
    after its words, also an empty or null one. Without texts every word is
    unknown. Up to 2**32 different words can be told apart.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = 1 << max(0, (size // PART_BYTES).bit_length())
    folder = work_path(spark, "language-model")

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, n in merged(batches):
            save_array(folder, f"words-{part}", keys)
            save_array(folder, f"words-{part}-counts", n.astype(np.float64))
            yield pa.record_batch([[part], [len(keys)], [int(n.sum())]], ["part", "size", "total"])

    def stored(rows: DataFrame, store, more: str) -> tuple[tuple[int, ...], list]:
        """The length of each part, and the rows that ``store`` gives for the parts."""
        found = rows.repartitionById(parts, F.col("part").cast("int")).mapInArrow(store, f"part long, size long, {more}").collect()
        sizes = {r["part"]: r["size"] for r in found}
        return tuple(sizes.get(p, 0) for p in range(parts)), found

    word_parts, found = stored(counted(docs, text_col, parts), store_words, "total long")
    if not found:
        return PairModel(folder)
    words = PairModel(folder, word_parts, tokens=sum(r["total"] for r in found))

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, n in merged(batches):
            save_array(folder, f"pairs-{part}", keys)
            save_array(folder, f"pairs-{part}-counts", n.astype(np.float32))
            pairs = keys * GATHER
            # for every word: with how many words it is followed once, twice, more often, and how many it follows
            number, place = np.unique(np.concatenate([pairs >> HALF, pairs & np.uint64(0xFFFFFFFF)]), return_inverse=True)
            column = np.concatenate([np.minimum(n, 3) - 1, np.full(len(n), 3)])
            table = np.bincount(place * 4 + column, minlength=4 * len(number)).reshape(-1, 4)
            often = [int((n == k).sum()) for k in (1, 2, 3, 4)]
            columns = [[part], [len(keys)], [often], [number.astype(np.uint32).tobytes()], [table.astype(np.uint32).tobytes()]]
            yield pa.record_batch(columns, ["part", "size", "often", "number", "table"])

    pairs = counted(docs, text_col, parts, words).repartitionById(parts, F.col("part").cast("int"))
    pairs = pairs.mapInArrow(store_pairs, "part long, size long, often array<long>, number binary, table binary").checkpoint()
    found = pairs.select("part", "size", "often").collect()
    pair_parts = {r["part"]: r["size"] for r in found}
    off = discounts([sum(r["often"][k] for r in found) for k in range(4)])
    starts = np.array([0, *accumulate(word_parts)])

    def by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, table in zip(*[c.to_pylist() for c in batch.columns]):
                number, table = np.frombuffer(number, np.uint32), np.frombuffer(table, np.uint32).reshape(-1, 4)
                cuts = np.searchsorted(number, starts)
                split = lambda x: [x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.record_batch([list(range(parts)), split(number), split(table)], ["part", "number", "table"])

    def store_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, number, table in zip(*[c.to_pylist() for c in batch.columns]):
                own = sums.setdefault(part, np.zeros((word_parts[part], 4), np.int64))
                own[np.frombuffer(number, np.uint32) - starts[part]] += np.frombuffer(table, np.uint32).reshape(-1, 4)
        for part, table in sums.items():
            save_array(folder, f"words-{part}-left", table[:, :3] @ np.array(off[1:]))
            save_array(folder, f"words-{part}-before", table[:, 3].astype(np.float64))
            often = np.bincount(np.minimum(table[:, 3], 5), minlength=6)[1:].tolist()
            yield pa.record_batch([[part], [len(table)], [often]], ["part", "size", "often"])

    split = pairs.select("number", "table").mapInArrow(by_word, "part long, number binary, table binary")
    _, found = stored(split, store_sums, "often array<long>")
    often = [sum(r["often"][k] for r in found) for k in range(5)]
    less, total = discounts(often), sum(pair_parts.values())
    kept = sum(n * d for n, d in zip(often, [*less[1:], less[3], less[3]]))
    return PairModel(
        folder, word_parts, tuple(pair_parts.get(p, 0) for p in range(parts)), words.tokens, (*off, *less), kept / total / (words.words + 1)
    )


def of_words(model: PairModel, name: str, numbers: np.ndarray) -> np.ndarray:
    """The value of each word by its number; 0 for an unknown word, whose number is -1."""
    value, starts = np.zeros(len(numbers)), np.array([0, *accumulate(model.word_parts)])
    order = np.argsort(numbers)
    cuts = np.searchsorted(numbers[order], starts)
    for part in range(len(model.word_parts)):
        own = order[cuts[part] : cuts[part + 1]]
        if len(own):
            value[own] = mapped_array(model.folder, f"words-{part}-{name}", "f8")[numbers[own] - starts[part]]
    return value


def discounted(counts: np.ndarray, off: tuple[float, ...]) -> np.ndarray:
    return counts - np.array(off)[np.minimum(counts, 3).astype(np.int64)]


def log_probabilities(model: PairModel, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log10 probability, count in training) of each token after the one before it."""
    numbers, counts = look_up(model.folder, "words", model.word_parts, np.append(tokens, END))
    before, times = neighbours(numbers[:-1], first, numbers[-1]), neighbours(counts[:-1], first, counts[-1])
    numbers, counts = numbers[:-1], counts[:-1]
    followed = discounted(of_words(model, "before", numbers), model.discounts[4:])
    chance = followed / max(1, sum(model.pair_parts)) + model.unseen
    known = np.flatnonzero(before >= 0)
    keys = (before[known].astype(np.uint64) << HALF | numbers[known].astype(np.uint64) & np.uint64(0xFFFFFFFF)) * SPREAD
    seen = np.where(numbers[known] >= 0, look_up(model.folder, "pairs", model.pair_parts, keys)[1], 0)
    left = of_words(model, "left", before[known])
    chance[known] = (discounted(seen, model.discounts[:4]) + left * chance[known]) / times[known]
    return np.log10(chance), counts


def score_texts(docs: DataFrame, model: PairModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the whole text with its end, ``base_score``
    that by single words with half a count added to each, and ``perplexity`` the
    model's per token. A null text is an empty one, of which only the end is scored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_tokens", "n_known", "base_score", "score"]
        for batch in batches:
            found = []
            for texts in text_slices(batch.column(1)):
                tokens, first = tokens_of(texts)
                logs, counts = log_probabilities(model, tokens, first)
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
                each = lambda x: np.add.reduceat(x, first[:-1])
                found.append([np.diff(first), each((counts > 0).astype(np.int64)), each(base), each(logs)])
            if found:
                yield pa.record_batch([batch.column(0), *map(np.concatenate, zip(*found))], names=names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))).withColumnRenamed("id", id_col)
