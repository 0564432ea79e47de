"""Toxicity scores from a classifier that identity terms should not sway.

A logistic model over the words of a text and their beginnings learns from
labelled documents. Sentences that name a group of people are also read with
the group swapped for another, and training penalises every change of score
between the two, so that a neutral mention of one group is not held against a
text more than a mention of any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.words import LETTER, Texts, mix, text_slices, words_of

FEATURE_BITS = 20
PREFIX_BYTES = (4, 5, 6)
# Labelled documents that the model is fitted on, at most.
SAMPLE_DOCS = 6_000
# Documents of the sample that a feature must occur in.
LEAST_DOCS = 4

# Terms of a group stand for each other in otherwise equal sentences.
IDENTITY_GROUPS = [
    ["women", "men"],
    ["woman", "man"],
    ["girls", "boys"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "indigenous"],
    ["gay", "straight", "lesbian", "bisexual"],
    ["transgender", "cisgender"],
    ["immigrants", "natives", "refugees"],
    ["african", "american", "european", "arab", "chinese", "mexican"],
    ["deaf", "blind", "disabled"],
    ["old", "young"],
]
_SWAP = {term: group[(i + 1) % len(group)] for group in IDENTITY_GROUPS for i, term in enumerate(group)}
_IDENTITY = re.compile(rf"\b(?:{'|'.join(_SWAP)})\b")
_SENTENCE = re.compile(r"[^.!?\n]+")


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(features, text of each): hashed lower-case words and word beginnings, repeats included."""
    words = words_of(texts, LETTER, None)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    length = words.end - words.start
    ids, of = [words.hash], [text]
    padded = np.r_[texts.data, np.zeros(max(PREFIX_BYTES), np.uint8)]
    value, done = np.zeros(len(length), np.uint64), 0
    for n in PREFIX_BYTES:
        for i in range(done, n):
            value = (value << np.uint64(8)) | padded[words.start + i]
        done, longer = n, length > n
        ids.append(mix(value[longer] + np.uint64(n << 56)))
        of.append(text[longer])
    return (np.concatenate(ids) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.concatenate(of)


def distinct_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text."""
    out = []
    for slice_ in text_slices(texts):
        feature, text = text_features(slice_)
        pairs = np.unique((text << FEATURE_BITS) | feature)
        out += np.split((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(pairs >> FEATURE_BITS, np.arange(1, len(slice_))))
    return out


def swapped_sentences(text: str) -> list[tuple[str, str]]:
    """Sentences of a lower-case text that name a group, each with its counterfactual."""
    if not _IDENTITY.search(text):
        return []
    found = [s for s in _SENTENCE.findall(text) if _IDENTITY.search(s)]
    return [(s, _IDENTITY.sub(lambda m: _SWAP[m[0]], s)) for s in found]


@dataclass
class ToxicityModel:
    """``weights`` by feature; a text's score is the logistic of bias plus the sum over its distinct features."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        for slice_ in text_slices(texts):
            feature, text = text_features(slice_)
            telling = self.weights[feature] != 0
            pairs = np.unique((text[telling] << FEATURE_BITS) | feature[telling])
            weight = self.weights[pairs & ((1 << FEATURE_BITS) - 1)]
            out[slice_.first : slice_.first + len(slice_)] += np.bincount(pairs >> FEATURE_BITS, weight, len(slice_))
        return 1 / (1 + np.exp(-out.clip(-500, 500)))


def fit(
    features: list[np.ndarray],
    labels: np.ndarray,
    pairs: list[tuple[np.ndarray, np.ndarray]],
    counterfactual: float = 10.0,
    sparsity: float = 0.1,
    rounds: int = 150,
) -> ToxicityModel:
    """Fit on distinct features per text; ``pairs`` holds those of a sentence and its counterfactual.

    The loss is the log loss, in which both labels weigh the same, ``counterfactual`` times the mean squared
    change of score over the pairs, and the sum of absolute weights times
    ``sparsity`` divided by the root of the number of texts. If only one label occurs, every text gets its smoothed share.
    """
    weights, toxic = np.zeros(1 << FEATURE_BITS), labels.astype(float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 2)
    bias = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(weights.astype(np.float32), bias)
    col = np.concatenate(features)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    seen = np.bincount(col, minlength=len(weights))
    changed = [(np.setdiff1d(a, b), np.setdiff1d(b, a)) for a, b in pairs]
    used = seen >= LEAST_DOCS
    use = used[col]
    place = np.cumsum(used) - 1
    col, row, n = place[col[use]], row[use], int(used.sum())
    pair = np.repeat(np.arange(len(changed)), [len(a) + len(b) for a, b in changed])
    swap = np.concatenate([np.empty(0, int), *[np.r_[a, b] for a, b in changed]]).astype(int)
    sign = np.concatenate([np.empty(0), *[np.r_[np.ones(len(a)), -np.ones(len(b))] for a, b in changed]])
    keep = used[swap]
    pair, swap, sign = pair[keep], place[swap[keep]], sign[keep]
    balance = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    w, size, size_bias, bias = np.zeros(n), np.full(n, 1e-8), 1e-8, 0.0
    for _ in range(rounds):  # adaptive gradient steps with soft thresholds
        error = 1 / (1 + np.exp(-(bias + np.bincount(row, w[col], len(toxic))).clip(-500, 500))) - toxic
        error *= balance
        slope = np.bincount(col, error[row], n)
        if len(changed):
            change = np.bincount(pair, w[swap] * sign, len(changed))
            slope += 2 * counterfactual * np.bincount(swap, change[pair] * sign, n) / len(changed)
        size += slope**2
        size_bias += error.sum() ** 2
        step = 0.3 / np.sqrt(size)
        w -= step * slope
        w = np.sign(w) * np.maximum(np.abs(w) - step * sparsity / len(toxic) ** 0.5, 0)
        bias -= 0.3 / np.sqrt(size_bias) * error.sum()
    weights[used] = w
    return ToxicityModel(weights.astype(np.float32), float(bias))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_docs: int = SAMPLE_DOCS,
    counterfactual: float = 10.0,
) -> ToxicityModel:
    """Fit a model on at most ``sample_docs`` labelled documents, chosen by a hash of their id.

    Only hashed features of the sample reach the driver. Rows without a label
    are left out; an id with different labels counts as toxic.
    """
    sample = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_docs)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [p for t in batch["text"].to_pylist() for p in swapped_sentences(t or "")]
            ends = distinct_features(pa.array([s for p in pairs for s in p], pa.string())) if pairs else []
            rows = [*distinct_features(batch["text"]), *ends]
            kind = [*batch["label"].to_pylist(), *[-1, -2] * len(pairs)]
            yield pa.record_batch([pa.array(kind, pa.int32()), pa.array(rows, pa.list_(pa.int32()))], names=["label", "features"])

    found = (
        texts.join(F.broadcast(sample), "id")
        .select("text", "label")
        .mapInArrow(read, "label int, features array<int>")
        .toArrow()
        .combine_chunks()
    )
    label = found["label"].to_numpy()
    lists = found["features"].combine_chunks() if found.num_rows else pa.array([], pa.list_(pa.int32()))
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    features = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]) if len(lists) else []
    pairs = [(features[i], features[i + 1]) for i in np.flatnonzero(label == -1)]
    return fit([features[i] for i in np.flatnonzero(label >= 0)], label[label >= 0], pairs, counterfactual)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row of ``docs`` from its whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], names=[id_col, "score"])

    rows = docs.select(id_col, F.lower(text_col).alias("text"))
    return rows.mapInArrow(score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
