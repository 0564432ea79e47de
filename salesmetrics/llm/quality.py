"""Document quality by importance resampling with hashed n-gram models.

Two bag-of-n-grams models are estimated: one of the target text (documents
labelled good) and one of the raw corpus. A document's importance weight is the
ratio of its probabilities under both. Adding Gumbel noise to the log weights
and keeping the largest draws documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.mixing import HASH_BITS, hash_thresholds
from salesmetrics.llm.words import Texts, text_slices, words_of
from salesmetrics.session import checkpoint_root

# Hash buckets of character trigrams; word pairs take two more.
BUCKETS = 1 << 16
SAME_WORD, OTHER_WORD = BUCKETS, BUCKETS + 1
# Neighbouring n-grams tell much the same, so the evidence of a text levels off at that of so many bytes.
EVIDENCE_BYTES = 500
# Labelled documents that describe the target, at most.
SAMPLE_DOCS = 20_000


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of the trigram that begins at each byte, equal word pairs, other word pairs by text).

    The last two bytes of a text begin no trigram and have bucket -1. Word pairs
    tell only whether a word repeats the one before it.
    """
    data = texts.data.astype(np.uint32)
    key = np.full(len(data), -1, np.int32)
    if len(data) > 2:
        gram = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        key[:-2] = (gram * np.uint32(2654435761)) >> np.uint32(16)
        ends = texts.offsets[1:][np.diff(texts.offsets) > 0]
        key[ends - 1] = -1
        key[np.maximum(ends - 2, 0)] = -1
    words = words_of(texts)
    same = np.r_[False, words.hash[1:] == words.hash[:-1]]
    first = words.first[:-1]
    same[first[np.diff(words.first) > 0]] = False
    total = np.r_[0, np.cumsum(same)]
    repeats = total[words.first[1:]] - total[first]
    return key, repeats, np.maximum(np.diff(words.first) - 1, 0) - repeats


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """How often each bucket occurs in all texts together."""
    out = np.zeros(BUCKETS + 2, np.int64)
    for slice_ in text_slices(texts):
        key, same, other = ngram_buckets(slice_)
        out[:BUCKETS] += np.bincount(key[key >= 0], minlength=BUCKETS)
        out[SAME_WORD] += same.sum()
        out[OTHER_WORD] += other.sum()
    return out


@dataclass
class ImportanceModel:
    """``ratio``: log probability of each bucket in the target less that in the raw corpus."""

    ratio: np.ndarray

    @classmethod
    def from_counts(cls, target: np.ndarray, raw: np.ndarray) -> ImportanceModel:
        """Models with one added to every count. Without target text all ratios are 0."""
        if not target.any():
            return cls(np.zeros(BUCKETS + 2))
        parts = []
        for part in (slice(0, BUCKETS), slice(BUCKETS, None)):  # trigrams and word pairs are separate draws
            t, r = target[part] + 1.0, raw[part] + 1.0
            parts.append(np.log(t / t.sum()) - np.log(r / r.sum()))
        return cls(np.concatenate(parts))

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for slice_ in text_slices(texts):
            key, same, other = ngram_buckets(slice_)
            # each text is summed by itself, so its weight does not depend on its neighbours
            weight, some = np.zeros(len(slice_)), np.diff(slice_.offsets) > 0
            if some.any():
                weight[some] = np.add.reduceat(np.where(key >= 0, self.ratio[key], 0), slice_.offsets[:-1][some])
            weight += same * self.ratio[SAME_WORD] + other * self.ratio[OTHER_WORD]
            level = EVIDENCE_BYTES / (EVIDENCE_BYTES + np.diff(slice_.offsets))
            out[slice_.first : slice_.first + len(slice_)] = weight * level
        return out


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, sample_docs: int) -> DataFrame:
    """(id, label) of at most ``sample_docs`` labelled ids; an id with different labels counts as bad."""
    return (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.min(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(sample_docs)
        .checkpoint()
    )


def fit_importance(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> ImportanceModel:
    """Count the n-grams of all documents, and apart from them those of documents labelled good."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS + 2, np.int64), np.zeros(BUCKETS + 2, np.int64)
        for batch in batches:
            good = batch.column(1).fill_null(False)
            own = count_ngrams(batch.column(0).filter(good))
            target += own
            raw += own + count_ngrams(batch.column(0).filter(pc.invert(good)))
        some = np.flatnonzero(raw)
        yield pa.record_batch([pa.array(some), pa.array(raw[some]), pa.array(target[some])], names=["bucket", "raw", "target"])

    rows = docs.join(F.broadcast(sample), docs[id_col] == sample["_id"], "left")
    counts = (
        rows.select(docs[text_col].alias("text"), (sample["_label"] == 1).alias("good"))
        .mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, target = np.zeros(BUCKETS + 2), np.zeros(BUCKETS + 2)
    bucket = counts["bucket"].to_numpy()
    raw[bucket], target[bucket] = counts["raw"].to_numpy(), counts["target"].to_numpy()
    return ImportanceModel.from_counts(target, raw)


def with_log_weight(docs: DataFrame, model: ImportanceModel, text_col: str, keep: list[str], weight_col: str) -> DataFrame:
    """The columns ``keep`` and the log importance weight of each text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(text_col).alias("_text"), F.struct(*[docs[f"`{c}`"] for c in keep]).alias("_row"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = pa.array(shared.value.log_weights(batch["_text"]))
            yield pa.record_batch([batch["_row"], weight], names=["_row", "_weight"])

    schema = f"_row {rows.schema['_row'].dataType.simpleString()}, _weight double"
    return rows.mapInArrow(weigh, schema).select("_row.*", F.col("_weight").alias(weight_col))


def gumbel(id_col: str, seed: int):
    """Standard Gumbel noise, fixed by the id and the seed."""
    even = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(even))


def keep_from(weights: list[tuple[float, int]]) -> float:
    """The log weight from which documents are kept: the one that misjudges fewest labelled documents.

    In the gap between the two labels it is the middle. Without bad documents it
    is minus infinity.
    """
    weights = sorted(weights)
    good = np.array([label == 1 for _, label in weights], int)
    if good.all():
        return float("-inf")
    wrong = np.r_[0, np.cumsum(good)] + np.r_[np.cumsum((1 - good)[::-1])[::-1], 0]
    at = int(np.argmin(wrong))
    value = [w for w, _ in weights]
    return (value[max(at - 1, 0)] + value[min(at, len(value) - 1)]) / 2 if at else float("-inf")


def resample(
    docs: DataFrame,
    labels: DataFrame,
    keep: int | None = None,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_docs: int = SAMPLE_DOCS,
) -> tuple[DataFrame, ImportanceModel, float]:
    """(scores, model, cut): the draw of ``keep`` documents in proportion to their importance.

    ``scores`` has the id, ``log_weight``, ``draw`` (the weight with its noise)
    and ``selected`` for each row; a row is selected if its draw is at least
    ``cut``. The largest draws are found by histograms, not by a sort. Without
    ``keep``, as many documents are drawn as weigh enough to pass for good ones,
    judged by the labelled sample. If nothing is labelled good, all are kept.
    """
    checkpoint_root(docs.sparkSession)
    sample = labelled_sample(labels, id_col, label_col, sample_docs)
    model = fit_importance(docs, sample, id_col, text_col)
    scores = (
        with_log_weight(docs, model, text_col, [id_col], "log_weight")
        .withColumn("draw", F.col("log_weight") + gumbel(id_col, seed))
        .checkpoint()
    )
    if keep is None:
        known = scores.join(F.broadcast(sample), scores[id_col] == sample["_id"]).select("log_weight", "_label")
        least = keep_from([tuple(r) for r in known.collect()]) if model.ratio.any() else float("-inf")
        keep = scores.where(F.col("log_weight") >= least).count()
    cut = largest_from(scores.select("draw"), keep)
    return scores.withColumn("selected", F.col("draw") >= cut), model, cut


def largest_from(draws: DataFrame, keep: int) -> float:
    """The value that the ``keep`` largest of ``draws`` reach, by nested histograms."""
    if keep <= 0 or not draws.head(1):
        return float("inf")
    low, high = draws.agg(F.min("draw"), F.max("draw")).first()
    if high == low:
        return low
    # the largest draw has place 0, so a threshold on places takes the largest
    top = float(1 << 52)
    place = ((F.lit(high) - F.col("draw")) / (high - low) * top).cast("long") * (1 << (HASH_BITS - 53))
    rows = draws.select(F.lit("").alias("source"), F.lit(1).cast("long").alias("size"), place.alias("h"))
    budget = draws.sparkSession.createDataFrame([("", float(keep))], "source string, budget double")
    threshold = hash_thresholds(rows, budget).first()["threshold"]
    return draws.where(place < threshold).agg(F.min("draw")).first()[0]


def keep_good(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", seed: int = 1
) -> DataFrame:
    """``docs`` without the documents that ``resample`` leaves out; all columns stay."""
    _, model, cut = resample(docs, labels, None, seed, id_col, text_col, label_col)
    weight = "_log_weight"
    scored = with_log_weight(docs, model, text_col, docs.columns, weight)
    return scored.where(F.col(weight) + gumbel(id_col, seed) >= cut).drop(weight)
