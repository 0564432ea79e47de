"""Removal of passages that repeat across documents, by grouping sampled positions.

Comparing the text at every position of a corpus would take many times the corpus
in memory and disk. Only sampled positions are compared here: those where a short
string has the smallest hash among its neighbours. Equal windows of text hold the
same sampled position, so every repeat of the wanted length shows up between two
of them.

The samples are counted first. Those that occur once, by far the most, are left
out from then on: tasks look them up in sorted arrays that they map into memory.
The others are grouped by Spark's external sort with a hash of the text around
them, and only where that differs are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.llm.language_model import PART_BYTES, look_up, part_of, save_array
from salesmetrics.llm.steps import free_finished_shuffles
from salesmetrics.llm.words import Texts, gram_hashes, span_hashes, text_slices
from salesmetrics.session import work_path

# Bytes of the short strings whose hashes choose the sampled positions. Longer ones are sampled
# more densely; shorter ones recur by chance, and each such pair has to be compared by windows.
SEED_BYTES = 20
# Bytes of text whose positions are hashed at once, and samples that a task gathers before it passes them on.
SLICE_BYTES = 1 << 18
HELD = 1_000_000


def window_samples(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one sampled position: (first window, last window + 1, hash of the sample).

    A window is a string of ``length`` bytes inside one text, named by where it starts.
    """
    hashes = gram_hashes(texts.data, SEED_BYTES)
    wide = length - SEED_BYTES + 1
    n = len(texts.data) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    least, width = hashes, 1
    while width * 2 <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[wide - width : wide - width + n])
    inside = np.ones(n, bool)
    for end in texts.offsets[1:-1]:  # no window reaches into the next text
        inside[max(end - length + 1, 0) : end] = False
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    first = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | (least[1:] != least[:-1])
    return first, np.flatnonzero(stops) + 1, least[first]


def repeated_samples(docs: DataFrame, length: int) -> tuple[str, tuple[int, ...]]:
    """Where the samples that occur more than once are stored as sorted arrays, and the length of each part."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << max(0, (size // PART_BYTES).bit_length())
    folder = work_path(docs.sparkSession, "samples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def packed() -> pa.RecordBatch:
            keys = np.concatenate(held)
            keys.sort()
            keys = keys[np.r_[True, True, keys[2:] != keys[:-2]][: len(keys)]]  # two of a kind are enough
            cuts = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
            return pa.record_batch([list(range(parts)), [keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]], ["part", "keys"])

        for batch in batches:
            for texts in text_slices(batch["text"], SLICE_BYTES):
                held.append(window_samples(texts, length)[2])
                n += len(held[-1])
                if n >= HELD:
                    yield packed()
                    held, n = [], 0
        if n:
            yield packed()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for part, keys in zip(batch["part"].to_pylist(), batch["keys"]):
                held.setdefault(part, []).append(np.frombuffer(keys.as_buffer(), np.uint64))
        for part in sorted(held):
            keys = np.concatenate(held.pop(part))
            keys.sort()
            again = keys[1:] == keys[:-1]
            keys = keys[1:][again & ~np.r_[False, again[:-1]]]
            save_array(folder, f"samples-{part}", keys)
            save_array(folder, f"samples-{part}-counts", np.full(len(keys), 2, np.float32))
            yield pa.record_batch([[part], [len(keys)]], ["part", "size"])

    counted = docs.select("text").mapInArrow(count, "part long, keys binary")
    stored = counted.repartitionById(parts, F.col("part").cast("int")).mapInArrow(store, "part long, size long")
    sizes = {r["part"]: r["size"] for r in stored.collect()}
    return folder, tuple(sizes.get(p, 0) for p in range(parts))


def sampled_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """(sample, context, id, start, windows): each repeated sample with a hash of all windows around it."""
    folder, sizes = repeated_samples(docs, length)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], SLICE_BYTES):
                found = window_samples(texts, length)
                again = look_up(folder, "samples", sizes, found[2])[0] >= 0
                first, stop, sample = (x[again] for x in found)
                text = np.searchsorted(texts.offsets, first, side="right") - 1
                context = span_hashes(texts.data, first, stop + length - 1)
                yield pa.record_batch(
                    [
                        pa.array(sample.view(np.int64)),
                        pa.array(context.view(np.int64)),
                        batch["id"].take(pa.array(text + texts.first)),
                        pa.array((first - texts.offsets[text]).astype(np.int32)),
                        pa.array((stop - first).astype(np.int32)),
                    ],
                    names=["sample", "context", "id", "start", "windows"],
                )

    return docs.mapInArrow(read, "sample long, context long, id long, start int, windows int")


def induced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among sorted suffixes (sample, context, id, start, windows).

    A suffix whose context stands in a smaller document repeats as a whole
    (``whole``). Any other may share a part of its context with another context
    of the same sample; if there is one, it is passed on, as often as its
    document holds it. While a sample has one context, the suffixes of the
    smallest document are carried over, which take less room than its text.
    """
    names = ["id", "start", "windows", "whole", "sample"]
    last, held, several = None, [], False  # (sample, context, smallest id); suffixes carried over; whether the last sample has more contexts
    for batch in batches:
        if not batch.num_rows:
            continue
        sample, context, id_, start, windows = (batch[i].to_numpy() for i in range(5))
        new_sample = np.r_[last is None or sample[0] != last[0], sample[1:] != sample[:-1]]
        new = new_sample | np.r_[last is None or context[0] != last[1], context[1:] != context[:-1]]
        block = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        smallest = np.where(block >= 0, id_[block], last[2] if last else 0)
        whole = id_ > smallest
        group = np.cumsum(new_sample)  # 0 is the last sample of the batch before
        shared = np.bincount(group, new & ~new_sample) > 0
        if not new_sample[0]:
            shared[0] |= several
            if shared[0]:
                yield from held
        if new_sample.any() or shared[0]:
            held = []
        columns = [*(pa.array(x) for x in (id_, start, windows, whole)), pa.array(sample, mask=whole)]
        rows = pa.record_batch(columns, names=names)
        yield rows.filter(pa.array(whole | shared[group]))
        last, several = (sample[-1], context[-1], smallest[-1]), shared[-1]
        if not several:
            held.append(rows.filter(pa.array(~whole & (group == group[-1]))))


def repeated_runs(pieces: DataFrame, length: int) -> DataFrame:
    """(id, start, windows): runs of windows in ``pieces`` (sample, id, start, piece) that smaller documents hold too.

    Equal windows have the same sample. Pieces that are dealt by sample are
    therefore compared where they are, and nothing is shuffled again.
    """
    places = F.sequence(F.lit(0), F.length("piece") - length)
    each = pieces.select("sample", "id", "start", "piece", F.explode(places).alias("place")).select(
        "sample", "id", (F.col("start") + F.col("place")).alias("start"), F.xxhash64(F.substr("piece", F.col("place") + 1, F.lit(length))).alias("window")
    )
    smallest = F.first("id").over(Window.partitionBy("sample", "window").orderBy("id"))
    again = each.withColumn("smallest", smallest).where("id > smallest")
    run = F.col("start") - F.row_number().over(Window.partitionBy("sample", "id").orderBy("start"))
    runs = again.select("sample", "id", "start", run.alias("run")).groupBy("sample", "id", "run")
    return runs.agg(F.min("start").alias("start"), F.count(F.lit(1)).cast("int").alias("windows")).select("id", "start", "windows")


def remove_spans(text: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """The text without the (start, end) spans, which may overlap, and how many gaps that leaves."""
    edge = np.zeros(len(text) + 1, np.int32)
    np.add.at(edge, spans[:, 0], 1)
    np.add.at(edge, spans[:, 1], -1)
    gone = np.cumsum(edge[:-1]) > 0
    gaps = int((gone & ~np.r_[False, gone[:-1]]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), gaps


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): each text without what smaller documents hold already.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller id. Strings are judged on the input and never cross
    documents. ``kept`` are the remaining bytes; a cut may split a character.
    An id names one text. A null text is empty; documents without an id lose
    nothing and take nothing from others.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = texts.where("id is not null")
    repeats = work_path(spark, "repeats")
    (
        sampled_suffixes(named, length)
        .repartition(parts, "sample")
        .sortWithinPartitions("sample", "context", "id")
        .mapInArrow(induced, "id long, start int, windows int, whole boolean, sample long")
        .write.parquet(repeats)
    )
    free_finished_shuffles(spark)
    found = spark.read.parquet(repeats)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text, runs in zip(batch["id"], batch["text"], batch["runs"]):
                data = text.as_buffer().to_pybytes()
                start, n, sample = (runs.values.field(c) for c in ("start", "windows", "sample"))
                piece = [data[a : a + m + length - 1] for a, m in zip(start.to_pylist(), n.to_pylist())]
                same = pa.array(np.full(len(piece), id_.as_py(), np.int64))
                yield pa.record_batch([sample, same, start, pa.array(piece)], names=["sample", "id", "start", "piece"])

    compared = found.where("not whole").groupBy("id").agg(F.collect_list(F.struct("start", "windows", "sample")).alias("runs"))
    around = named.join(compared, "id").mapInArrow(pieces, "sample long, id long, start int, piece binary")
    single = repeated_runs(around.repartition(parts, "sample"), length)
    spans = (
        found.where("whole").select("id", "start", "windows").union(single)
        .select("id", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, removed, gaps, kept = [], [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = text.as_buffer().to_pybytes()
                left, n = data, 0
                if spans.is_valid:
                    at = spans.values
                    left, n = remove_spans(data, np.c_[at.field("start").to_numpy(), at.field("end").to_numpy()])
                size.append(len(data))
                removed.append(len(data) - len(left))
                gaps.append(n)
                kept.append(left)
            columns = [pa.array(x, pa.int64()) for x in (size, removed, gaps)]
            yield pa.record_batch([batch["id"], *columns, pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    # The same rows of text as for the windows, so that Spark shuffles them once for both joins.
    cuts = named.join(spans, "id", "left").unionByName(texts.where("id is null"), allowMissingColumns=True)
    return cuts.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
