"""Records of CSV files whose quoted fields may hold line breaks, with many tasks for a large file.

Spark deals out the lines of a file in blocks. Whether a block begins inside a
quoted field follows from the number of quotes before it. Each task then joins the
lines of its blocks to records, and only the pieces of records that cross a border
between blocks, at most two for each block, are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmetrics.session import checkpoint_root

# How much of a record a row holds: all of it, a piece that began in an earlier block, or its beginning.
WHOLE, LATER, BEGUN = 0, 1, 2
RECORD = "file string, block long, record string, piece int, first boolean"
TYPES = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.bool_()]
NAMES = ["file", "block", "record", "piece", "first"]


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records and pieces from (file, block, inside, value), lines in order; ``inside``: the block begins in a field.

    Lines that are records by themselves are passed on in bulk; only the others are looked at one by one.
    """
    last, open_after = None, False
    at, held, later, first = None, [], False, False
    out: list[tuple] = []

    def close(piece: int) -> None:
        nonlocal held
        out.append((*at, "\n".join(held), piece, first))
        held = []

    def pieces() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), TYPES)], NAMES)

    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        file, block, inside, value = batch.columns
        codes, number = file.dictionary_encode().indices.to_numpy(), block.to_numpy()
        begins = np.ones(n, bool)  # the first line of a block
        begins[1:] = (codes[1:] != codes[:-1]) | (number[1:] != number[:-1])
        begins[0] = (file[0].as_py(), block[0].as_py()) != last
        odd = pc.bit_wise_and(pc.count_substring(value, '"'), 1).to_numpy().astype(np.int64)
        starts = np.flatnonzero(begins | (np.arange(n) == 0))
        state = inside.to_numpy(zero_copy_only=False)[starts]
        if not begins[0]:
            state[0] = open_after
        quotes = np.cumsum(odd)
        block_of = np.searchsorted(starts, np.arange(n), side="right") - 1
        after = (quotes - (quotes - odd)[starts][block_of] + state[block_of]) % 2 == 1
        before = after ^ (odd == 1)
        last, open_after = (file[n - 1].as_py(), block[n - 1].as_py()), bool(after[-1])

        header = begins & (number == 0)
        whole = ~before & ~after
        alone = pa.record_batch([file, block, value, pa.array(np.full(n, WHOLE, np.int32)), pa.array(header)], NAMES)
        yield alone.filter(pa.array(whole))
        rest = np.flatnonzero(~whole)
        lines = batch.take(pa.array(rest))
        places = zip(lines.column(0).to_pylist(), lines.column(1).to_pylist())
        for i, place, text in zip(rest.tolist(), places, lines.column(3).to_pylist()):
            if held and place != at:
                close(LATER if later else BEGUN)
            if not held:
                at, later, first = place, bool(before[i]), bool(header[i])
            held.append(text)
            if not after[i]:
                close(LATER if later else WHOLE)
        if out:
            yield pieces()
            out = []
    if held:
        close(LATER if later else BEGUN)
        yield pieces()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, record, first) of the CSV files at ``path``; ``first`` marks the first record of a file.

    Fields with quotes or line breaks must be quoted, with inner quotes doubled.
    The carriage return of a Windows line end is removed; inside a field it stays.
    """
    checkpoint_root(spark)
    # written once, so that both passes see the same blocks whatever happens to the cluster
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    ).checkpoint()
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = blocks.select("file", "block", (F.sum("quotes").over(before) % 2 == 1).alias("inside")).where("inside")
    # one row at most for each block of lines; a broadcast keeps the lines in order
    marked = lines.join(F.broadcast(inside), ["file", "block"], "left")
    joined = marked.select("file", "block", F.coalesce("inside", F.lit(False)).alias("inside"), "value").mapInArrow(_join_lines, RECORD)

    pieces = joined.where(F.col("piece") != WHOLE)
    order = Window.partitionBy("file").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (
        pieces.withColumn("number", F.count_if(F.col("piece") == BEGUN).over(order))
        .groupBy("file", "number")
        .agg(F.sort_array(F.collect_list(F.struct("block", "piece", "record"))).alias("pieces"), F.max("first").alias("first"))
        .select("file", F.array_join("pieces.record", "\n").alias("record"), "first")
    )
    whole = joined.where(F.col("piece") == WHOLE).select("file", "record", "first")
    records = whole.unionByName(crossing).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    return records.where("record <> ''")
