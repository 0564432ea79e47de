"""Ranks within groups without gathering a group into one task.

A window ``row_number() over (partition by g order by v)`` sends every row of
a group to one task. ``dense_codes`` gives the same 0-based ranks of distinct
values at any size:

1. range-partition the distinct (group, value) pairs on (group, value) and
   checkpoint them, so each task holds one contiguous value range and the
   partition numbers are stable;
2. count rows per (partition, group) and collect those counts (partitions x
   groups numbers, independent of the data size);
3. turn them into per-partition starting offsets and add each row's rank
   inside its (partition, group) slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.session import checkpoint_root


def range_slices(pairs: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Pairs range-partitioned on (group, value), tagged with ``_pid``, checkpointed."""
    spark = pairs.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        pairs.repartitionByRange(parts, group, value)
        .sortWithinPartitions(group, value)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def slice_offsets(sliced: DataFrame, group: str, weight: str | None = None) -> dict[str, list[tuple[int, int, int]]]:
    """Per group: (partition, first rank, end rank) of every slice, in value order."""
    size = F.sum(weight) if weight else F.count(F.lit(1))
    counts = sliced.groupBy("_pid", group).agg(size.alias("_n")).collect()
    by_group: dict[str, list[tuple[int, int]]] = {}
    for r in counts:
        by_group.setdefault(r[group], []).append((r["_pid"], r["_n"]))
    out = {}
    for g, slices in by_group.items():
        running, spans = 0, []
        for pid, n in sorted(slices):
            spans.append((pid, running, running + n))
            running += n
        out[g] = spans
    return out


def dense_codes(pairs: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, code): 0-based rank of each distinct value within its group."""
    distinct = pairs.select(group, value).where(F.col(value).isNotNull()).distinct()
    sliced = range_slices(distinct, group, value)
    offsets = slice_offsets(sliced, group)
    rows = [(g, pid, start) for g, spans in offsets.items() for pid, start, _ in spans]
    spark = pairs.sparkSession
    starts = spark.createDataFrame(rows, f"`{group}` string, _pid int, _start long")
    local = F.row_number().over(Window.partitionBy("_pid", group).orderBy(value)) - 1
    return sliced.join(F.broadcast(starts), ["_pid", group]).select(
        group, value, (F.col("_start") + local).cast("int").alias("code")
    )
