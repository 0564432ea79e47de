"""Reading and writing the stored tables.

Input tables are Parquet under a data folder, one ``<name>.parquet`` each.

A *sales table* written by this library is a folder of snapshots
(``snapshot=<time>-<id>``); readers use the newest committed one, so a
replace is one step and never deletes the previous contents. A snapshot is
split into ``segment=<name>`` sub-folders: the load is one segment and every
append (batch or streaming micro-batch) adds its own. Readers see the union
of the segments. Segments let a micro-batch be retried without duplication
(it replaces only its own segment) and keep appended rows next to the ids
they came from.

Appends and replacements may run at the same time. A replacement carries over
what was appended while it was being written, and an append that finds a newer
snapshot afterwards adds its segment there. Whoever comes first claims the
segment with a marker file, so it lands once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmetrics.schema import SALES_COLUMNS, SALES_SCHEMA

SEGMENT = "segment"
BASE_SEGMENT = "base"
SNAPSHOT = "snapshot"
# Writes into a snapshot that is not complete yet leave out the file that tells readers it is.
NO_MARKER = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
# Kept beside the sales columns: the file and line of an export line, the id of a form entry.
ORIGIN_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("entry_id", T.LongType()),
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 sales columns of a data folder's ``sales_data`` table, from its newest load on."""
    return spark.read.parquet(current_snapshot(spark, table_path(data_dir, "sales_data"))).select(*SALES_COLUMNS)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_path(path: str, prefix: str = SNAPSHOT) -> str:
    """A fresh ``<prefix>=<time>-<id>`` folder under ``path``; names sort by time."""
    return f"{path.rstrip('/')}/{prefix}={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str, prefix: str = SNAPSHOT) -> str | None:
    """The newest committed ``<prefix>=...`` folder under ``path`` (one with ``_SUCCESS``)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(f"{prefix}=") and fs.exists(fs.makeQualified(hpath).suffix(f"/{name}/_SUCCESS")):
            return f"{path.rstrip('/')}/{name}"
    return None


def current_snapshot(spark: SparkSession, path: str) -> str:
    """The folder holding the current contents of a sales table.

    A table written by ``write_sales_table`` keeps each replacement as a new
    snapshot folder and readers use the newest committed one; any other
    Parquet path is its own snapshot.
    """
    return latest_version(spark, path) or path


def appended_segments(spark: SparkSession, snapshot: str) -> set[str]:
    """Names of the segments in a snapshot folder, without the load."""
    fs, folder = _fs(spark, snapshot)
    names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    return {n.removeprefix(f"{SEGMENT}=") for n in names if n.startswith(f"{SEGMENT}=")} - {BASE_SEGMENT}


def carry_segments(spark: SparkSession, old: str, new: str, names: set[str]) -> None:
    """Copy the segments ``names`` of the snapshot ``old`` that ``new`` lacks and nobody else is copying."""
    for name in sorted(names - appended_segments(spark, new)):
        fs, claim = _fs(spark, f"{new}/_carried/{name}")
        if fs.createNewFile(claim):
            rows = spark.read.parquet(f"{old}/{SEGMENT}={name}").withColumn(SEGMENT, F.lit(name))
            rows.write.mode("append").option(*NO_MARKER).partitionBy(SEGMENT).parquet(new)


def write_sales_table(df: DataFrame, path: str, extra: list[str] | None = None) -> str:
    """Create or replace a sales table with ``df`` as its only segment.

    The rows go to a new snapshot folder inside ``path``; readers switch to
    it when its write commits, in one step, and earlier snapshots are left in
    place (nothing is deleted). ``extra`` names additional columns kept beside
    the 22 sales columns (such as source file and line). Returns the snapshot.
    """
    return write_snapshot(df.select(*(extra or []), *SALES_COLUMNS, F.lit(BASE_SEGMENT).alias(SEGMENT)), path)


def write_snapshot(rows: DataFrame, path: str, known: set[str] | None = None) -> str:
    """Replace a sales table with ``rows``, which name the segment of each line; returns the snapshot.

    ``known`` are the appended segments that the rows replace: by default, those
    there when the write starts. Segments appended since are carried over, once
    before readers see the new snapshot and once after, for an append that
    finished in between.
    """
    spark = rows.sparkSession
    old, target = current_snapshot(spark, path), new_version_path(path)
    known = appended_segments(spark, old) if known is None else known
    # The load goes straight to its folder: a write that deals rows to folders sorts all rows of each task.
    load = F.col(SEGMENT).eqNullSafe(BASE_SEGMENT)
    base = rows.where(load).drop(SEGMENT)
    base.write.mode("errorifexists").option(*NO_MARKER).parquet(f"{target}/{SEGMENT}={BASE_SEGMENT}")
    rows.where(~load).write.mode("append").option(*NO_MARKER).partitionBy(SEGMENT).parquet(target)
    carry_segments(spark, old, target, appended_segments(spark, old) - known)
    commit_version(spark, target)
    carry_segments(spark, old, target, appended_segments(spark, old) - known)
    return target


def read_stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of a sales table with their segment and what tells where they came from."""
    schema = T.StructType([*ORIGIN_FIELDS, *SALES_SCHEMA.fields, T.StructField(SEGMENT, T.StringType())])
    return spark.read.schema(schema).parquet(current_snapshot(spark, path))


def append_segment(df: DataFrame, path: str, segment: str, replace_segment: bool = False) -> None:
    """Add ``df`` to the current snapshot of the sales table as segment ``segment``.

    With ``replace_segment`` a rerun of the same segment replaces that
    segment (and only it) rather than adding to it, so a retried streaming
    micro-batch, whose segment only that batch writes, lands once.
    """
    writer = df.withColumn(SEGMENT, F.lit(segment)).write.partitionBy(SEGMENT)
    if replace_segment:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    spark = df.sparkSession
    snapshot = current_snapshot(spark, path)
    writer.parquet(snapshot)
    while (newest := current_snapshot(spark, path)) != snapshot:
        carry_segments(spark, snapshot, newest, {segment} & appended_segments(spark, snapshot))
        snapshot = newest


def commit_version(spark: SparkSession, version: str) -> None:
    """Mark a ``<prefix>=...`` folder that several writes have filled as complete."""
    fs, marker = _fs(spark, f"{version}/_SUCCESS")
    fs.create(marker, False).close()


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """The 22 sales columns of a sales table (all segments of its current snapshot)."""
    schema = T.StructType([*SALES_SCHEMA.fields, T.StructField(SEGMENT, T.StringType())])
    return spark.read.schema(schema).parquet(current_snapshot(spark, path)).select(*SALES_COLUMNS)


def read_appended_column(spark: SparkSession, path: str, column: str, data_type: str, but: str = BASE_SEGMENT) -> DataFrame:
    """One extra column of the segments appended to a sales table (NULL where they lack it).

    The load itself is not opened, nor is the segment named ``but``. A table
    that does not exist yet has no appended rows.
    """
    snapshot = current_snapshot(spark, path)
    fs, folder = _fs(spark, snapshot)
    if not fs.exists(folder):
        return spark.createDataFrame([], f"`{column}` {data_type}")
    return (
        spark.read.schema(f"`{column}` {data_type}, {SEGMENT} string")
        .parquet(snapshot)
        .where(F.col(SEGMENT).isNull() | ~F.col(SEGMENT).isin(BASE_SEGMENT, but))
        .select(column)
    )


def sql_source(spark: SparkSession, path: str) -> str:
    """A sales table as a relation for SQL text, which reads the newest load whenever it runs."""
    if latest_version(spark, path) is None:
        return f"parquet.`{path}`"
    newest = f"(SELECT max({SNAPSHOT}) FROM parquet.`{path}`)"
    return f"(SELECT {', '.join(SALES_COLUMNS)} FROM parquet.`{path}` WHERE {SNAPSHOT} = {newest})"
