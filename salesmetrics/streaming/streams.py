"""Structured Streaming versions of the loads and the live KPIs.

Sources are Parquet file streams read in arrival order (files by modification
time); every query keeps a checkpoint, so a stop and restart resumes from the
last committed micro-batch.

Exactly-once writes: each micro-batch writes its own table segment with
``replace_segment`` (dynamic partition overwrite), so a batch that is re-run
after a failure replaces what it wrote before instead of adding to it. Keys
that may be re-delivered (entry ids, file lines) are de-duplicated by
streaming state, which is also in the checkpoint; the state holds one key per
distinct submission or line. Aggregates (live KPIs) use complete output
mode: their state is one row per group, and each batch writes the whole
current answer to a new result folder; readers take the newest committed one.
Rejected ids and quarantined lines are logged per batch attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmetrics.functions import cents_sum, money_sum, round_ratio
from salesmetrics.schema import SALES_SCHEMA
from salesmetrics.sources.append import FORM_SCHEMA, form_rows, not_landed
from salesmetrics.sources.feed import FEED_SCHEMA, LINE_KEYS, type_feed
from salesmetrics.sources.tables import append_segment, current_snapshot, latest_version, new_version_path


def file_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files under ``source_dir`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _start(df: DataFrame, name: str, checkpoint_dir: str, handler: Callable, mode: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- form submissions


def _replace_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write rows as partition ``batch_id`` of one table; a retried batch replaces only itself."""
    (
        rows.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_form_entry_append(
    entries: DataFrame,
    table_path: str,
    rejects_path: str,
    checkpoint_dir: str,
    name: str = "form_entries",
    available_now: bool = True,
) -> StreamingQuery:
    """Append accepted submissions from a stream to the sales table.

    One row per entry_id (state), negative revenue rejected and its id
    recorded, everything else appended as entered (seven filled columns). Ids
    that a batch append has landed already are skipped.
    """
    unique = entries.dropDuplicates(["entry_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted = batch.where(~(F.col("revenue") < 0) | F.col("revenue").isNull())
        segment = f"stream-{name}-{batch_id:09d}"
        # a retried batch replaces its own segment, whose ids therefore do not count as landed
        append_segment(form_rows(not_landed(accepted, table_path, segment)), table_path, segment, replace_segment=True)
        _replace_batch(batch.where(F.col("revenue") < 0).select("entry_id"), rejects_path, batch_id)
        batch.unpersist()

    return _start(unique, name, checkpoint_dir, write_batch, "append", available_now)


def form_entry_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return file_stream(spark, source_dir, FORM_SCHEMA, files_per_batch)


def appended_entries(spark: SparkSession, table_path: str) -> DataFrame:
    """The submissions a stream appended: entry_id and the seven filled columns."""
    schema = (
        "entry_id long, date string, category string, product_name string, brand string, "
        "region string, revenue double, profit double, segment string"
    )
    return (
        spark.read.schema(schema)
        .parquet(current_snapshot(spark, table_path))
        .where(F.col("entry_id").isNotNull())
        .select("entry_id", "date", "category", "product_name", "brand", "region", "revenue", "profit")
    )


def start_monthly_entries(
    entries: DataFrame, result_path: str, checkpoint_dir: str, name: str = "monthly_entries", available_now: bool = True
) -> StreamingQuery:
    """Monthly totals of accepted submissions by business month, kept current.

    Months are never closed: a late or back-dated submission updates its
    month whenever it arrives (complete mode over a handful of month groups).
    """
    accepted = entries.dropDuplicates(["entry_id"]).where(~(F.col("revenue") < 0) | F.col("revenue").isNull())
    monthly = accepted.groupBy(F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.count("entry_id").alias("entries"),
        money_sum("revenue").alias("_rev"),
        money_sum("profit").alias("_prof"),
    )
    result = monthly.select(
        "year_month", "entries", F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_prof").cast("double").alias("total_profit"),
    )

    return _start(result, name, checkpoint_dir, _versioned(result_path), "complete", available_now)


# ---------------------------------------------------------------- export feed


def feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return file_stream(spark, source_dir, FEED_SCHEMA, files_per_batch)


def start_feed_load(
    feed: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    name: str = "feed_load",
    available_now: bool = True,
) -> StreamingQuery:
    """Type and validate export lines as they arrive; append loaded lines.

    A (file, line) delivered again is dropped by streaming state; failing
    lines go to quarantine with their first failing column.
    """
    unique = feed.dropDuplicates(LINE_KEYS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = type_feed(batch).persist()
        loaded = typed.where(F.col("failed_column").isNull()).drop("failed_column")
        append_segment(loaded, table_path, f"stream-{name}-{batch_id:09d}", replace_segment=True)
        failed = typed.where(F.col("failed_column").isNotNull()).select(*LINE_KEYS, "failed_column")
        _replace_batch(failed, quarantine_path, batch_id)
        typed.unpersist()

    return _start(unique, name, checkpoint_dir, write_batch, "append", available_now)


# ---------------------------------------------------------------- live KPIs


def sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return file_stream(spark, source_dir, SALES_SCHEMA, files_per_batch)


def _versioned(result_path: str):
    """Complete-mode handler: each batch writes the whole answer to a new folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(new_version_path(result_path, "result"))

    return write_batch


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest committed answer of a complete-mode stream."""
    return spark.read.parquet(latest_version(spark, result_path, "result"))


def start_live_kpis(
    sales: DataFrame, result_path: str, checkpoint_dir: str, name: str = "live_kpis", available_now: bool = True
) -> StreamingQuery:
    """Line count and exact revenue and profit totals over the lines so far."""
    totals = sales.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("revenue").alias("_rev"),
        money_sum("profit").alias("_prof"),
    ).select(
        "total_orders",
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_prof").cast("double").alias("total_profit"),
    )
    return _start(totals, name, checkpoint_dir, _versioned(result_path), "complete", available_now)


def start_live_region_summary(
    sales: DataFrame, result_path: str, checkpoint_dir: str, name: str = "live_regions", available_now: bool = True
) -> StreamingQuery:
    """The region summary report over the lines so far (one state row per region)."""
    grouped = sales.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("revenue").alias("_rev"),
        money_sum("profit").alias("_prof"),
        cents_sum("profit_margin_pct").alias("_margin_cents"),
        F.count("profit_margin_pct").alias("_margin_n"),
    )
    report = grouped.select(
        "region",
        "orders",
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_prof").cast("double").alias("total_profit"),
        (round_ratio("_margin_cents", "_margin_n", digits=0) / 100).alias("average_profit_margin"),
    )
    return _start(report, name, checkpoint_dir, _versioned(result_path), "complete", available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()

