"""The daily run: new exports and form entries go in, a cleaned table and its reports come out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions import money_sum
from salesmetrics.sources.append import append_form_entries
from salesmetrics.sources.cleaning import clean_sales
from salesmetrics.sources.export import export_report_package
from salesmetrics.sources.feed import read_quarantine
from salesmetrics.sources.merge import merge_sales_feed
from salesmetrics.sources.tables import new_version_path, read_sales_table


def _described(sales: DataFrame) -> tuple[int, float | None]:
    return tuple(sales.agg(F.count(F.lit(1)), money_sum("revenue")).first())


def daily_sales_update(
    feed: DataFrame, entries: DataFrame, catalog: DataFrame, cities: DataFrame, table_path: str, out_dir: str
) -> DataFrame:
    """Merge ``feed`` and append ``entries`` to the sales table, then clean it and publish all reports.

    One row per stage: the table's rows and revenue as the stage leaves it, and
    how many lines it left out (quarantined, rejected or repeated). The stored
    table stays raw; a cleaned copy and the report package made from it go to a
    new ``run`` folder under ``out_dir``.

    A run that stopped half-way is simply started again: merged lines replace
    themselves by order id, and form entries that have landed are skipped.
    """
    spark = feed.sparkSession
    stages = [("start", *_described(read_sales_table(spark, table_path)), 0)]
    merged = merge_sales_feed(feed, table_path, f"{out_dir}/quarantine")
    stages.append(("merged", *_described(merged), read_quarantine(spark, f"{out_dir}/quarantine").count()))

    run = new_version_path(out_dir, "run")
    append_form_entries(entries, table_path, f"{run}/rejected_entries")
    appended = read_sales_table(spark, table_path)
    stages.append(("appended", *_described(appended), spark.read.parquet(f"{run}/rejected_entries").count()))

    cleaned = clean_sales(appended, catalog, cities, f"{run}/cleaned")
    rows, revenue = _described(cleaned)
    stages.append(("cleaned", rows, revenue, stages[-1][1] - rows))
    export_report_package(cleaned.withColumn("date", F.date_format("date", "yyyy-MM-dd")), f"{run}/reports")
    return spark.createDataFrame(stages, "stage string, row_count long, total_revenue double, left_out long")
