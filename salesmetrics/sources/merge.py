"""Merging new export lines into the stored sales table.

A new line replaces all stored lines with its order id. All other stored lines
stay, those entered by form included, in the segments where they lie. The result
is a new snapshot, which readers see in one step once it is complete.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.operators.projections import bounded_broadcast
from salesmetrics.session import checkpoint_root
from salesmetrics.sources.feed import LINE_KEYS, dedupe_lines, type_feed
from salesmetrics.sources.tables import BASE_SEGMENT, SEGMENT, new_version_path, read_sales_table, read_stored_lines, write_snapshot


def merge_sales_feed(feed: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Merge raw export lines into the sales table; return the table after the merge.

    Lines are typed as in ``load_sales_feed``. Those that fail, and those without
    an order id, which no later merge could recognise, go to a new run folder under
    ``quarantine_path``. New lines that share an order id all stay. Merging the
    same lines again changes nothing.
    """
    spark = feed.sparkSession
    checkpoint_root(spark)
    unnamed = F.when(F.col("order_id").isNull(), "order_id")
    typed = type_feed(feed).withColumn("failed_column", F.coalesce(unnamed, "failed_column"))
    failed = typed.where(F.col("failed_column").isNotNull()).select(*LINE_KEYS, "failed_column")
    dedupe_lines(failed).write.mode("errorifexists").parquet(new_version_path(quarantine_path, "run"))
    new = dedupe_lines(typed.where(F.col("failed_column").isNull()).drop("failed_column")).checkpoint()

    stored = read_stored_lines(spark, table_path)
    read = {name for file in stored.inputFiles() for name in re.findall(f"/{SEGMENT}=([^/]+)/", file)}
    named = F.col("order_id").isNotNull()
    # lines without an order id match nothing and need not meet in one task
    others = stored.where(named).join(bounded_broadcast(new.select("order_id").distinct()), "order_id", "left_anti")
    merged = (
        stored.where(~named)
        .unionByName(others)
        .unionByName(new.withColumn(SEGMENT, F.lit(BASE_SEGMENT)), allowMissingColumns=True)
    )
    write_snapshot(merged, table_path, known=read)
    return read_sales_table(spark, table_path)
