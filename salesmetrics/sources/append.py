"""Appending insert-form submissions to the sales table.

A submission fills seven sales columns (date, category, product, brand,
region, revenue, profit); the other fifteen stay NULL. Rules:

* an ``entry_id`` delivered more than once counts once;
* a negative revenue is rejected (and its id reported); everything else is
  accepted as entered: no text cleanup, no category check, any date;
* each accepted id lands exactly once, however often the append runs: the
  appended rows carry their ``entry_id``, and ids already in the table are
  skipped (an anti-join on the id, never a scan of whole rows).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.schema import FORM_COLUMNS, SALES_FIELDS
from salesmetrics.sources.tables import BASE_SEGMENT, append_segment, read_appended_column

FORM_SCHEMA = (
    "entry_id long, submitted_at timestamp, date date, category string, product_name string, "
    "brand string, region string, revenue double, profit double"
)


def form_rows(entries: DataFrame) -> DataFrame:
    """Submissions as 22-column sales rows (plus entry_id), date as text."""
    filled = {c: F.col(c) for c in FORM_COLUMNS}
    filled["date"] = F.date_format("date", "yyyy-MM-dd")
    cols = [
        (filled[name] if name in filled else F.lit(None)).cast(data_type).alias(name)
        for name, data_type in SALES_FIELDS
    ]
    return entries.select("entry_id", *cols)


def split_submissions(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected ids) after keeping one row per entry_id."""
    unique = entries.dropDuplicates(["entry_id"])
    accepted = unique.where(~(F.col("revenue") < 0) | F.col("revenue").isNull())
    rejected = unique.where(F.col("revenue") < 0).select("entry_id")
    return accepted, rejected


def not_landed(entries: DataFrame, table_path: str, but: str = BASE_SEGMENT) -> DataFrame:
    """The submissions whose id no appended segment holds, apart from the segment ``but``."""
    landed = read_appended_column(entries.sparkSession, table_path, "entry_id", "long", but)
    return entries.join(landed.where(F.col("entry_id").isNotNull()), "entry_id", "left_anti")


def append_form_entries(entries: DataFrame, table_path: str, rejects_path: str | None = None) -> DataFrame:
    """Append accepted, not-yet-landed submissions to the sales table.

    Returns the rejected entry ids (also written to ``rejects_path`` if given).
    """
    accepted, rejected = split_submissions(entries)
    append_segment(form_rows(not_landed(accepted, table_path)), table_path, f"form-{uuid.uuid4().hex[:12]}")
    if rejects_path:
        rejected.write.mode("append").parquet(rejects_path)
    return rejected
