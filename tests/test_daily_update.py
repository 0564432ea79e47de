"""The daily run, and appends that meet a replacement of the table."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from salesmetrics.schema import SALES_COLUMNS, SALES_SCHEMA
from salesmetrics.sources.append import FORM_SCHEMA, append_form_entries
from salesmetrics.sources.tables import read_sales_table, write_sales_table


def held_back(df, marker):
    """``df`` from a single task, which waits until the file ``marker`` exists and leaves room for other jobs."""

    def wait(batches):
        for _ in range(600):
            if os.path.exists(marker):
                break
            time.sleep(0.1)
        yield from batches

    return df.coalesce(1).mapInArrow(wait, df.schema)


@pytest.mark.parametrize("slow", ["load", "append"])
def test_an_append_during_a_load_is_kept(spark, scratch, slow):
    sales = lambda *ids: spark.createDataFrame([(i, *[None] * (len(SALES_COLUMNS) - 1)) for i in ids], SALES_SCHEMA)
    # a form entry made up for the test
    entry = spark.createDataFrame([(7, None, date(2025, 6, 1), "Audio", "made up", "y", "North", 5.0, 1.0)], FORM_SCHEMA)
    table, marker = f"{scratch}/sales", f"{scratch}/go"
    write_sales_table(sales("old"), table)
    load = lambda df: write_sales_table(df, table)
    append = lambda df: append_form_entries(df, table)
    jobs = {"load": (load, sales("new")), "append": (append, entry)}
    write, rows = jobs.pop(slow)
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(write, held_back(rows, marker))
        time.sleep(3)  # until the slow one has looked up the snapshot that it starts from
        other, quick = next(iter(jobs.values()))
        other(quick)
        open(marker, "w").close()
        running.result()
    found = sorted((r.order_id or "", r.product_name or "") for r in read_sales_table(spark, table).collect())
    assert found == [("", "made up"), ("new", "")]
    append_form_entries(entry, table)  # it is still known by its id
    assert read_sales_table(spark, table).count() == 2
