"""Loads, appends, generation, exports and views: round trips and laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmetrics.plans import jobs
from salesmetrics.operators import aggregates
from salesmetrics.schema import SALES_COLUMNS
from salesmetrics import streaming
from salesmetrics.sources import append, export, generate
from salesmetrics.sources.tables import read_sales, read_sales_table, read_table, sql_source, write_sales_table


def _feed_row(file_name, line, **fields):
    values = {c: "" for c in SALES_COLUMNS}
    values.update(
        order_id="ORD-1", date="2024-01-02", unit_price="100.0", discount_percent="5", selling_price="95.0",
        quantity="2", revenue="190.0", cost="130.0", profit="60.0", profit_margin_pct="31.58",
        festival_season="False",
    )
    values.update(fields)
    return (file_name, line, *[values[c] for c in SALES_COLUMNS])


def test_generator_is_deterministic_and_round_trips_through_csv(spark, small_dir, scratch):
    catalog = read_table(spark, small_dir, "product_catalog")
    cities = read_table(spark, small_dir, "city_regions")
    a = generate.generate_sales(spark, catalog, cities, n=2000, partitions=2)
    b = generate.generate_sales(spark, catalog, cities, n=2000, partitions=5)
    assert a.exceptAll(b).count() == 0
    back = generate.generate_to_csv(spark, catalog, cities, f"{scratch}/csv", n=2000)
    assert back.exceptAll(a).count() == 0 and a.exceptAll(back).count() == 0
    assert any(name.endswith(".csv") for name in os.listdir(f"{scratch}/csv"))
    stats = a.agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.min("quantity").alias("qmin"),
        F.countDistinct("order_id").alias("ids"), F.avg((F.col("return_flag") == "Yes").cast("int")).alias("ret"),
    ).first()
    assert stats.first >= dt.date(2024, 1, 1) and stats.last <= dt.date(2024, 12, 30)
    assert stats.qmin >= 1 and stats.ids == 2000 and 0.04 < stats.ret < 0.12
    # Category and region always follow the catalog and the city list.
    assert a.join(catalog, ["product_name", "category"], "left_anti").count() == 0
    assert a.join(cities, ["city", "region"], "left_anti").count() == 0
    with_brands = a.join(catalog.select("product_name", "brands"), "product_name")
    assert with_brands.where(~F.array_contains("brands", F.col("brand"))).count() == 0


def test_append_lands_each_entry_once(spark, small_dir, scratch):
    sales = read_sales(spark, small_dir)
    table = f"{scratch}/sales"
    write_sales_table(sales, table)
    entries = read_table(spark, small_dir, "manual_entries")
    before = aggregates.kpi_totals(read_sales_table(spark, table)).first()
    rejected = append.append_form_entries(entries, table, f"{scratch}/rejected")
    accepted = entries.dropDuplicates(["entry_id"]).where("revenue >= 0")
    after = aggregates.kpi_totals(read_sales_table(spark, table)).first()
    assert after.total_orders == before.total_orders + accepted.count()
    assert rejected.count() == entries.where("revenue < 0").select("entry_id").distinct().count()
    append.append_form_entries(entries, table)  # a second run adds nothing
    again = aggregates.kpi_totals(read_sales_table(spark, table)).first()
    assert again.total_orders == after.total_orders
    form = read_sales_table(spark, table).where(F.col("order_id").isNull() & F.col("month").isNull())
    assert form.where(F.col("city").isNotNull() | F.col("quantity").isNotNull()).count() == 0


def test_stream_skips_entries_that_a_batch_append_landed(spark, small_dir, scratch):
    table = f"{scratch}/sales"
    write_sales_table(read_sales(spark, small_dir).limit(10), table)
    entries = read_table(spark, small_dir, "manual_entries")
    entries.coalesce(1).write.parquet(f"{scratch}/arrivals")
    append.append_form_entries(entries.where("entry_id % 2 = 0"), table)
    stream = streaming.form_entry_stream(spark, f"{scratch}/arrivals")
    streaming.run_to_end(streaming.start_form_entry_append(stream, table, f"{scratch}/rejected", f"{scratch}/checkpoint"))
    ids = streaming.appended_entries(spark, table).select("entry_id")
    want = entries.where("revenue >= 0 or revenue is null").select("entry_id").distinct()
    assert ids.exceptAll(want).count() == 0 and want.exceptAll(ids).count() == 0


def test_report_of_an_empty_table_has_a_summary(spark, small_dir):
    empty = read_sales(spark, small_dir).limit(0)
    summary = export.report_datasets(empty)["executive_summary"].collect()
    assert summary == aggregates.executive_summary(empty).collect() and len(summary) == 1


def test_region_view_rounds_margins_once(spark, scratch):
    # the mean is just under 0.015, which rounding to six decimals first would lift to 0.02
    margins = spark.range(4_000_000).selectExpr("'North' AS region", "1.0D AS revenue", "1.0D AS profit",
                                                "IF(id % 2 = 0 OR id = 1, 0.01D, 0.02D) AS profit_margin_pct")
    margins.createOrReplaceTempView("margins")
    sql = export.REPORT_VIEW_SQL["report_region_summary"].format(source="margins")
    assert spark.sql(sql).first().average_profit_margin == 0.01


def test_report_package_manifest(spark, small_dir, scratch):
    manifest = export.export_report_package(read_sales(spark, small_dir), f"{scratch}/pkg").collect()
    got = {r.name: (r.title, r.row_count) for r in manifest}
    assert list(got) == export.PACKAGE_OUTPUTS
    assert got["channel_payment_summary"][0] == "Channel Payment Summary"
    assert got["raw_sales_sample"] == ("Raw Sales Sample", 500)
    assert got["schema"][1] == 22 and got["executive_summary"][1] == 1
    assert spark.read.parquet(f"{scratch}/pkg/top_products").count() == 20


def test_report_views_see_rows_appended_later(spark, small_dir, scratch):
    table = f"{scratch}/views_sales"
    write_sales_table(read_sales(spark, small_dir), table)
    for name in export.REPORT_VIEW_SQL:
        spark.catalog.dropTempView(name)
    listed = {r.view_name: r.row_count for r in export.create_report_views(spark, sql_source(spark, table)).collect()}
    assert set(listed) == set(export.REPORT_VIEW_SQL)
    entries = spark.createDataFrame(
        [(999_001, dt.datetime(2026, 1, 2), dt.date(2031, 7, 1), "Brand New Category", "p", "b", "North", 10.0, 1.0)],
        append.FORM_SCHEMA,
    )
    append.append_form_entries(entries, table)
    relisted = {r.view_name: r.row_count for r in export.create_report_views(spark, sql_source(spark, table)).collect()}
    assert relisted["report_category_summary"] == listed["report_category_summary"] + 1
    assert relisted["report_monthly_summary"] == listed["report_monthly_summary"] + 1
    for name in export.REPORT_VIEW_SQL:
        spark.catalog.dropTempView(name)


def test_reports_read_only_the_newest_load(spark, small_dir, scratch):
    table = f"{scratch}/sales_data.parquet"
    rows = read_table(spark, small_dir, "sales_data")
    write_sales_table(rows, table)
    write_sales_table(rows.where("region = 'East'"), table)
    east = rows.where("region = 'East'").count()
    assert jobs.kpi_totals(spark, scratch).first()[0] == east
    assert len(jobs._sales(spark, scratch).columns) == 22
    relation = sql_source(spark, table)
    assert spark.sql(f"SELECT count(*) FROM {relation}").first()[0] == east
    write_sales_table(rows, table)
    assert spark.sql(f"SELECT count(*) FROM {relation}").first()[0] == rows.count()
