"""Physical plans: no Python row functions, pruned scans, top-k without a full sort."""

from __future__ import annotations

import re

import pytest

from salesmetrics.plans import jobs

LAZY_JOBS = [
    "kpi_totals", "executive_summary", "region_summary", "monthly_summary", "category_summary",
    "channel_payment_summary", "city_summary", "city_revenue", "product_revenue", "category_share",
    "payment_counts", "quarterly_performance", "margin_pivot", "top_products", "recent_sales",
    "top_brands", "best_product", "best_month", "dimension_leaders", "most_frequent_category",
    "derive_pricing", "derive_calendar", "seasonal_quantity", "parse_dates", "complete_cases",
    "explore_category", "enrich_lookup", "monthly_series", "monthly_series_by_region",
    "trend_forecast", "trend_forecast_by_category", "run_rate_forecast", "monthly_satisfaction",
    "monthly_target_status", "forecast_chart_data", "dataset_overview", "annual_summary",
    "date_features", "quick_insights", "return_rates", "brand_share_by_category",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_functions_in_plan(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan, name


def test_region_summary_reads_only_its_columns(spark, small_dir):
    plan = _plan(jobs.region_summary(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    for schema in schemas:
        fields = {f.split(":")[0] for f in schema.split(",")}
        assert fields == {"region", "revenue", "profit", "profit_margin_pct"}


def test_recent_sales_is_a_top_k_not_a_full_sort(spark, small_dir):
    plan = _plan(jobs.recent_sales(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_explorer_pushes_its_category_filter_to_the_scan(spark, small_dir):
    plan = _plan(jobs.explore_category(spark, small_dir))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Phones)]" in plan


def test_lookup_join_falls_back_to_shuffle_beyond_the_broadcast_limit(spark, odd_dir):
    from salesmetrics.operators import projections
    from salesmetrics.sources.tables import read_sales, read_table

    sales = read_sales(spark, odd_dir)
    cities, catalog = read_table(spark, odd_dir, "city_regions"), read_table(spark, odd_dir, "product_catalog")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = projections.enrich_lookup(sales, cities, catalog)
        large = projections.enrich_lookup(sales, cities, catalog, broadcast_limit=10)
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
