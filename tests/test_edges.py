"""Five hand-made sales lines with ties, gaps, a loss, a NULL key, a second
year and one form-style line; expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmetrics.operators import aggregates, projections
from salesmetrics.schema import SALES_SCHEMA


def _line(order_id, date, product, category, brand, region, revenue, profit):
    row = {f.name: None for f in SALES_SCHEMA.fields}
    row.update(
        order_id=order_id, date=date, product_name=product, category=category, brand=brand,
        region=region, revenue=revenue, profit=profit,
    )
    return tuple(row[f.name] for f in SALES_SCHEMA.fields)


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        _line("ORD-1", "2024-01-15", "Laptops", "Computing", "Dell", "North", 1000.0, 200.0),
        _line("ORD-2", "2024-01-20", "Laptops", "Computing", "HP", "South", 500.0, -50.0),
        _line("ORD-3", "2024-03-02", "Tablets", "Mobile", "Apple", "North", 1500.0, 300.0),
        _line(None, "2024-04-10", "Cable", "Other", "Acme", "East", 0.0, 0.0),
        _line("ORD-5", "2025-01-05", "Routers", "Networking", "Asus", None, 900.0, 90.0),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_kpi_totals(edge):
    r = aggregates.kpi_totals(edge).first()
    assert (r.total_orders, r.total_revenue, r.total_profit) == (5, 3900.0, 540.0)


def test_region_totals_keep_null_group_in_revenue_order(edge):
    got = [(r.region, r.total_revenue) for r in aggregates.region_totals(edge).collect()]
    assert got == [("North", 2500.0), (None, 900.0), ("South", 500.0), ("East", 0.0)]


def test_months_never_merge_across_years(edge):
    got = [(r.year_month, r.orders) for r in aggregates.monthly_summary(edge).collect()]
    assert got == [("2024-01", 2), ("2024-03", 1), ("2024-04", 1), ("2025-01", 1)]


def test_monthly_trend_counts_order_ids_only(edge):
    got = {r.year_month: r.orders for r in aggregates.monthly_trend(edge).collect()}
    assert got["2024-04"] == 0 and got["2024-01"] == 2


def test_dates_that_do_not_parse(spark):
    texts = ["x", "2024-02-30", " 2024-05-06 ", "06/05/2024", "", None, "2024-12-30"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "order_id string, date string")
    got = [r.parsed_date for r in projections.parse_dates(df).orderBy("order_id").collect()]
    assert got == [None, None, dt.date(2024, 5, 6), None, None, None, dt.date(2024, 12, 30)]
    with pytest.raises(Exception):
        projections.parse_dates(df, errors="raise").collect()


def test_explorer_binds_a_quoted_category(spark, edge):
    odd = spark.createDataFrame([_line("Q1", "2024-02-01", "P", "Kid's", "B", "R", 5.0, 1.0)], SALES_SCHEMA)
    rows = projections.explore_category(edge.unionByName(odd), "Kid's").collect()
    assert [(r.rank, r.product_name) for r in rows] == [(1, "P")]


def test_pricing_rounds_half_away_from_zero_and_handles_zero_revenue(spark):
    df = spark.createDataFrame(
        [("a", 100.0, 0, 1), ("b", 0.0, 0, 3), ("c", 1999.0, 5, 2), ("d", None, 5, 2)],
        "order_id string, unit_price double, discount_percent int, quantity int",
    )
    got = {r.order_id: r for r in projections.derive_pricing(df, "0.65").collect()}
    assert got["a"].selling_price == 100.0 and got["a"].unit_cost == 65.0 and got["a"].profit_margin_pct == 35.0
    assert got["b"].revenue == 0.0 and got["b"].profit_margin_pct == 0.0
    # 1999 * 0.95 = 1899.05; 1999 * 0.65 = 1299.35
    assert got["c"].selling_price == 1899.05 and got["c"].unit_cost == 1299.35
    assert got["c"].profit == 1199.4 and got["c"].profit_margin_pct == 31.58
    assert got["d"].selling_price is None and got["d"].profit_margin_pct is None


def test_seasonal_quantity_is_exact_decimal(spark):
    df = spark.createDataFrame(
        [("jan", "2024-01-10", 20), ("may", "2024-05-10", 1), ("oct", "2024-10-10", 3), ("bad", "x", 3)],
        "order_id string, date string, quantity int",
    )
    got = {r.order_id: r.seasonal_quantity for r in projections.seasonal_quantity(df).collect()}
    assert got == {"jan": 23, "may": 1, "oct": 3, "bad": None}


def test_annual_summary_of_an_empty_table_is_one_row(spark):
    from salesmetrics.operators import profile

    rows = profile.annual_summary(spark.createDataFrame([], SALES_SCHEMA)).collect()
    assert len(rows) == 1 and rows[0].total_orders == 0 and rows[0].top_product is None
