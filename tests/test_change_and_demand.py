"""Revenue change, column comparison, the dashboard cube and the demand forecast."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from salesmetrics.operators import aggregates, change, cube, demand, drift
from salesmetrics.plans import jobs
from salesmetrics.sources.tables import read_sales

from .oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.explain_revenue_change, change.EXPLAIN_REVENUE_CHANGE_SQL),
        (jobs.compare_new_export, drift.COMPARE_NEW_EXPORT_SQL),
        (jobs.publish_dashboard_cube, cube.DASHBOARD_CUBE_SQL),
    ],
)
def test_jobs_equal_their_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir, ordered=False, rel=1e-7)


def test_effects_add_up_to_the_change(spark, odd_dir):
    found = change.explain_revenue_change(read_sales(spark, odd_dir))
    effects = sum(F.col(f"{e}_effect") for e in ("volume", "price", "discount", "other"))
    off = F.abs(effects - (F.col("revenue") - F.col("previous_revenue")))
    assert found.agg(F.max(off)).first()[0] < 0.01


def test_comparison_is_symmetric_and_bounded(spark, small_dir):
    sales = read_sales(spark, small_dir)
    some, none = sales.where("region = 'West'"), sales.where("false")
    one = {r.column_name: r for r in drift.compare_lines(sales, some).collect()}
    other = {r.column_name: r for r in drift.compare_lines(some, sales).collect()}
    assert len(one) == 20
    assert all(math.isclose(one[c].difference, other[c].difference, abs_tol=1e-12) for c in one)
    assert {r.difference for r in drift.compare_lines(sales, sales).collect()} == {0.0}
    apart = drift.compare_lines(some, sales.where("region <> 'West'")).where("column_name = 'region'").first()
    assert math.isclose(apart.difference, 1.0)
    assert {(r.new_missing_pct, r.difference) for r in drift.compare_lines(sales, none).collect()} == {(None, None)}


def test_cube_answers_filtered_panels(spark, odd_dir, scratch):
    sales = read_sales(spark, odd_dir)
    stored = cube.publish_dashboard_cube(sales, f"{scratch}/cube")
    key = lambda rows: {(r.region, r.orders, r.total_revenue) for r in rows.collect()}
    assert key(cube.panel(stored, ["region"])) == key(aggregates.region_summary(sales))
    phones = sales.where("category = 'Phones' and payment_method is null")
    assert key(cube.panel(stored, ["region"], {"category": "Phones", "payment_method": None})) == key(
        aggregates.region_summary(phones)
    )
    assert cube.dashboard_cube(sales.where("false")).count() == 0


def test_forecast_beats_the_mean_and_does_not_look_ahead(spark, data_root):
    sales = read_sales(spark, f"{data_root}/sf0.01")
    found = demand.demand_forecast(sales).toPandas()
    assert len(found) == len(found.drop_duplicates(["product_name", "region", "year_month"])) == 6 * 175
    assert found.predicted_units.notna().all()
    past = found[found.units.notna()]
    lines = sales.where("trim(date) < '2025-10-01' and trim(date) like '____-__-__'")
    mean = lines.groupBy("product_name", "region").agg((F.sum("quantity") / 33).alias("mean")).toPandas()
    both = past.merge(mean, on=["product_name", "region"])
    assert ((both.units - both.predicted_units) ** 2).mean() < 0.8 * ((both.units - both["mean"]) ** 2).mean()

    late = F.trim("date").between("2025-10-01", "2025-12-31") & F.col("quantity").isNotNull()
    changed = sales.withColumn("quantity", F.when(late, 99).otherwise(F.col("quantity")))
    again = demand.demand_forecast(changed).toPandas()
    keys = ["product_name", "region", "year_month"]
    same = past.merge(again, on=keys)
    assert (same.predicted_units_x == same.predicted_units_y).all() and (same.units_x != same.units_y).any()


def test_forecast_of_short_histories(spark):
    months = lambda n: [("a", "x", f"2024-{m:02d}-05", 3) for m in range(1, n + 1)]
    make = lambda rows: spark.createDataFrame(rows, "product_name string, region string, date string, quantity int")
    assert demand.demand_forecast(make(months(3))).count() == 0
    assert demand.demand_forecast(make([("a", None, "2024-01-01", 1)])).count() == 0
    found = demand.demand_forecast(make(months(4) + [("new", "x", "2024-04-01", 2)])).collect()
    want = {("a", m): 3.0 for m in range(2, 5)} | {("new", m): 0.0 for m in range(2, 5)}
    assert {(r.product_name, int(r.year_month[-2:])): round(r.predicted_units, 9) for r in found if r.units is not None} == want
