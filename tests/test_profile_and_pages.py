"""Profiling against brute force, and printed report layout."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmetrics.functions import cell_text
from salesmetrics.operators import profile, reports
from salesmetrics.sources.tables import read_sales


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    hot = [5.0] * 3000  # one value holds a large share of the rows
    values = list(rng.normal(100, 30, 5000).round(2)) + hot + list(rng.integers(0, 50, 2000).astype(float))
    df = spark.createDataFrame([(float(v), float(v) * 2 if i % 3 else None) for i, v in enumerate(values)], "a double, b double")
    got = {(r.column_name, r.q): r.value for r in profile.exact_quantiles(df, ["a", "b"]).collect()}
    b = np.array([v * 2 for i, v in enumerate(values) if i % 3])
    for q in profile.QUARTILES:
        assert got[("a", q)] == pytest.approx(np.quantile(values, q, method="linear"))
        assert got[("b", q)] == pytest.approx(np.quantile(b, q, method="linear"))


def test_exact_quantiles_of_tiny_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None)], "a double, b double")
    got = {(r.column_name, r.q): r.value for r in profile.exact_quantiles(df, ["a", "b"]).collect()}
    assert [got[("a", q)] for q in profile.QUARTILES] == [1.75, 2.5, 3.25]
    assert got[("b", 0.5)] is None


def test_approx_quartiles_are_values_within_rank_bound(spark, odd_dir):
    sales = read_sales(spark, odd_dir)
    approx = {r.column_name: r for r in profile.describe_columns_approx(sales).collect()}
    exact = {r.column_name: r for r in profile.describe_columns(sales).collect()}
    for col in ("revenue", "quantity", "profit_margin_pct"):
        values = np.sort(np.array([r[0] for r in sales.select(col).where(F.col(col).isNotNull()).collect()], float))
        n = len(values)
        for q, name in zip(profile.QUARTILES, ("p25", "p50", "p75")):
            v = approx[col][name]
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
        assert approx[col]["count"] == exact[col]["count"] == n
        assert approx[col]["mean"] == pytest.approx(values.mean())


def test_column_profile_counts_nulls_per_column(spark, odd_dir):
    sales = read_sales(spark, odd_dir)
    rows = profile.column_profile(sales).collect()
    assert [r.position for r in rows] == list(range(1, 23))
    pdf = sales.toPandas()
    for r in rows:
        assert r.null_count == int(pdf[r.column_name].isna().sum())
    types = {r.column_name: r.data_type for r in rows}
    assert types["quantity"] == "int" and types["revenue"] == "double" and types["festival_season"] == "boolean"


def test_validation_fails_the_job_on_a_failed_check(spark):
    df = spark.createDataFrame([(None, None)], "product_name string, revenue double")
    checks = {r.check: r for r in profile.validate_sales(df).collect()}
    assert not checks["has_required_columns"].passed
    assert "order_id" in checks["has_required_columns"].observed
    assert not checks["revenue_positive"].passed and not checks["top_product_exists"].passed
    with pytest.raises(profile.ValidationError):
        profile.assert_valid(profile.validate_sales(df))


def test_cell_text_is_plain_round_trip_decimal(spark):
    values = [11536200.0, 123.45, 0.0001, -67121.7, 1e21, 0.30000000000000004, 45600.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(cell_text("x", df.schema["x"].dataType)).collect()]
    assert got == ["11536200.0", "123.45", "0.0001", "-67121.7", "1000000000000000000000.0",
                   "0.30000000000000004", "45600.0", ""]
    for text, v in zip(got, values):
        if v is not None:
            assert float(text) == v


def test_report_pages_shorten_text_and_number_pages(spark):
    long38, long39 = "x" * 38, "é" * 39
    rows = [(i + 1, long38 if i == 0 else long39 if i == 1 else f"r{i}", i, 1.5 * i) for i in range(40)]
    df = spark.createDataFrame(rows, "rank int, order_id string, quantity int, revenue double")
    out = reports.report_pages(df).collect()
    assert len(out) == 40 and out[0].page_count == 2  # 3 columns -> 28 rows a page
    assert (out[27].page, out[27].line, out[28].page, out[28].line) == (1, 28, 2, 1)
    assert out[0].order_id == long38 and out[1].order_id == "é" * 35 + "..."
    assert out[3].quantity == "3" and out[3].revenue == "4.5"
