"""Cross-report laws and exact arithmetic against Python's own numbers."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmetrics.functions import cents, money_sum, round_ratio
from salesmetrics.operators import aggregates
from salesmetrics.sources.tables import read_sales


def test_group_totals_add_up_to_the_kpis(spark, odd_dir):
    sales = read_sales(spark, odd_dir)
    kpi = aggregates.kpi_totals(sales).first()
    for report in (aggregates.region_totals(sales), aggregates.category_summary(sales), aggregates.city_summary(sales)):
        total = sum(r.total_revenue or 0 for r in report.collect())
        assert total == pytest.approx(kpi.total_revenue, rel=1e-12)
    orders = sum(r.orders for r in aggregates.monthly_summary(sales).collect())
    assert orders == kpi.total_orders


def test_shares_add_up_to_one_hundred(spark, odd_dir):
    rows = aggregates.category_share(read_sales(spark, odd_dir)).collect()
    assert sum(r.share_pct for r in rows) == pytest.approx(100, abs=0.05 * len(rows))


def _half_away(q: Fraction) -> int:
    n = abs(q.numerator) * 2 + q.denominator
    value = n // (2 * q.denominator)
    return value if q >= 0 else -value


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**15, 10**15), st.integers(-10**6, 10**6).filter(lambda b: b != 0)),
        min_size=1,
        max_size=60,
    )
)
def test_round_ratio_rounds_halves_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(round_ratio("a", "b", digits=2)).collect()]
    for (a, b), value in zip(pairs, got):
        want = _half_away(Fraction(a * 100, b))
        assert value == pytest.approx(want / 100, rel=1e-15, abs=0)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-10**13, 10**13), min_size=1, max_size=80))
def test_cents_and_money_sum_are_exact(spark, cent_values):
    values = [float(Decimal(c) / 100) for c in cent_values]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(cents("x")).collect()]
    assert got == cent_values
    total = df.agg(money_sum("x")).first()[0]
    exact = Decimal(sum(cent_values)) / 100
    assert Decimal(total) == Decimal(float(exact))


def test_half_cent_means_round_up_in_magnitude(spark):
    df = spark.createDataFrame([(0.01,), (0.02,)], "profit_margin_pct double")
    r = aggregates.grouped_measures(
        df.withColumn("region", F.lit("r")).withColumn("revenue", F.lit(1.0)).withColumn("profit", F.lit(1.0)),
        ["region"],
        margin=True,
    ).first()
    # mean 0.015 rounds to 0.02
    assert r.average_profit_margin == float(Decimal("0.015").quantize(Decimal("0.01"), ROUND_HALF_UP))
