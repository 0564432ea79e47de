"""The dashboard cube: one stored summary behind every filterable panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions import cents_sum, parse_date, year_month
from salesmetrics.operators.aggregates import PARSED_DATE_SQL, _money_sum_sql

DIMENSIONS = ["year_month", "region", "category", "sales_channel", "payment_method"]


def _grouped_by(dimensions: list[str]) -> str:
    return ",".join(d for d in DIMENSIONS if d in dimensions)


def dashboard_cube(sales: DataFrame) -> DataFrame:
    """Lines, revenue, profit and mean margin for every combination of values of every subset of the dimensions.

    ``grouped_by`` names the subset. Within it NULL is a value like any other,
    outside it a dimension is NULL. The lines are first reduced to the finest
    groups, so that only those are counted once for each of the 32 subsets.
    An empty table gives no rows.
    """
    finest = sales.groupBy(year_month(parse_date("date")).alias("year_month"), *DIMENSIONS[1:]).agg(
        F.count(F.lit(1)).alias("orders"),
        *[cents_sum(c).alias(c) for c in ("revenue", "profit", "profit_margin_pct")],
        F.count(F.nanvl("profit_margin_pct", F.lit(None))).alias("margins"),
    )
    names = [F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]
    total = lambda c: F.sum(c).cast("double") / 100
    return (
        finest.cube(*DIMENSIONS)
        .agg(
            F.concat_ws(",", *names).alias("grouped_by"),
            F.sum("orders").alias("orders"),
            total("revenue").alias("total_revenue"),
            total("profit").alias("total_profit"),
            F.try_divide(total("profit_margin_pct"), F.sum("margins")).alias("average_profit_margin"),
        )
        .select("grouped_by", *DIMENSIONS, "orders", "total_revenue", "total_profit", "average_profit_margin")
    )


def publish_dashboard_cube(sales: DataFrame, path: str) -> DataFrame:
    """Write the cube to the new folder ``path``, sorted so that a panel reads few row groups; return it."""
    dashboard_cube(sales).repartitionByRange("grouped_by", "year_month").sortWithinPartitions(
        "grouped_by", *DIMENSIONS
    ).write.mode("errorifexists").parquet(path)
    return sales.sparkSession.read.parquet(path)


def panel(cube: DataFrame, by: list[str], where: dict[str, str | None] | None = None) -> DataFrame:
    """A panel grouped by ``by``, of the lines whose dimensions have the values in ``where``."""
    where = where or {}
    chosen = [F.col(d).eqNullSafe(F.lit(v)) for d, v in where.items()]
    rows = cube.where(F.col("grouped_by") == _grouped_by([*by, *where]))
    return reduce(DataFrame.where, chosen, rows).select(
        *by, "orders", "total_revenue", "total_profit", "average_profit_margin"
    )


_NAMES = ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS)
DASHBOARD_CUBE_SQL = f"""
SELECT concat_ws(',', {_NAMES}) AS grouped_by, {', '.join(DIMENSIONS)}, count(*) AS orders,
       {_money_sum_sql('revenue')} AS total_revenue, {_money_sum_sql('profit')} AS total_profit,
       {_money_sum_sql('profit_margin_pct')} / nullif(count(profit_margin_pct), 0) AS average_profit_margin
FROM (SELECT *, strftime({PARSED_DATE_SQL}, '%Y-%m') AS year_month FROM sales_data)
GROUP BY CUBE ({', '.join(DIMENSIONS)})
"""
