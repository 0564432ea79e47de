"""Checking sales lines against the pricing, calendar and lookup rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from salesmetrics.functions import month_name, parse_date
from salesmetrics.operators.aggregates import PARSED_DATE_SQL
from salesmetrics.operators.projections import bounded_broadcast

# Amounts may differ this much from the exact value. Differences are compared to six
# decimals, which leaves out what floating point adds to sums of money.
TOLERANCE = 0.01


def _off(value: str, exact: Column) -> Column:
    return F.round(F.abs(F.col(value) - exact), 6) > TOLERANCE


def rules() -> dict[str, tuple[list[str], Column]]:
    """Per rule: the columns that it uses, and whether a line breaks it.

    ``_day`` is the parsed date; columns that begin with ``listed_`` come from the
    lookup tables and are NULL for an unlisted city or product.
    """
    c = F.col
    listed = lambda value, values: ~F.coalesce(F.array_contains(values, c(value)), F.lit(False))
    margin = F.when(c("revenue") > 0, 100 * c("profit") / c("revenue")).otherwise(0.0)
    in_range = c("unit_price").between(c("listed_min"), c("listed_max"))
    return {
        "selling_price": (
            ["selling_price", "unit_price", "discount_percent"],
            _off("selling_price", c("unit_price") * (1 - c("discount_percent") / 100)),
        ),
        "revenue": (["revenue", "selling_price", "quantity"], _off("revenue", c("selling_price") * c("quantity"))),
        "profit": (["profit", "revenue", "cost"], _off("profit", c("revenue") - c("cost"))),
        "profit_margin_pct": (["profit_margin_pct", "profit", "revenue"], _off("profit_margin_pct", margin) | F.isnan("profit")),
        "month": (["month", "_day"], c("month") != month_name("_day")),
        "quarter": (["quarter", "_day"], c("quarter") != F.concat(F.lit("Q"), F.quarter("_day"))),
        "festival_season": (["festival_season", "_day"], c("festival_season") != F.month("_day").isin(10, 11, 12)),
        "region": (["region", "city"], listed("region", "listed_regions")),
        "category": (["category", "product_name"], listed("category", "listed_categories")),
        "brand": (["brand", "product_name"], listed("brand", "listed_brands")),
        "unit_price": (["unit_price", "product_name"], ~F.coalesce(in_range, F.lit(False))),
    }


def audit_sales_rules(sales: DataFrame, catalog: DataFrame, cities: DataFrame, path: str) -> DataFrame:
    """Write every violating line to the new folder ``path``, by rule, and return the counts per rule.

    ``checked`` counts lines that have all columns a rule uses, ``violations`` those
    of them that break it. Both are counted while the lines are written, in one
    scan. Not-a-number breaks each rule that uses it.
    """
    regions = cities.groupBy("city").agg(F.collect_set("region").alias("listed_regions"))
    products = catalog.groupBy("product_name").agg(
        F.collect_set("category").alias("listed_categories"),
        F.flatten(F.collect_list("brands")).alias("listed_brands"),
        F.min("price_min").alias("listed_min"),
        F.max("price_max").alias("listed_max"),
    )
    lines = (
        sales.withColumn("_day", parse_date("date"))
        .join(bounded_broadcast(regions), "city", "left")
        .join(bounded_broadcast(products), "product_name", "left")
    )
    counts, broken, seen = [], [], Observation()
    for name, (used, breaks) in rules().items():
        known = F.lit(True)
        for column in used:
            known = known & F.col(column).isNotNull()
        counts += [F.count_if(known).alias(f"{name} checked"), F.count_if(known & breaks).alias(f"{name} violations")]
        broken.append(F.when(known & breaks, F.lit(name)))
    (
        lines.observe(seen, *counts)
        .select(F.explode(F.array_compact(F.array(*broken))).alias("rule"), *sales.columns)
        .write.mode("errorifexists")
        .partitionBy("rule")
        .parquet(path)
    )
    found = seen.get
    rows = [(name, found[f"{name} checked"], found[f"{name} violations"]) for name in rules()]
    return sales.sparkSession.createDataFrame(rows, "rule string, checked long, violations long")


_AUDITED_SQL = f"""
WITH s AS (SELECT s.*, {PARSED_DATE_SQL} AS d, c.region AS listed_region, p.category AS listed_category, p.brands, price_min, price_max
           FROM sales_data s LEFT JOIN city_regions c ON s.city = c.city LEFT JOIN product_catalog p ON s.product_name = p.product_name)
"""


def _audit_sql() -> str:
    off = lambda value, exact: f"round(abs({value} - ({exact})), 6) > 0.01"
    tests = {
        "selling_price": ("selling_price + unit_price + discount_percent", off("selling_price", "unit_price * (1 - discount_percent / 100)")),
        "revenue": ("revenue + selling_price + quantity", off("revenue", "selling_price * quantity")),
        "profit": ("profit + revenue + cost", off("profit", "revenue - cost")),
        "profit_margin_pct": (
            "profit_margin_pct + profit + revenue",
            off("profit_margin_pct", "CASE WHEN revenue > 0 THEN 100 * profit / revenue ELSE 0 END"),
        ),
        "month": ("month || d", "month <> strftime(d, '%B')"),
        "quarter": ("quarter || d", "quarter <> 'Q' || quarter(d)"),
        "festival_season": ("festival_season::VARCHAR || d", "festival_season <> (month(d) >= 10)"),
        "region": ("region || city", "listed_region IS DISTINCT FROM region"),
        "category": ("category || product_name", "listed_category IS DISTINCT FROM category"),
        "brand": ("brand || product_name", "NOT coalesce(list_contains(brands, brand), false)"),
        "unit_price": ("unit_price::VARCHAR || product_name", "NOT coalesce(unit_price BETWEEN price_min AND price_max, false)"),
    }
    each = [
        f"SELECT '{name}' AS rule, count({known}) AS checked, count(*) FILTER (({known}) IS NOT NULL AND ({breaks})) AS violations FROM s"
        for name, (known, breaks) in tests.items()
    ]
    return _AUDITED_SQL + "\nUNION ALL\n".join(each)


AUDIT_SALES_RULES_SQL = _audit_sql()
