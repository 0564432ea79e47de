"""Row-level derivations, filters and lookups over sales lines.

These are narrow transformations: they stay inside one whole-stage-codegen
span with the Parquet scan, so filters and column pruning reach the reader.
The lookup join broadcasts a dimension table only after checking its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions import month_name, parse_date
from salesmetrics.operators.aggregates import PARSED_DATE_SQL
from salesmetrics.schema import MODEL_COLUMNS

MONEY = "decimal(18,2)"

# Largest lookup table (rows) that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def _r2(c: Column) -> Column:
    return F.round(c, 2)


def priced_columns(unit: Column, discount: Column, quantity: Column, unit_cost: Column) -> list[Column]:
    """selling_price, revenue, unit_cost, cost, profit and profit_margin_pct.

    ``unit`` and ``unit_cost`` are cents-exact decimals; every rounding is to
    cents, halves away from zero. A NULL input makes every value NULL.
    """
    disc = discount.cast("decimal(10,0)")
    qty = quantity.cast("decimal(10,0)")
    known = unit.isNotNull() & disc.isNotNull() & qty.isNotNull()
    selling = F.when(known, _r2(unit * (F.lit(100) - disc) / F.lit(100))).cast(MONEY)
    cost_each = F.when(known, unit_cost).cast(MONEY)
    revenue = (selling * qty).cast("decimal(30,2)")
    profit = ((selling - cost_each) * qty).cast("decimal(30,2)")
    margin = (
        F.when(revenue.isNull(), F.lit(None))
        .when(revenue > 0, _r2(F.lit(100) * profit.cast("decimal(24,2)") / revenue.cast("decimal(20,2)")))
        .otherwise(F.lit(0))
    )
    return [
        selling.cast("double").alias("selling_price"),
        revenue.cast("double").alias("revenue"),
        cost_each.cast("double").alias("unit_cost"),
        (cost_each * qty).cast("double").alias("cost"),
        profit.cast("double").alias("profit"),
        margin.cast("double").alias("profit_margin_pct"),
    ]


def derive_pricing(df: DataFrame, cost_ratio: float | str | Decimal = "0.65") -> DataFrame:
    """Selling price, revenue, unit cost, cost, profit and margin from list prices.

    Exact decimal arithmetic; each rounding is to cents, halves away from zero.
    """
    unit = F.col("unit_price").try_cast(MONEY)
    unit_cost = _r2(unit * F.lit(Decimal(str(cost_ratio)))).cast(MONEY)
    return df.select(
        "order_id", *priced_columns(unit, F.col("discount_percent"), F.col("quantity"), unit_cost)
    )


def derive_pricing_sql(cost_ratio: str = "0.65") -> str:
    """DuckDB statement of derive_pricing for a given cost ratio."""
    return f"""
WITH b AS (
  SELECT order_id, unit_price::DECIMAL(18,2) AS u, discount_percent::DECIMAL(10,0) AS d,
         quantity::DECIMAL(10,0) AS q FROM sales_data),
p AS (
  SELECT order_id, q,
         CASE WHEN u IS NULL OR d IS NULL OR q IS NULL THEN NULL ELSE round(u * (100 - d) / 100, 2) END AS sp,
         CASE WHEN u IS NULL OR d IS NULL OR q IS NULL THEN NULL ELSE round(u * {cost_ratio}, 2) END AS uc
  FROM b),
r AS (SELECT order_id, sp, uc, sp * q AS rev, uc * q AS cost, (sp - uc) * q AS prof,
             ((sp - uc) * q * 100)::HUGEINT AS a, (sp * q * 100)::HUGEINT AS b FROM p)
SELECT order_id, sp::DOUBLE AS selling_price, rev::DOUBLE AS revenue, uc::DOUBLE AS unit_cost,
       cost::DOUBLE AS cost, prof::DOUBLE AS profit,
       CASE WHEN rev IS NULL THEN NULL
            WHEN rev > 0 THEN (sign(a) * ((2 * abs(a * 10000) + b) // (2 * b)))::DOUBLE / 100
            ELSE 0 END AS profit_margin_pct
FROM r
"""


DERIVE_PRICING_SQL = derive_pricing_sql("0.65")


def derive_calendar(df: DataFrame) -> DataFrame:
    """Month name, quarter label and festival flag from each line's date."""
    d = parse_date("date")
    rows = df.select("order_id", d.alias("parsed_date"))
    m = F.month("parsed_date")
    return rows.select(
        "order_id",
        "parsed_date",
        month_name("parsed_date").alias("month"),
        F.when(F.col("parsed_date").isNotNull(), F.concat(F.lit("Q"), F.quarter("parsed_date").cast("string"))).alias("quarter"),
        F.when(F.col("parsed_date").isNotNull(), m.isin(10, 11, 12)).alias("festival_season"),
    )


DERIVE_CALENDAR_SQL = f"""
SELECT order_id, d AS parsed_date, strftime(d, '%B') AS month,
       CASE WHEN d IS NULL THEN NULL ELSE 'Q' || quarter(d)::VARCHAR END AS quarter,
       CASE WHEN d IS NULL THEN NULL ELSE month(d) IN (10, 11, 12) END AS festival_season
FROM (SELECT order_id, {PARSED_DATE_SQL} AS d FROM sales_data)
"""

# Seasonal demand factors by month of the date: festival months, January,
# early summer; every other month is 1.
SEASONAL_FACTORS = {10: "1.3", 11: "1.3", 12: "1.3", 1: "1.15", 5: "0.9", 6: "0.9"}


def seasonal_factor(month: Column) -> Column:
    expr = F.lit(Decimal("1"))
    for m, f in SEASONAL_FACTORS.items():
        expr = F.when(month == m, F.lit(Decimal(f))).otherwise(expr)
    return expr


def seasonal_quantity(df: DataFrame) -> DataFrame:
    """Quantity scaled by the month's demand factor, floored, never below one."""
    d = parse_date("date")
    scaled = F.floor(F.col("quantity").cast("decimal(10,0)") * seasonal_factor(F.month(d)))
    value = F.greatest(F.lit(1), scaled.cast("long")).cast("int")
    return df.select(
        "order_id",
        "quantity",
        F.when(F.col("quantity").isNotNull() & d.isNotNull(), value).alias("seasonal_quantity"),
    )


SEASONAL_QUANTITY_SQL = f"""
SELECT order_id, quantity,
  CASE WHEN quantity IS NULL OR d IS NULL THEN NULL ELSE greatest(1, floor(quantity::DECIMAL(10,0) *
    CASE WHEN month(d) IN (10, 11, 12) THEN 1.3 WHEN month(d) = 1 THEN 1.15
         WHEN month(d) IN (5, 6) THEN 0.9 ELSE 1 END))::INTEGER END AS seasonal_quantity
FROM (SELECT order_id, quantity, {PARSED_DATE_SQL} AS d FROM sales_data)
"""


def parse_dates(df: DataFrame, col: str = "date", errors: str = "coerce") -> DataFrame:
    """Each line's date text as a calendar date.

    ``errors='coerce'`` gives NULL for text that is not a real ``YYYY-MM-DD``
    day; ``errors='raise'`` fails the job on the first such non-null text.
    """
    parsed = parse_date(col)
    if errors == "raise":
        parsed = F.when(
            F.col(col).isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("not a valid date: "), F.col(col))).cast("date"),
        ).otherwise(parsed)
    elif errors != "coerce":
        raise ValueError("errors must be 'coerce' or 'raise'")
    return df.select("order_id", F.col(col).alias("date"), parsed.alias("parsed_date"))


PARSE_DATES_SQL = f"SELECT order_id, date, {PARSED_DATE_SQL} AS parsed_date FROM sales_data"


def complete_cases(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The sixteen modelling columns (date parsed), lines with none missing; ``keep`` names further columns."""
    cols = [parse_date("date").alias("date") if c == "date" else F.col(c) for c in MODEL_COLUMNS]
    return df.select(*keep, *cols).where(" AND ".join(f"{c} IS NOT NULL" for c in MODEL_COLUMNS))


COMPLETE_CASES_SQL = (
    "SELECT * FROM (SELECT "
    + ", ".join(f"{PARSED_DATE_SQL} AS date" if c == "date" else c for c in MODEL_COLUMNS)
    + " FROM sales_data) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in MODEL_COLUMNS)
)


def explore_category(df: DataFrame, category: str, limit: int = 100) -> DataFrame:
    """Up to ``limit`` lines of one category, most recent first, with a rank.

    The category is bound as a value (never spliced into SQL text).
    """
    order = [
        F.col("_parsed").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("brand").asc_nulls_last(),
        F.col("revenue").asc_nulls_last(),
        F.col("date").asc_nulls_last(),
    ]
    rows = df.where(F.col("category") == F.lit(category)).select(
        "order_id", "date", "product_name", "brand", "revenue", parse_date("date").alias("_parsed")
    )
    top = rows.orderBy(*order).limit(limit)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "date", "product_name", "brand", "revenue")
        .orderBy("rank")
    )


def explore_category_sql(category: str, limit: int = 100) -> str:
    """DuckDB statement of explore_category (the value is quoted as a literal)."""
    literal = "'" + category.replace("'", "''") + "'"
    return f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {PARSED_DATE_SQL} DESC NULLS LAST, order_id ASC NULLS LAST,
           product_name ASC NULLS LAST, brand ASC NULLS LAST, revenue ASC NULLS LAST,
           date ASC NULLS LAST)::INTEGER AS rank, date, product_name, brand, revenue
  FROM sales_data WHERE category = {literal})
WHERE rank <= {limit} ORDER BY rank
"""


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``lookup`` for broadcast only if it has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap; a larger
    table is joined by shuffle (adaptive execution still handles skew).
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def _unique_lookup(lookup: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """One row per key, so a join never multiplies sales lines."""
    return lookup.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(alias))


def enrich_lookup(
    df: DataFrame, city_regions: DataFrame, product_catalog: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Attach the region of each line's city and the category of its product.

    Keys match exactly as stored; no match or a NULL key gives NULL. Lookups
    within ``broadcast_limit`` rows are broadcast; larger ones are joined by
    shuffle.
    """
    regions = bounded_broadcast(_unique_lookup(city_regions, "city", "region", "lookup_region"), broadcast_limit)
    categories = bounded_broadcast(
        _unique_lookup(product_catalog, "product_name", "category", "lookup_category"), broadcast_limit
    )
    return (
        df.select("order_id", "city", "product_name")
        .join(regions, "city", "left")
        .join(categories, "product_name", "left")
        .select("order_id", "city", "product_name", "lookup_region", "lookup_category")
    )


ENRICH_LOOKUP_SQL = """
SELECT s.order_id, s.city, s.product_name, c.region AS lookup_region, p.category AS lookup_category
FROM sales_data s
LEFT JOIN city_regions c ON s.city = c.city
LEFT JOIN product_catalog p ON s.product_name = p.product_name
"""
