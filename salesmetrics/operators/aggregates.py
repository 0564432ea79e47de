"""Grouped report datasets and dashboard totals over the sales table.

All of these are one partial-plus-final aggregation (map-side combine, then
one shuffle of the pre-aggregated groups), so a hot key such as one city that
holds a large share of the rows costs no more than any other key. Windows and
sorts run only over the aggregated groups.

Conventions, fixed for every report:

* every row counts, repeated rows included; NULL keys form their own group
  unless a function says it drops them; text keys compare exactly as stored;
* money sums are exact decimal sums of the two-decimal values; rounded means
  and ratios round halves away from zero exactly (see ``functions.money``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions import cents_sum, money_sum, parse_date, round_ratio, year_month

# SQL fragments for the DuckDB statements of the same questions below.
PARSED_DATE_SQL = (
    r"try_strptime(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '%Y-%m-%d')::DATE"
)


def _exact_mean_sql(col: str, digits: int = 2) -> str:
    """DuckDB: mean of a two-decimal column, rounded half away from zero exactly."""
    a = f"(sum(round({col} * 100)::HUGEINT) * {10 ** digits})"
    b = f"(count({col})::HUGEINT * 100)"
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL ELSE "
        f"(sign({a}) * ((2 * abs({a}) + {b}) // (2 * {b})))::DOUBLE / {10 ** digits} END"
    )


def _money_sum_sql(col: str) -> str:
    return f"sum({col}::DECIMAL(18,2))::DOUBLE"


def measures(margin: bool = False) -> list[Column]:
    """orders, total_revenue, total_profit (and margin helpers) as aggregates."""
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    ]
    if margin:
        aggs += [
            cents_sum("profit_margin_pct").alias("_margin_cents"),
            F.count("profit_margin_pct").alias("_margin_n"),
        ]
    return aggs


def mean_r2(sum_cents: str, n: str) -> Column:
    """Rounded (2 decimals) mean from a cent sum and a count: whole cents, then units."""
    return round_ratio(sum_cents, n, digits=0) / 100


def grouped_measures(df: DataFrame, keys: list[str], margin: bool = False) -> DataFrame:
    """Lines, exact revenue and profit sums (and rounded mean margin) per group."""
    out = df.groupBy(*keys).agg(*measures(margin))
    cols = [*keys, "orders", "total_revenue", "total_profit"]
    if margin:
        return out.select(
            *cols, mean_r2("_margin_cents", "_margin_n").alias("average_profit_margin")
        )
    return out.select(*cols)


def _by_revenue(keys: list[str], revenue: str = "total_revenue") -> list[Column]:
    return [F.col(revenue).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


# ---------------------------------------------------------------- totals


def kpi_totals(df: DataFrame) -> DataFrame:
    """One row: number of lines, unrounded revenue and profit totals."""
    return df.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    )


KPI_TOTALS_SQL = f"""
SELECT count(*) AS total_orders, {_money_sum_sql('revenue')} AS total_revenue,
       {_money_sum_sql('profit')} AS total_profit
FROM sales_data
"""


def executive_summary(df: DataFrame) -> DataFrame:
    """One row: lines, revenue and profit, mean revenue per line and mean margin."""
    out = df.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        cents_sum("revenue").alias("_rev_cents"),
        F.count("revenue").alias("_rev_n"),
        cents_sum("profit_margin_pct").alias("_margin_cents"),
        F.count("profit_margin_pct").alias("_margin_n"),
    )
    return out.select(
        "total_orders",
        "total_revenue",
        "total_profit",
        mean_r2("_rev_cents", "_rev_n").alias("average_order_value"),
        mean_r2("_margin_cents", "_margin_n").alias("average_profit_margin"),
    )


EXECUTIVE_SUMMARY_SQL = f"""
SELECT count(*) AS total_orders,
       {_money_sum_sql('revenue')} AS total_revenue,
       {_money_sum_sql('profit')} AS total_profit,
       {_exact_mean_sql('revenue')} AS average_order_value,
       {_exact_mean_sql('profit_margin_pct')} AS average_profit_margin
FROM sales_data
"""


# ---------------------------------------------------------------- by region, month, category


def region_totals(df: DataFrame) -> DataFrame:
    """Unrounded revenue and profit per region, highest revenue first."""
    return (
        df.groupBy("region")
        .agg(money_sum("revenue").alias("total_revenue"), money_sum("profit").alias("total_profit"))
        .orderBy(*_by_revenue(["region"]))
    )


REGION_TOTALS_SQL = f"""
SELECT region, {_money_sum_sql('revenue')} AS total_revenue, {_money_sum_sql('profit')} AS total_profit
FROM sales_data GROUP BY region ORDER BY total_revenue DESC NULLS LAST, region ASC NULLS LAST
"""


def region_summary(df: DataFrame) -> DataFrame:
    """Lines, revenue, profit and mean margin per region, highest revenue first."""
    return grouped_measures(df, ["region"], margin=True).orderBy(*_by_revenue(["region"]))


REGION_SUMMARY_SQL = f"""
SELECT region, count(*) AS orders, {_money_sum_sql('revenue')} AS total_revenue,
       {_money_sum_sql('profit')} AS total_profit,
       {_exact_mean_sql('profit_margin_pct')} AS average_profit_margin
FROM sales_data GROUP BY region ORDER BY total_revenue DESC NULLS LAST, region ASC NULLS LAST
"""


def monthly_summary(df: DataFrame) -> DataFrame:
    """Lines, revenue and profit per calendar year-month (NULL for bad dates)."""
    with_month = df.withColumn("year_month", year_month(parse_date("date")))
    return grouped_measures(with_month, ["year_month"]).orderBy(F.col("year_month").asc_nulls_last())


MONTHLY_SUMMARY_SQL = f"""
SELECT strftime({PARSED_DATE_SQL}, '%Y-%m') AS year_month, count(*) AS orders,
       {_money_sum_sql('revenue')} AS total_revenue, {_money_sum_sql('profit')} AS total_profit
FROM sales_data GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def monthly_trend(df: DataFrame) -> DataFrame:
    """Revenue and count of order ids per year-month with a valid date."""
    return (
        df.withColumn("year_month", year_month(parse_date("date")))
        .where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(money_sum("revenue").alias("revenue"), F.count("order_id").alias("orders"))
        .orderBy("year_month")
    )


MONTHLY_TREND_SQL = f"""
SELECT strftime({PARSED_DATE_SQL}, '%Y-%m') AS year_month,
       {_money_sum_sql('revenue')} AS revenue, count(order_id) AS orders
FROM sales_data WHERE {PARSED_DATE_SQL} IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def category_summary(df: DataFrame) -> DataFrame:
    """Lines, revenue and profit per category, highest revenue first."""
    return grouped_measures(df, ["category"]).orderBy(*_by_revenue(["category"]))


CATEGORY_SUMMARY_SQL = f"""
SELECT category, count(*) AS orders, {_money_sum_sql('revenue')} AS total_revenue,
       {_money_sum_sql('profit')} AS total_profit
FROM sales_data GROUP BY category ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST
"""


def channel_payment_summary(df: DataFrame) -> DataFrame:
    """Lines, revenue and profit per (sales channel, payment method) pair."""
    keys = ["sales_channel", "payment_method"]
    return grouped_measures(df, keys).orderBy(*_by_revenue(keys))


CHANNEL_PAYMENT_SUMMARY_SQL = f"""
SELECT sales_channel, payment_method, count(*) AS orders,
       {_money_sum_sql('revenue')} AS total_revenue, {_money_sum_sql('profit')} AS total_profit
FROM sales_data GROUP BY sales_channel, payment_method
ORDER BY total_revenue DESC NULLS LAST, sales_channel ASC NULLS LAST, payment_method ASC NULLS LAST
"""


def city_summary(df: DataFrame) -> DataFrame:
    """Lines, revenue and profit per (city, region) pair as stored."""
    keys = ["city", "region"]
    return grouped_measures(df, keys).orderBy(*_by_revenue(keys))


CITY_SUMMARY_SQL = f"""
SELECT city, region, count(*) AS orders,
       {_money_sum_sql('revenue')} AS total_revenue, {_money_sum_sql('profit')} AS total_profit
FROM sales_data GROUP BY city, region
ORDER BY total_revenue DESC NULLS LAST, city ASC NULLS LAST, region ASC NULLS LAST
"""


def city_revenue(df: DataFrame) -> DataFrame:
    """Unrounded revenue per (city, region), lines missing either dropped."""
    return (
        df.where(F.col("city").isNotNull() & F.col("region").isNotNull())
        .groupBy("city", "region")
        .agg(money_sum("revenue").alias("total_revenue"))
        .orderBy(*_by_revenue(["city", "region"]))
    )


CITY_REVENUE_SQL = f"""
SELECT city, region, {_money_sum_sql('revenue')} AS total_revenue
FROM sales_data WHERE city IS NOT NULL AND region IS NOT NULL GROUP BY city, region
ORDER BY total_revenue DESC NULLS LAST, city, region
"""


def product_revenue(df: DataFrame) -> DataFrame:
    """Unrounded revenue per product name, lowest first."""
    return (
        df.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(money_sum("revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").asc_nulls_first(), "product_name")
    )


PRODUCT_REVENUE_SQL = f"""
SELECT product_name, {_money_sum_sql('revenue')} AS total_revenue
FROM sales_data WHERE product_name IS NOT NULL GROUP BY product_name
ORDER BY total_revenue ASC NULLS FIRST, product_name
"""


def revenue_share(df: DataFrame, key: str) -> DataFrame:
    """Revenue per non-null ``key`` and its percent of the total, to one decimal.

    The grand total is a window over the aggregated groups only.
    """
    grouped = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(money_sum("revenue").alias("total_revenue"), cents_sum("revenue").alias("_cents"))
    )
    everything = Window.partitionBy()
    return (
        grouped.withColumn("_grand", F.sum("_cents").over(everything))
        .select(key, "total_revenue", round_ratio("_cents", "_grand", digits=1, pre_scale=100).alias("share_pct"))
        .orderBy(*_by_revenue([key]))
    )


def _share_sql(key: str) -> str:
    a = "(sum(round(revenue * 100)::HUGEINT) * 1000)"
    b = "(sum(sum(round(revenue * 100)::HUGEINT)) OVER ())"
    return f"""
SELECT {key}, {_money_sum_sql('revenue')} AS total_revenue,
       CASE WHEN {b} IS NULL OR {b} = 0 THEN NULL
            ELSE (sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))::DOUBLE / 10 END
       AS share_pct
FROM sales_data WHERE {key} IS NOT NULL GROUP BY {key}
ORDER BY total_revenue DESC NULLS LAST, {key}
"""


def category_share(df: DataFrame) -> DataFrame:
    """Revenue per category and its percent of all categorised revenue."""
    return revenue_share(df, "category")


CATEGORY_SHARE_SQL = _share_sql("category")


def channel_share(df: DataFrame) -> DataFrame:
    """Revenue per sales channel and its percent of all revenue with a channel."""
    return revenue_share(df, "sales_channel")


CHANNEL_SHARE_SQL = _share_sql("sales_channel")


def payment_counts(df: DataFrame) -> DataFrame:
    """Lines per non-null payment method, most used first."""
    return (
        df.where(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("lines").desc(), "payment_method")
    )


PAYMENT_COUNTS_SQL = """
SELECT payment_method, count(*) AS lines FROM sales_data WHERE payment_method IS NOT NULL
GROUP BY payment_method ORDER BY lines DESC, payment_method
"""


def quarterly_performance(df: DataFrame, by_year: bool = False) -> DataFrame:
    """Revenue, profit and order-id count per stored quarter label.

    Years are pooled by default; ``by_year`` keeps the year of the parsed
    date as a leading key instead (lines without a valid date then drop out).
    """
    keys = ["quarter"]
    if by_year:
        df = df.withColumn("year", F.year(parse_date("date"))).where(F.col("year").isNotNull())
        keys = ["year", "quarter"]
    return (
        df.where(F.col("quarter").isNotNull())
        .groupBy(*keys)
        .agg(
            money_sum("revenue").alias("total_revenue"),
            money_sum("profit").alias("total_profit"),
            F.count("order_id").alias("orders"),
        )
        .orderBy(*keys)
    )


QUARTERLY_PERFORMANCE_SQL = f"""
SELECT quarter, {_money_sum_sql('revenue')} AS total_revenue, {_money_sum_sql('profit')} AS total_profit,
       count(order_id) AS orders
FROM sales_data WHERE quarter IS NOT NULL GROUP BY quarter ORDER BY quarter
"""

QUARTERS = ["Q1", "Q2", "Q3", "Q4"]


def margin_pivot(df: DataFrame) -> DataFrame:
    """Mean margin per product (rows) and quarter Q1..Q4 (columns)."""
    kept = df.where(
        F.col("product_name").isNotNull()
        & F.col("quarter").isNotNull()
        & F.col("profit_margin_pct").isNotNull()
    )
    pivoted = kept.groupBy("product_name").pivot("quarter", QUARTERS).agg(F.avg("profit_margin_pct"))
    return pivoted.select(
        "product_name", *[F.col(q).alias(q.lower()) for q in QUARTERS]
    ).orderBy("product_name")


MARGIN_PIVOT_SQL = """
SELECT product_name,
       avg(profit_margin_pct) FILTER (WHERE quarter = 'Q1') AS q1,
       avg(profit_margin_pct) FILTER (WHERE quarter = 'Q2') AS q2,
       avg(profit_margin_pct) FILTER (WHERE quarter = 'Q3') AS q3,
       avg(profit_margin_pct) FILTER (WHERE quarter = 'Q4') AS q4
FROM sales_data
WHERE product_name IS NOT NULL AND quarter IS NOT NULL AND profit_margin_pct IS NOT NULL
GROUP BY product_name ORDER BY product_name
"""


def distinct_categories(df: DataFrame) -> DataFrame:
    """Distinct category values, NULL included, in ascending order."""
    return df.select("category").distinct().orderBy(F.col("category").asc_nulls_last())


DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT category FROM sales_data ORDER BY category ASC NULLS LAST
"""


def return_rates(df: DataFrame) -> DataFrame:
    """Lines, returned lines and return rate (percent, 2 decimals) per product.

    A line counts as returned when its flag is exactly ``Yes``; NULL or other
    flags count as kept. Highest rate first, ties by product.
    """
    grouped = (
        df.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("return_flag") == "Yes").alias("returned"))
    )
    return grouped.select(
        "product_name", "lines", "returned",
        round_ratio("returned", "lines", digits=2, pre_scale=100).alias("return_rate_pct"),
    ).orderBy(F.col("return_rate_pct").desc_nulls_last(), "product_name")


RETURN_RATES_SQL = """
SELECT product_name, count(*) AS lines, count(*) FILTER (WHERE return_flag = 'Yes') AS returned,
       ((2 * (count(*) FILTER (WHERE return_flag = 'Yes'))::HUGEINT * 10000 + count(*)) // (2 * count(*)))::DOUBLE / 100
         AS return_rate_pct
FROM sales_data WHERE product_name IS NOT NULL GROUP BY product_name
ORDER BY return_rate_pct DESC NULLS LAST, product_name
"""


def brand_share_by_category(df: DataFrame) -> DataFrame:
    """Revenue of each brand within its category and its percent of the category.

    Shares use a window partitioned by category over the aggregated
    (category, brand) groups only. Lines missing category or brand drop out.
    """
    grouped = (
        df.where(F.col("category").isNotNull() & F.col("brand").isNotNull())
        .groupBy("category", "brand")
        .agg(money_sum("revenue").alias("total_revenue"), cents_sum("revenue").alias("_cents"))
    )
    per_category = Window.partitionBy("category")
    return (
        grouped.withColumn("_category_cents", F.sum("_cents").over(per_category))
        .select(
            "category", "brand", "total_revenue",
            round_ratio("_cents", "_category_cents", digits=1, pre_scale=100).alias("share_pct"),
        )
        .orderBy("category", F.col("total_revenue").desc_nulls_last(), "brand")
    )


BRAND_SHARE_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT category, brand, sum(revenue::DECIMAL(18,2))::DOUBLE AS total_revenue,
         sum(round(revenue * 100)::HUGEINT) AS c
  FROM sales_data WHERE category IS NOT NULL AND brand IS NOT NULL GROUP BY category, brand),
w AS (SELECT *, sum(c) OVER (PARTITION BY category) AS t FROM g)
SELECT category, brand, total_revenue,
       CASE WHEN t IS NULL OR t = 0 THEN NULL
            ELSE (sign(c * 1000) * sign(t) * ((2 * abs(c * 1000) + abs(t)) // (2 * abs(t))))::DOUBLE / 10 END AS share_pct
FROM w ORDER BY category, total_revenue DESC NULLS LAST, brand
"""


def segment_summary(df: DataFrame) -> DataFrame:
    """Lines, revenue, profit and mean margin per customer segment, highest revenue first."""
    return grouped_measures(df, ["customer_segment"], margin=True).orderBy(*_by_revenue(["customer_segment"]))


SEGMENT_SUMMARY_SQL = f"""
SELECT customer_segment, count(*) AS orders, {_money_sum_sql('revenue')} AS total_revenue,
       {_money_sum_sql('profit')} AS total_profit,
       {_exact_mean_sql('profit_margin_pct')} AS average_profit_margin
FROM sales_data GROUP BY customer_segment
ORDER BY total_revenue DESC NULLS LAST, customer_segment ASC NULLS LAST
"""


def discount_summary(df: DataFrame) -> DataFrame:
    """Lines, revenue, profit and mean margin per discount percent, lowest discount first.

    Shows what each discount level brings in and what it does to the margin.
    """
    return grouped_measures(df, ["discount_percent"], margin=True).orderBy(
        F.col("discount_percent").asc_nulls_last()
    )


DISCOUNT_SUMMARY_SQL = f"""
SELECT discount_percent, count(*) AS orders, {_money_sum_sql('revenue')} AS total_revenue,
       {_money_sum_sql('profit')} AS total_profit,
       {_exact_mean_sql('profit_margin_pct')} AS average_profit_margin
FROM sales_data GROUP BY discount_percent ORDER BY discount_percent ASC NULLS LAST
"""
