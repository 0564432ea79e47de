"""Why revenue changed against the year before: units sold, list prices, discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions import cents, parse_date
from salesmetrics.operators.aggregates import PARSED_DATE_SQL
from salesmetrics.session import checkpoint_root

YEAR = 12
# revenue of all lines; then, of the lines with a quantity and a list price, units, list value and revenue
SUMS = ["revenue", "units", "listed", "priced"]


def explain_revenue_change(sales: DataFrame) -> DataFrame:
    """Each product's revenue per month and the year before, with four effects that add up to the change.

    Lines count that have a valid date, a product name and a revenue. Of those
    with a quantity and a list price, ``volume_effect`` is what the change in
    units would have brought at last year's revenue per unit, ``price_effect``
    what the change in list prices added at last year's discounts, and
    ``discount_effect`` the rest. Where one of the years lacks positive units or
    list value, the whole change counts as volume. ``other_effect`` is the change
    of the remaining lines. Months run from a year after the first one.

    Lines are summed per product and month once. Each sum then serves its own
    month and the one a year later, so that the years meet without a join.
    """
    checkpoint_root(sales.sparkSession)
    day = parse_date("date")
    money = cents("revenue").cast("decimal(20,0)")
    listed = cents("unit_price").cast("decimal(20,0)") * F.col("quantity")
    priced = listed.isNotNull()
    monthly = (
        sales.select("*", (F.year(day) * YEAR + F.month(day) - 1).alias("_month"), money.alias("_revenue"))
        .where("_month is not null and product_name is not null and _revenue is not null")
        .groupBy("product_name", "_month")
        .agg(
            F.sum("_revenue").alias("revenue"),
            F.sum(F.when(priced, F.col("quantity").cast("long"))).alias("units"),
            F.sum(listed).alias("listed"),
            F.sum(F.when(priced, F.col("_revenue"))).alias("priced"),
        )
        .checkpoint()
    )
    sums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) / (1 if c == "units" else 100) for c in SUMS]
    both = F.array(
        F.struct(F.col("_month"), *[s.alias(c) for s, c in zip(sums, SUMS)], *[F.lit(0.0).alias(f"{c}_0") for c in SUMS]),
        F.struct((F.col("_month") + YEAR).alias("_month"), *[F.lit(0.0).alias(c) for c in SUMS], *[s.alias(f"{c}_0") for s, c in zip(sums, SUMS)]),
    )
    first, last = monthly.agg(F.min("_month"), F.max("_month")).first()
    years = (
        monthly.select("product_name", F.explode(both).alias("m"))
        .select("product_name", "m.*")
        .groupBy("product_name", "_month")
        .agg(*[F.sum(c).alias(c) for c in [*SUMS, *[f"{c}_0" for c in SUMS]]])
        .where(F.col("_month").between(F.lit(first) + YEAR, F.lit(last)))
    )
    comparable = F.least("units", "listed", "units_0", "listed_0") > 0
    same_unit_value = F.col("units") * F.col("priced_0") / F.col("units_0")
    same_discount = F.col("listed") * F.col("priced_0") / F.col("listed_0")
    effect = lambda known, otherwise: F.when(comparable, known).otherwise(otherwise)
    return years.select(
        "product_name",
        F.format_string("%04d-%02d", F.floor(F.col("_month") / YEAR), F.col("_month") % YEAR + 1).alias("year_month"),
        "revenue",
        F.col("revenue_0").alias("previous_revenue"),
        effect(same_unit_value - F.col("priced_0"), F.col("priced") - F.col("priced_0")).alias("volume_effect"),
        effect(same_discount - same_unit_value, F.lit(0.0)).alias("price_effect"),
        effect(F.col("priced") - same_discount, F.lit(0.0)).alias("discount_effect"),
        ((F.col("revenue") - F.col("priced")) - (F.col("revenue_0") - F.col("priced_0"))).alias("other_effect"),
    )


EXPLAIN_REVENUE_CHANGE_SQL = f"""
WITH lines AS (
  SELECT product_name, date_trunc('month', {PARSED_DATE_SQL})::DATE AS month, revenue::DECIMAL(18,2) AS revenue, quantity,
         unit_price::DECIMAL(18,2) * quantity AS listed
  FROM sales_data WHERE revenue IS NOT NULL AND product_name IS NOT NULL AND {PARSED_DATE_SQL} IS NOT NULL),
m AS (
  SELECT product_name, month, sum(revenue)::DOUBLE AS r, coalesce(sum(quantity) FILTER (listed IS NOT NULL), 0)::DOUBLE AS u,
         coalesce(sum(listed), 0)::DOUBLE AS l, coalesce(sum(revenue) FILTER (listed IS NOT NULL), 0)::DOUBLE AS p
  FROM lines GROUP BY ALL),
y AS (
  SELECT coalesce(a.product_name, b.product_name) AS product_name, coalesce(a.month, b.month) AS month,
         coalesce(a.r, 0) AS r, coalesce(a.u, 0) AS u, coalesce(a.l, 0) AS l, coalesce(a.p, 0) AS p,
         coalesce(b.r, 0) AS r0, coalesce(b.u, 0) AS u0, coalesce(b.l, 0) AS l0, coalesce(b.p, 0) AS p0
  FROM m a FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM m) b
    ON a.product_name = b.product_name AND a.month = b.month)
SELECT product_name, strftime(month, '%Y-%m') AS year_month, r AS revenue, r0 AS previous_revenue,
       CASE WHEN least(u, l, u0, l0) > 0 THEN u * p0 / u0 - p0 ELSE p - p0 END AS volume_effect,
       CASE WHEN least(u, l, u0, l0) > 0 THEN l * p0 / l0 - u * p0 / u0 ELSE 0 END AS price_effect,
       CASE WHEN least(u, l, u0, l0) > 0 THEN p - l * p0 / l0 ELSE 0 END AS discount_effect,
       (r - p) - (r0 - p0) AS other_effect
FROM y WHERE month BETWEEN (SELECT min(month) + INTERVAL 1 YEAR FROM m) AND (SELECT max(month) FROM m)
"""
