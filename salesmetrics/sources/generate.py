"""Seeded synthetic sales lines, generated in parallel.

Every random draw of line ``i`` is a hash of (seed, i, draw name) mapped to
[0, 1), so a line depends only on the parameters and its own number: the
same seed gives the same rows at any partition count, and the work spreads
over ``spark.range`` partitions with no driver loop. Choices use inverse
cumulative weights; the Poisson quantity uses the inverse of its CDF. The
product catalog and city list are joined by a drawn index (both are
dimension tables; their size is checked before they are broadcast).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmetrics.functions import month_name
from salesmetrics.operators.ordering import dense_codes
from salesmetrics.operators.projections import BROADCAST_ROW_LIMIT, priced_columns, seasonal_factor

# Sales channels with their relative weights.
SALES_CHANNELS = [("Online", 40), ("Retail Store", 35), ("Distributor", 15), ("Corporate", 10)]
# Payment methods with their relative weights.
PAYMENT_METHODS = [
    ("UPI", 30), ("Credit Card", 25), ("Debit Card", 20), ("EMI", 15), ("Cash", 5), ("Net Banking", 5),
]
# Return flag: "Yes" for 8 in 100 lines.
RETURN_FLAGS = [("No", 92), ("Yes", 8)]
# Customer segments, drawn uniformly.
CUSTOMER_SEGMENTS = ["Individual", "Small Business", "Enterprise", "Student"]
# Discount percentages, drawn uniformly.
DISCOUNTS = [0, 5, 10, 15, 20, 25, 30]
# Unit cost as a share of the list price, drawn uniformly in this range.
COST_RATIO_RANGE = (0.55, 0.75)
# Mean of the Poisson draw for the base quantity.
POISSON_MEAN = 2.0

GENERATED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("month", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_percent", T.IntegerType()),
        T.StructField("selling_price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("profit_margin_pct", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("return_flag", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("festival_season", T.BooleanType()),
    ]
)

_UNIT = float(1 << 52)


def uniform(seed: int, draw: str) -> Column:
    """A [0, 1) number that depends only on (seed, line id, draw name)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(draw)), F.lit(1 << 52)) / _UNIT


def weighted_choice(u: Column, options: list[tuple[str, int]]) -> Column:
    """Inverse cumulative weights: option i when u falls in its share."""
    total = float(sum(w for _, w in options))
    expr, cum = None, 0.0
    for value, weight in options[:-1]:
        cum += weight / total
        expr = (F.when(u < cum, F.lit(value)) if expr is None else expr.when(u < cum, F.lit(value)))
    return expr.otherwise(F.lit(options[-1][0]))


def poisson(u: Column, mean: float = POISSON_MEAN, tail: float = 1e-15) -> Column:
    """Inverse CDF of a Poisson draw: the least k with u < P(X <= k)."""
    k, term, cdf = 0, math.exp(-mean), math.exp(-mean)
    expr = F.when(u < cdf, F.lit(0))
    while 1.0 - cdf > tail:
        k += 1
        term *= mean / k
        cdf += term
        expr = expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(k + 1))


def _indexed(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Number a dimension table 0..n-1 in key order (keys are unique); also its size.

    A table within the broadcast limit is numbered by one window over its
    rows; a larger one by distributed ranks.
    """
    n = df.count()
    if n <= BROADCAST_ROW_LIMIT:
        numbered = df.withColumn("_idx", (F.row_number().over(Window.orderBy(key)) - 1).cast("long"))
    else:
        codes = dense_codes(df.select(F.lit("k").alias("_g"), F.col(key)), "_g", key)
        numbered = df.join(codes.select(key, F.col("code").cast("long").alias("_idx")), key)
    return numbered, n


def generate_sales(
    spark: SparkSession,
    catalog: DataFrame,
    cities: DataFrame,
    n: int = 5000,
    seed: int = 42,
    start: str = "2024-01-01",
    days: int = 365,
    partitions: int | None = None,
) -> DataFrame:
    """n synthetic sales lines drawn from the catalog and city list."""
    products, n_products = _indexed(
        catalog.select("product_name", "category", "brands", "price_min", "price_max"), "product_name"
    )
    places, n_cities = _indexed(cities.select("city", "region"), "city")
    lines = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    drawn = lines.select(
        "id",
        F.floor(uniform(seed, "product") * n_products).alias("_p"),
        F.floor(uniform(seed, "city") * n_cities).alias("_c"),
        F.date_add(F.lit(dt.date.fromisoformat(start)), F.floor(uniform(seed, "day") * days).cast("int")).alias("date"),
        uniform(seed, "brand").alias("_ub"),
        uniform(seed, "price").alias("_up"),
        poisson(uniform(seed, "quantity")).alias("_q"),
        (F.floor(uniform(seed, "discount") * len(DISCOUNTS)) * 5).cast("int").alias("discount_percent"),
        (F.lit(COST_RATIO_RANGE[0]) + uniform(seed, "cost") * (COST_RATIO_RANGE[1] - COST_RATIO_RANGE[0])).alias("_ratio"),
        weighted_choice(uniform(seed, "channel"), SALES_CHANNELS).alias("sales_channel"),
        weighted_choice(uniform(seed, "payment"), PAYMENT_METHODS).alias("payment_method"),
        weighted_choice(uniform(seed, "return"), RETURN_FLAGS).alias("return_flag"),
        weighted_choice(uniform(seed, "segment"), [(s, 1) for s in CUSTOMER_SEGMENTS]).alias("customer_segment"),
    )
    def dim(table: DataFrame, n: int) -> DataFrame:
        return F.broadcast(table) if n <= BROADCAST_ROW_LIMIT else table

    joined = drawn.join(dim(products.withColumnRenamed("_idx", "_p"), n_products), "_p").join(
        dim(places.withColumnRenamed("_idx", "_c"), n_cities), "_c"
    )
    unit_price = F.round(F.col("price_min") + F.col("_up") * (F.col("price_max") - F.col("price_min")), -2)
    seasonal = F.greatest(
        F.lit(1), F.floor(F.col("_q").cast("decimal(10,0)") * seasonal_factor(F.month("date"))).cast("int")
    )
    base = joined.select(
        "id",
        "date",
        "product_name",
        "category",
        F.element_at("brands", (F.floor(F.col("_ub") * F.size("brands")) + 1).cast("int")).alias("brand"),
        unit_price.try_cast("decimal(18,2)").alias("_unit"),
        "discount_percent",
        seasonal.alias("quantity"),
        "_ratio",
        "city",
        "region",
        "sales_channel",
        "payment_method",
        "return_flag",
        "customer_segment",
    )
    unit_cost = F.round(F.col("_unit").cast("double") * F.col("_ratio"), 2).try_cast("decimal(18,2)")
    priced = base.select(
        "*", *priced_columns(F.col("_unit"), F.col("discount_percent"), F.col("quantity"), unit_cost)
    )
    return priced.select(
        F.concat(F.lit("ORD-"), (F.col("id") + 10000).cast("string")).alias("order_id"),
        "date",
        month_name("date").alias("month"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        "product_name",
        "category",
        "brand",
        F.col("_unit").cast("double").alias("unit_price"),
        "discount_percent",
        "selling_price",
        "quantity",
        "revenue",
        "cost",
        "profit",
        "profit_margin_pct",
        "city",
        "region",
        "sales_channel",
        "payment_method",
        "return_flag",
        "customer_segment",
        F.month("date").isin(10, 11, 12).alias("festival_season"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, no index column, into a new folder."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = GENERATED_SCHEMA) -> DataFrame:
    """Headed CSV with a declared schema (``schema=None`` infers types)."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def generate_to_csv(
    spark: SparkSession, catalog: DataFrame, cities: DataFrame, path: str, n: int = 5000, seed: int = 42,
    start: str = "2024-01-01", days: int = 365,
) -> DataFrame:
    """Generate, write as headed CSV and return the lines read back from it."""
    write_csv(generate_sales(spark, catalog, cities, n=n, seed=seed, start=start, days=days), path)
    return read_csv(spark, path)


