"""Cleaning the sales table for reporting: dates, names and repeated lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions import parse_date
from salesmetrics.operators.projections import bounded_broadcast
from salesmetrics.schema import SALES_COLUMNS

# Unicode's white space, also where Java counts only ASCII's by default.
SPACES = r"(?U)\s+"
DAY_FIRST = r"(?U)^\s*(\d{2}/\d{2}/\d{4})\s*$"
NAMES = ["product_name", "brand", "city"]
REPAIRS = ["date", *NAMES]


def normal_form(text: str | Column) -> Column:
    """A name without outer white space, with single spaces inside, in lower case."""
    return F.lower(F.trim(F.regexp_replace(text, SPACES, " ")))


def repaired_date() -> Column:
    """The real day that the date text names as YYYY-MM-DD or DD/MM/YYYY, else NULL."""
    return F.coalesce(parse_date("date"), F.try_to_date(F.regexp_extract("date", DAY_FIRST, 1), "dd/MM/yyyy"))


def with_listed_names(sales: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """``sales`` with ``column`` in the spelling of ``names`` (one text column) where the normal forms agree."""
    spelling = names.toDF("_listed").where("_listed is not null").groupBy(normal_form("_listed").alias("_form")).agg(F.min("_listed").alias("_listed"))
    joined = sales.join(bounded_broadcast(spelling), normal_form(column) == F.col("_form"), "left")
    return joined.withColumn(column, F.coalesce("_listed", column)).drop("_form", "_listed")


def clean_sales(sales: DataFrame, catalog: DataFrame, cities: DataFrame, path: str) -> DataFrame:
    """Write the cleaned table and a report of the repairs to the new folder ``path``; return the table.

    Dates become calendar dates, and product, brand and city names take the
    catalogue's spelling. Lines with an order id that are then equal in all columns
    become one; lines without one all stay, since nothing shows that they are
    repeats. ``path``/repairs has the number of lines that each repair changed or removed.
    """
    rows = sales.select(*SALES_COLUMNS, *[F.col(c).alias(f"_{c}") for c in REPAIRS]).withColumn("date", repaired_date())
    lists = {
        "product_name": catalog.select("product_name"),
        "brand": catalog.select(F.explode("brands")),
        "city": cities.select("city"),
    }
    for column in NAMES:
        rows = with_listed_names(rows, lists[column], column)
    changed = [F.count_if(~F.col(c).cast("string").eqNullSafe(F.col(f"_{c}"))).alias(c) for c in REPAIRS]
    found = rows.agg(F.count(F.lit(1)).alias("lines"), *changed).first()
    # one more column tells lines without an order id apart, so that one shuffle serves both kinds
    own = F.when(F.col("order_id").isNull(), F.monotonically_increasing_id())
    rows.select(*SALES_COLUMNS, own.alias("_own")).dropDuplicates().drop("_own").write.mode("errorifexists").parquet(f"{path}/sales")
    cleaned = sales.sparkSession.read.parquet(f"{path}/sales")
    report = [*((c, found[c]) for c in REPAIRS), ("repeated lines", found["lines"] - cleaned.count())]
    sales.sparkSession.createDataFrame(report, "repair string, lines long").write.parquet(f"{path}/repairs")
    return cleaned
