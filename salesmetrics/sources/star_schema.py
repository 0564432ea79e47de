"""The flat sales table as facts and dimensions, for reporting tools that want a star schema.

A line's keys are hashes of its own values, so facts are written in one pass
without a join or a shuffle, and a value keeps its key from one release to the
next. The dimensions are checked for keys that two entries share.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.functions import month_name, parse_date
from salesmetrics.schema import SALES_COLUMNS
from salesmetrics.session import checkpoint_root
from salesmetrics.sources.tables import commit_version, latest_version, new_version_path

# Dimension tables of text columns, and the key that facts have for each.
DIMENSIONS = {
    "dim_product": ("product_key", ["product_name", "category", "brand"]),
    "dim_place": ("place_key", ["city", "region"]),
}
TABLES = [*DIMENSIONS, "dim_date", "fact_sales"]
RELEASE = "release"


def _key(columns: list[str], seed: int) -> Column:
    """A hash that tells NULL from every text."""
    return F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.col(c).isNull(), F.coalesce(c, F.lit("")))])


def calendar(sales: DataFrame) -> DataFrame:
    """One row per day from the first to the last valid date of ``sales``."""
    day = parse_date("date")
    days = sales.agg(F.min(day).alias("first"), F.max(day).alias("last")).select(F.explode(F.sequence("first", "last")).alias("date"))
    return days.select(
        _date_key("date").alias("date_key"),
        "date",
        month_name("date").alias("month"),
        F.concat(F.lit("Q"), F.quarter("date")).alias("quarter"),
        F.month("date").isin(10, 11, 12).alias("festival_season"),
    )


def _date_key(day: str | Column) -> Column:
    return F.date_format(day, "yyyyMMdd").cast("int")


def publish_star_schema(sales: DataFrame, path: str) -> DataFrame:
    """Write the four tables as a new release under ``path``; return name and row count of each.

    All tables come from the files that ``sales`` names. Readers see the release
    (``read_star_table``) once all of it is written and every key of the facts has
    been found in its dimension. Facts keep all columns but those of the text
    dimensions; ``date_key`` is NULL without a valid date.
    """
    spark = sales.sparkSession
    checkpoint_root(spark)
    release = new_version_path(path, RELEASE)

    def write(rows: DataFrame, name: str) -> None:
        rows.write.mode("errorifexists").parquet(f"{release}/{name}")

    keys = {"date_key": _date_key(parse_date("date"))}
    for name, (key, columns) in DIMENSIONS.items():
        entries = sales.select(*columns).distinct().checkpoint()
        for seed in count():  # another seed only if two entries have the same hash
            keyed = entries.select(_key(columns, seed).alias(key), *columns)
            if not keyed.groupBy(key).count().where("count > 1").head(1):
                break
        write(keyed, name)
        keys[key] = _key(columns, seed)
    write(calendar(sales), "dim_date")
    described = {c for _, columns in DIMENSIONS.values() for c in columns}
    write(sales.select(*[k.alias(n) for n, k in keys.items()], *[c for c in SALES_COLUMNS if c not in described]), "fact_sales")

    tables = {name: spark.read.parquet(f"{release}/{name}") for name in TABLES}
    for name, key in [*((n, k) for n, (k, _) in DIMENSIONS.items()), ("dim_date", "date_key")]:
        used = tables["fact_sales"].select(key).where(F.col(key).isNotNull()).distinct()
        if used.join(tables[name], key, "left_anti").head(1):
            raise RuntimeError(f"fact_sales has a {key} that {name} lacks; did the sales table change meanwhile?")
    commit_version(spark, release)
    return spark.createDataFrame([(n, t.count()) for n, t in tables.items()], "name string, row_count long")


def read_star_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of the newest complete release."""
    return spark.read.parquet(f"{latest_version(spark, path, RELEASE)}/{name}")
