"""Report package export and the report views.

The package writes the eight report datasets and the sales schema as named
Parquet outputs. All of them come from one read of the table: one DataFrame
(one pinned file listing, so appends made during the export are not mixed
in), seven grouped reports from a single grouping-sets aggregation, and the
recent-lines report from one top-k pass. Nothing copies the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.functions import cents_sum, parse_date, year_month
from salesmetrics.operators import aggregates, ranking
from salesmetrics.operators.aggregates import PARSED_DATE_SQL

# The report datasets of the package, in order.
REPORT_DATASETS = [
    "executive_summary",
    "region_summary",
    "monthly_summary",
    "category_summary",
    "top_products",
    "channel_payment_summary",
    "city_summary",
    "raw_sales_sample",
]
PACKAGE_OUTPUTS = [*REPORT_DATASETS, "schema"]


def title_of(name: str) -> str:
    """``channel_payment_summary`` -> ``Channel Payment Summary``."""
    return " ".join(w.capitalize() for w in name.split("_"))


# Grouping keys of the grouped report datasets.
REPORT_GROUPINGS = {
    "executive_summary": [],
    "region_summary": ["region"],
    "monthly_summary": ["year_month"],
    "category_summary": ["category"],
    "top_products": ["product_name", "brand", "category"],
    "channel_payment_summary": ["sales_channel", "payment_method"],
    "city_summary": ["city", "region"],
}
_ALL_KEYS = ["region", "year_month", "category", "product_name", "brand", "sales_channel", "payment_method", "city"]


def _grouping_id(keys: list[str]) -> int:
    """Spark's grouping_id for a set: bit i (from the left) is 1 when key i is rolled up."""
    n = len(_ALL_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(_ALL_KEYS) if k not in keys)


def shared_report_aggregate(sales: DataFrame) -> DataFrame:
    """Every grouped report's measures from one scan (grouping sets).

    Each line is expanded once per grouping inside the map stage and
    partially aggregated before a single shuffle; the result has one row per
    report group, tagged with ``_gid``.
    """
    base = sales.select(
        *[c for c in _ALL_KEYS if c != "year_month"],
        year_month(parse_date("date")).alias("year_month"),
        "revenue",
        "profit",
        "profit_margin_pct",
    )
    sets = [[F.col(k) for k in keys] for keys in REPORT_GROUPINGS.values()]
    return base.groupingSets(sets, *_ALL_KEYS).agg(
        *aggregates.measures(margin=True),
        cents_sum("revenue").alias("_rev_cents"),
        F.count("revenue").alias("_rev_n"),
        F.grouping_id().alias("_gid"),
    )


def _grouped_report(shared: DataFrame, name: str) -> DataFrame:
    keys = REPORT_GROUPINGS[name]
    rows = shared.where(F.col("_gid") == _grouping_id(keys))
    cols = [*keys, "orders", "total_revenue", "total_profit"]
    by_revenue = [F.col("total_revenue").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]
    if name == "executive_summary":
        # a global aggregate of its one row, so that an empty table has a summary too
        totals = ["total_revenue", "total_profit", "_rev_cents", "_rev_n", "_margin_cents", "_margin_n"]
        rows = rows.agg(F.coalesce(F.max("orders"), F.lit(0)).alias("orders"), *[F.max(c).alias(c) for c in totals])
        return rows.select(
            F.col("orders").alias("total_orders"),
            "total_revenue",
            "total_profit",
            aggregates.mean_r2("_rev_cents", "_rev_n").alias("average_order_value"),
            aggregates.mean_r2("_margin_cents", "_margin_n").alias("average_profit_margin"),
        )
    if name == "region_summary":
        return rows.select(
            *cols, aggregates.mean_r2("_margin_cents", "_margin_n").alias("average_profit_margin")
        ).orderBy(*by_revenue)
    if name == "monthly_summary":
        return rows.select(*cols).orderBy(F.col("year_month").asc_nulls_last())
    if name == "top_products":
        return ranking.rank_groups(rows.select(*cols), by_revenue, 20).select(
            "rank", *keys, "orders", "total_revenue", "total_profit"
        ).orderBy("rank")
    return rows.select(*cols).orderBy(*by_revenue)


def report_datasets(sales: DataFrame, shared: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight report datasets: seven from one grouping-sets aggregate, plus
    the most recent lines (a top-k over the same input)."""
    shared = shared if shared is not None else shared_report_aggregate(sales)
    out = {name: _grouped_report(shared, name) for name in REPORT_GROUPINGS}
    out["raw_sales_sample"] = ranking.recent_sales(sales, k=500)
    return {name: out[name] for name in REPORT_DATASETS}


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column, in table order: position, name and type."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def export_report_package(sales: DataFrame, out_dir: str) -> DataFrame:
    """Write every package output under ``out_dir`` and return the manifest.

    One consistent read: ``sales`` is a single DataFrame, so every output
    uses the same file listing; the grouped reports come from one persisted
    grouping-sets aggregate (report-sized), and the recent-lines report from
    one top-k pass.
    """
    spark = sales.sparkSession
    shared = shared_report_aggregate(sales).persist()
    try:
        outputs = {**report_datasets(sales, shared), "schema": schema_table(spark, sales)}
        rows = []
        for name in PACKAGE_OUTPUTS:
            path = f"{out_dir.rstrip('/')}/{name}"
            outputs[name].write.mode("errorifexists").parquet(path)
            rows.append((name, title_of(name), spark.read.parquet(path).count()))
    finally:
        shared.unpersist()
    manifest = spark.createDataFrame(rows, "name string, title string, row_count long")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/_manifest")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/_manifest")


# The report views and the queries behind them, over a sales relation named
# by {source}; they keep no row order.
REPORT_VIEW_SQL = {
    "report_region_summary": """
        SELECT region, orders, total_revenue, total_profit,
               CASE WHEN n > 0 THEN sign(cents) * ((2 * abs(cents) + n) div (2 * n)) / 100 END AS average_profit_margin
        FROM (SELECT region, count(*) AS orders,
                     CAST(sum(try_cast(revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
                     CAST(sum(try_cast(profit AS DECIMAL(18,2))) AS DOUBLE) AS total_profit,
                     sum(CAST(100 * try_cast(profit_margin_pct AS DECIMAL(18,2)) AS DECIMAL(20,0))) AS cents,
                     count(try_cast(profit_margin_pct AS DECIMAL(18,2))) AS n
              FROM {source} GROUP BY region)""",
    "report_monthly_summary": r"""
        SELECT date_format(try_to_date(regexp_extract(date, '^\\s*(\\d{{4}}-\\d{{2}}-\\d{{2}})\\s*$', 1), 'yyyy-MM-dd'), 'yyyy-MM') AS year_month,
               count(*) AS orders,
               CAST(sum(try_cast(revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
               CAST(sum(try_cast(profit AS DECIMAL(18,2))) AS DOUBLE) AS total_profit
        FROM {source} GROUP BY 1""",
    "report_category_summary": """
        SELECT category, count(*) AS orders,
               CAST(sum(try_cast(revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
               CAST(sum(try_cast(profit AS DECIMAL(18,2))) AS DOUBLE) AS total_profit
        FROM {source} GROUP BY category""",
}


def create_report_views(spark: SparkSession, source: str) -> DataFrame:
    """Create the three report views over ``source`` where absent; list them.

    ``source`` is a relation in SQL (a table name or ``parquet.`<path>```).
    Views are stored as SQL text and re-read the source at query time, so
    rows appended later appear in them. Existing views are left alone.
    """
    rows = []
    for name, sql in REPORT_VIEW_SQL.items():
        if not spark.catalog.tableExists(name):
            spark.sql(f"CREATE TEMPORARY VIEW {name} AS {sql.format(source=source)}")
        rows.append((name, spark.table(name).count()))
    return spark.createDataFrame(rows, "view_name string, row_count long")


def _report_sizes_sql() -> str:
    """DuckDB: (position, name, printed columns, rows) of every package output."""
    ym = f"strftime({PARSED_DATE_SQL}, '%Y-%m')"
    groups = {
        "executive_summary": ("5", "1"),
        "region_summary": ("5", "(SELECT count(*) FROM (SELECT region FROM sales_data GROUP BY region))"),
        "monthly_summary": ("4", f"(SELECT count(*) FROM (SELECT {ym} FROM sales_data GROUP BY 1))"),
        "category_summary": ("4", "(SELECT count(*) FROM (SELECT category FROM sales_data GROUP BY category))"),
        "top_products": ("6", "(SELECT least(20, count(*)) FROM (SELECT 1 FROM sales_data GROUP BY product_name, brand, category))"),
        "channel_payment_summary": ("5", "(SELECT count(*) FROM (SELECT 1 FROM sales_data GROUP BY sales_channel, payment_method))"),
        "city_summary": ("5", "(SELECT count(*) FROM (SELECT 1 FROM sales_data GROUP BY city, region))"),
        "raw_sales_sample": ("12", "(SELECT least(500, count(*)) FROM sales_data)"),
        "schema": ("3", "22"),
    }
    return "\nUNION ALL\n".join(
        f"SELECT {i} AS pos, '{name}' AS name, '{title_of(name)}' AS title, {c} AS cols, {n} AS n"
        for i, (name, (c, n)) in enumerate(groups.items())
    )


EXPORT_REPORT_PACKAGE_SQL = f"""
SELECT name, title, n::BIGINT AS row_count FROM ({_report_sizes_sql()}) ORDER BY pos
"""

PAGED_REPORT_PACKAGE_SQL = f"""
WITH sizes AS (SELECT *, CASE WHEN cols <= 6 THEN 28 ELSE 18 END AS per
               FROM ({_report_sizes_sql()}) WHERE name <> 'schema'),
pages AS (SELECT *, greatest(1, ceil(n / per))::INTEGER AS page_count FROM sizes),
each AS (SELECT *, unnest(generate_series(1, page_count)) AS page FROM pages)
SELECT name, title, page::INTEGER AS page, page_count,
       CASE WHEN n > 0 THEN ((page - 1) * per + 1)::INTEGER END AS first_row,
       CASE WHEN n > 0 THEN least(page * per, n)::INTEGER END AS last_row
FROM each ORDER BY pos, page
"""

CREATE_REPORT_VIEWS_SQL = f"""
SELECT 'report_region_summary' AS view_name, count(*) AS row_count FROM (SELECT region FROM sales_data GROUP BY region)
UNION ALL
SELECT 'report_monthly_summary', count(*) FROM (SELECT strftime({PARSED_DATE_SQL}, '%Y-%m') FROM sales_data GROUP BY 1)
UNION ALL
SELECT 'report_category_summary', count(*) FROM (SELECT category FROM sales_data GROUP BY category)
"""
