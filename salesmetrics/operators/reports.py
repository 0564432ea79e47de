"""Print layout of report datasets: cell text, pages and page plans.

Reports are bounded (a top-k or a grouped summary), so paging windows run
over report rows only, never over sales lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmetrics.functions import cell_text, shorten
from salesmetrics.operators.ranking import RECENT_SALES_SQL

# Rows per printed page: wide reports (more than six columns) fit fewer.
NARROW_PAGE_ROWS = 28
WIDE_PAGE_ROWS = 18
NARROW_COLUMNS = 6
# Cells longer than this many characters are cut to 35 and an ellipsis.
MAX_CELL_LENGTH = 38
EMPTY_REPORT_TEXT = "No records found."


def rows_per_page(columns: int) -> int:
    return NARROW_PAGE_ROWS if columns <= NARROW_COLUMNS else WIDE_PAGE_ROWS


def report_pages(report: DataFrame, order_by: str = "rank") -> DataFrame:
    """Cells as shortened text with page, page count and line on the page.

    ``report`` is a ranked report; ``order_by`` gives its row order and is not
    printed. An empty report gives one page saying ``No records found.``.
    """
    spark = report.sparkSession
    cols = [c for c in report.columns if c != order_by]
    per_page = rows_per_page(len(cols))
    # A report is bounded (a top-k or a grouped summary): keep it for the
    # count and the layout rather than computing it twice.
    report = report.persist()
    n = report.count()
    if n == 0:
        placeholder = [(1, 1, 1, EMPTY_REPORT_TEXT, *[""] * (len(cols) - 1))]
        schema = "page int, page_count int, line int, " + ", ".join(f"`{c}` string" for c in cols)
        return spark.createDataFrame(placeholder, schema)
    types = {f.name: f.dataType for f in report.schema.fields}
    r = F.row_number().over(Window.orderBy(order_by))
    page = F.floor((F.col("_r") - 1) / per_page) + 1
    return (
        report.withColumn("_r", r)
        .select(
            page.cast("int").alias("page"),
            F.lit((n + per_page - 1) // per_page).cast("int").alias("page_count"),
            (F.col("_r") - (page - 1) * per_page).cast("int").alias("line"),
            *[shorten(cell_text(c, types[c]), MAX_CELL_LENGTH, MAX_CELL_LENGTH - 3).alias(c) for c in cols],
        )
        .orderBy("page", "line")
    )


def page_plan(
    spark: SparkSession, datasets: dict[str, DataFrame], titles: dict[str, str], order_by: str = "rank"
) -> DataFrame:
    """For each dataset, one row per page with the 1-based row range it holds.

    The column ``order_by`` is not printed and takes no room on a page. Row counts of all datasets come from one job (a union of counts).
    """
    counts = reduce(
        DataFrame.unionByName,
        [
            ds.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(i).alias("_pos"),
                F.lit(name).alias("name"),
                F.lit(titles[name]).alias("title"),
                F.lit(rows_per_page(len([c for c in ds.columns if c != order_by]))).alias("_per"),
                "n",
            )
            for i, (name, ds) in enumerate(datasets.items())
        ],
    )
    pages = counts.select(
        "*",
        F.greatest(F.lit(1), F.ceil(F.col("n") / F.col("_per"))).cast("int").alias("page_count"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.col("page_count"))).alias("page"))
    first = (F.col("page") - 1) * F.col("_per") + 1
    last = F.least(F.col("page") * F.col("_per"), F.col("n"))
    return pages.select(
        "name",
        "title",
        F.col("page").cast("int").alias("page"),
        "page_count",
        F.when(F.col("n") > 0, first).cast("int").alias("first_row"),
        F.when(F.col("n") > 0, last).cast("int").alias("last_row"),
        "_pos",
    ).orderBy("_pos", "page").drop("_pos")


def _report_pages_sql() -> str:
    text = {
        "order_id": "order_id", "date": "date", "product_name": "product_name", "category": "category",
        "brand": "brand", "quantity": "quantity::VARCHAR", "revenue": "revenue::VARCHAR",
        "profit": "profit::VARCHAR", "city": "city", "region": "region", "sales_channel": "sales_channel",
        "payment_method": "payment_method",
    }
    cells = ", ".join(
        f"CASE WHEN length(coalesce({v}, '')) > {MAX_CELL_LENGTH} THEN substr({v}, 1, {MAX_CELL_LENGTH - 3}) || '...' "
        f"ELSE coalesce({v}, '') END AS {k}"
        for k, v in text.items()
    )
    per = WIDE_PAGE_ROWS
    return f"""
SELECT ((rank - 1) // {per} + 1)::INTEGER AS page,
       ((count(*) OVER () + {per - 1}) // {per})::INTEGER AS page_count,
       (rank - {per} * ((rank - 1) // {per}))::INTEGER AS line, {cells}
FROM ({RECENT_SALES_SQL}) ORDER BY rank
"""


# The printed recent-sales report (twelve columns, so wide pages).
REPORT_PAGES_SQL = _report_pages_sql()
