"""How the values of new lines differ from those of the stored table, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmetrics.operators.ordering import range_slices
from salesmetrics.schema import SALES_FIELDS
from salesmetrics.sources.feed import LOAD_SALES_FEED_SQL

# An order id and a date are new on every line.
NOT_COMPARED = ["order_id", "date"]
COMPARED = [(name, kind) for name, kind in SALES_FIELDS if name not in NOT_COMPARED]


def _values(lines: DataFrame, stored: int) -> DataFrame:
    """(column_name, number, text, stored, new): each value of the compared columns with its lines on one side."""
    cells = []
    for name, kind in COMPARED:
        numeric = isinstance(kind, T.NumericType)
        value = F.col(name).cast("double")
        cells.append(
            F.struct(
                F.lit(name).alias("column_name"),
                (F.when(~F.isnan(value), value) if numeric else F.lit(None).cast("double")).alias("number"),
                (F.lit(None) if numeric else F.col(name)).cast("string").alias("text"),
            )
        )
    cell = lines.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    return cell.select("*", F.lit(stored).cast("long").alias("stored"), F.lit(1 - stored).cast("long").alias("new"))


def compare_lines(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per column: percent missing on both sides and how far the other values' distributions are apart.

    ``difference`` runs from 0 (the same) to 1 (nothing in common). For text and
    flags it is half the summed difference of the values' shares, for numbers the
    greatest distance between the cumulative shares. NULL and NaN count as
    missing. A side without lines has no percentage, one without values no
    difference.

    Values are counted first. Running totals of numbers are taken within ranges
    of values and continued from range to range, so no column meets in one task.
    """
    spark = stored.sparkSession
    sides = ["stored", "new"]
    keys = ["column_name", "number", "text"]
    values = _values(stored, 1).unionByName(_values(new, 0)).groupBy(*keys).agg(*[F.sum(s).alias(s) for s in sides])
    counted = range_slices(values, "column_name", "number")
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counted.groupBy("column_name").agg(
        *[F.sum(s).alias(f"{s}_lines") for s in sides],
        *[F.sum(F.when(present, F.col(s)).otherwise(0)).alias(f"{s}_values") for s in sides],
    ).checkpoint()  # one row for each compared column
    shared = counted.where(present).join(F.broadcast(totals), "column_name")
    apart = lambda a, b: F.abs(F.try_divide(a, F.col("stored_values")) - F.try_divide(b, F.col("new_values")))

    texts = shared.where("text is not null").groupBy("column_name").agg((F.sum(apart(F.col("stored"), F.col("new"))) / 2).alias("difference"))

    numbers = shared.where("number is not null")
    slices = numbers.groupBy("column_name", "_pid").agg(*[F.sum(s).alias(f"_{s}") for s in sides])
    before = Window.partitionBy("column_name").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("column_name", "_pid", *[F.coalesce(F.sum(f"_{s}").over(before), F.lit(0)).alias(f"_{s}") for s in sides])
    within = Window.partitionBy("column_name", "_pid").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = numbers.select("*", *[F.sum(s).over(within).alias(f"_up_{s}") for s in sides]).join(starts, ["column_name", "_pid"])
    gap = apart(F.col("_stored") + F.col("_up_stored"), F.col("_new") + F.col("_up_new"))
    distances = running.groupBy("column_name").agg(F.max(gap).alias("difference"))

    missing = lambda s: (100 * F.try_divide(F.col(f"{s}_lines") - F.col(f"{s}_values"), F.col(f"{s}_lines"))).alias(f"{s}_missing_pct")
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(COMPARED)], "position int, column_name string")
    return (
        names.join(totals, "column_name", "left")
        .join(texts.unionByName(distances), "column_name", "left")
        .orderBy("position")
        .select("column_name", *[missing(s) for s in sides], "difference")
    )


def _compare_lines_sql(new_lines: str) -> str:
    """DuckDB: the same comparison of ``sales_data`` with the lines of the query ``new_lines``."""
    parts = []
    for i, (name, kind) in enumerate(COMPARED):
        numeric = isinstance(kind, T.NumericType)
        value = f"CASE WHEN NOT isnan({name}::DOUBLE) THEN {name}::DOUBLE END" if numeric else name
        gap = "max(abs(up_s - up_n))" if numeric else "sum(abs(s - n)) / 2"
        parts.append(f"""
SELECT {i} AS position, '{name}' AS column_name,
  (SELECT 100.0 * (count(*) - count(v)) / nullif(count(*), 0) FROM (SELECT {value} AS v FROM sales_data)) AS stored_missing_pct,
  (SELECT 100.0 * (count(*) - count(v)) / nullif(count(*), 0) FROM (SELECT {value} AS v FROM new_lines)) AS new_missing_pct,
  (SELECT {gap} FROM (
    SELECT s, n, sum(s) OVER (ORDER BY v) AS up_s, sum(n) OVER (ORDER BY v) AS up_n FROM (
      SELECT v, sum(s) / nullif(sum(sum(s)) OVER (), 0) AS s, sum(n) / nullif(sum(sum(n)) OVER (), 0) AS n FROM (
        SELECT {value} AS v, 1 AS s, 0 AS n FROM sales_data UNION ALL SELECT {value}, 0, 1 FROM new_lines)
      WHERE v IS NOT NULL GROUP BY v))) AS difference""")
    return f"WITH new_lines AS MATERIALIZED ({new_lines}) SELECT * EXCLUDE (position) FROM ({' UNION ALL '.join(parts)}) ORDER BY position"


COMPARE_NEW_EXPORT_SQL = _compare_lines_sql(LOAD_SALES_FEED_SQL.rsplit("ORDER BY", 1)[0])
