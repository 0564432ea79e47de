"""Profiling and data-quality jobs over the sales table.

Whole-table statistics are single aggregations (one partial row per task,
merged once). Exact quartiles never gather a column's values in one task:
values are first reduced to (value, count) pairs, range-partitioned, and the
quartile positions are located from per-partition counts (see
``exact_quantiles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions import cents_sum, money_decimal_sum, money_sum, parse_date, round_ratio
from salesmetrics.operators.aggregates import PARSED_DATE_SQL, _exact_mean_sql, _money_sum_sql
from salesmetrics.operators.ranking import LEADER_DIMENSIONS, leader_key
from salesmetrics.schema import NUMERIC_COLUMNS, REQUIRED_COLUMNS, SALES_FIELDS
from salesmetrics.operators.ordering import range_slices, slice_offsets

QUARTILES = (0.25, 0.5, 0.75)


def dataset_overview(df: DataFrame) -> DataFrame:
    """One row: rows, columns, valid date range, totals, mean margin, return rate."""
    d = parse_date("date")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        F.avg("profit_margin_pct").alias("avg_profit_margin"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("return_flag") == "Yes"), F.count(F.lit(1))).alias("return_rate_pct"),
    )


DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS rows, 22::INTEGER AS columns, min({PARSED_DATE_SQL}) AS first_date,
       max({PARSED_DATE_SQL}) AS last_date, {_money_sum_sql('revenue')} AS total_revenue,
       {_money_sum_sql('profit')} AS total_profit, avg(profit_margin_pct) AS avg_profit_margin,
       100.0 * count(*) FILTER (WHERE return_flag = 'Yes') / count(*) AS return_rate_pct
FROM sales_data
"""


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type name, nullability and NULL count (one scan)."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    meta = df.sparkSession.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString(), f.nullable, f"c{i}") for i, f in enumerate(fields)],
        "column_name string, position int, data_type string, nullable boolean, _slot string",
    )
    long = counts.unpivot([], [f"c{i}" for i in range(len(fields))], "_slot", "null_count")
    return (
        meta.join(F.broadcast(long), "_slot")
        .select("column_name", "position", "data_type", "nullable", F.col("null_count").cast("long"))
        .orderBy("position")
    )


def _column_profile_sql() -> str:
    parts = []
    for i, (name, data_type) in enumerate(SALES_FIELDS):
        parts.append(
            f"SELECT '{name}' AS column_name, {i + 1} AS position, '{data_type.simpleString()}' AS data_type, "
            f"true AS nullable, count(*) FILTER (WHERE \"{name}\" IS NULL) AS null_count FROM sales_data"
        )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + ") ORDER BY position"


# The table as read: every column nullable, types as stored.
COLUMN_PROFILE_SQL = _column_profile_sql()


def _describe_common(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample stddev, min, max per column, as one long table."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("_pos"),
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__count").alias("count"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__stddev").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) for every non-null value of the given columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]))
    return df.select(pairs.alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, cols: list[str], quantiles=QUARTILES) -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics).

    1. Reduce each column to distinct (value, count) pairs; a value repeated
       by a third of the rows becomes one pair after the map-side combine.
    2. Range-partition the pairs by (column, value) and checkpoint them
       (``ordering.range_slices``), so every task holds one value range.
    3. Collect per-(partition, column) row counts (partitions x columns
       numbers) and locate the slices holding each wanted rank.
    4. Only those slices compute running counts to pick the order
       statistics, which are interpolated into quantiles.

    Returns (column_name, q, value) rows.
    """
    spark = df.sparkSession
    counts = _long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    sliced = range_slices(counts, "column_name", "value")
    spans = slice_offsets(sliced, "column_name", weight="n")
    totals = {c: (spans[c][-1][2] if c in spans else 0) for c in cols}

    wanted = []  # (column, rank, partition, first rank of the partition's slice)
    for c in cols:
        n = totals[c]
        for q in quantiles if n else ():
            pos = (n - 1) * q
            for rank in {int(pos), min(int(pos) + 1, n - 1)}:
                pid, start, _ = next(span for span in spans[c] if span[1] <= rank < span[2])
                wanted.append((c, rank, pid, start))
    at: dict[tuple[str, int], float] = {}
    if wanted:
        targets = spark.createDataFrame(wanted, "column_name string, rank long, _pid int, _start long")
        running = Window.partitionBy("_pid", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        located = (
            sliced.where(F.col("_pid").isin(sorted({w[2] for w in wanted})))
            .withColumn("_upto", F.sum("n").over(running))
            .join(F.broadcast(targets), ["_pid", "column_name"])
            .where(
                (F.col("rank") >= F.col("_start") + F.col("_upto") - F.col("n"))
                & (F.col("rank") < F.col("_start") + F.col("_upto"))
            )
            .select("column_name", "rank", "value")
            .collect()
        )
        at = {(r["column_name"], r["rank"]): r["value"] for r in located}
    out = []
    for c in cols:
        n = totals[c]
        for q in quantiles:
            if n == 0:
                out.append((c, q, None))
                continue
            pos = (n - 1) * q
            lo, hi = int(pos), min(int(pos) + 1, n - 1)
            v_lo, v_hi = at[(c, lo)], at[(c, hi)]
            out.append((c, q, v_lo + (v_hi - v_lo) * (pos - lo)))
    return spark.createDataFrame(out, "column_name string, q double, value double")


def _with_quartiles(common: DataFrame, quart: DataFrame) -> DataFrame:
    wide = quart.groupBy("column_name").pivot("q", list(QUARTILES)).agg(F.first("value"))
    renamed = wide.select(
        "column_name",
        *[F.col(f"`{q}`").alias(n) for q, n in zip(QUARTILES, ["p25", "p50", "p75"])],
    )
    return (
        common.join(renamed, "column_name", "left")
        .orderBy("_pos")
        .select("column_name", F.col("count").cast("long"), "mean", "stddev", "min", "p25", "p50", "p75", "max")
    )


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact count, mean, sample stddev, min, quartiles and max per numeric column."""
    cols = cols or NUMERIC_COLUMNS
    return _with_quartiles(_describe_common(df, cols), exact_quantiles(df, cols))


def describe_columns_approx(df: DataFrame, cols: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """As describe_columns, with quartiles from a mergeable quantile sketch.

    Each quartile is a value of the column whose rank is within n/accuracy of
    the exact rank; count, mean, stddev, min and max stay exact.
    """
    cols = cols or NUMERIC_COLUMNS
    sketch = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(c) for c in cols]
    )
    quart = sketch.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(c)[i].alias("value"))
                    for c in cols
                    for i, q in enumerate(QUARTILES)
                ]
            )
        ).alias("r")
    ).select("r.*")
    return _with_quartiles(_describe_common(df, cols), quart)


def _describe_sql(exact: bool = True) -> str:
    parts = []
    for i, c in enumerate(NUMERIC_COLUMNS):
        x = f"{c}::DOUBLE"
        qs = ", ".join(
            f"quantile_cont({x}, {q}) AS {n}" for q, n in zip(QUARTILES, ["p25", "p50", "p75"])
        )
        parts.append(
            f"SELECT {i} AS pos, '{c}' AS column_name, count({x}) AS count, avg({x}) AS mean, "
            f"stddev_samp({x}) AS stddev, min({x}) AS min, {qs}, max({x}) AS max FROM sales_data"
        )
    return (
        "SELECT column_name, count, mean, stddev, min, p25, p50, p75, max FROM (\n"
        + "\nUNION ALL\n".join(parts)
        + ") ORDER BY pos"
    )


DESCRIBE_COLUMNS_SQL = _describe_sql()


def validate_sales(df: DataFrame) -> DataFrame:
    """One pass/fail row per data-quality check, with the observed value as text."""
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    has = {c: c in present for c in ["revenue", "profit", "product_name"]}
    rev = money_decimal_sum("revenue") if has["revenue"] else F.lit(None).cast("decimal(38,2)")
    prof = money_decimal_sum("profit") if has["profit"] else F.lit(None).cast("decimal(38,2)")
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), rev.alias("_rev"), prof.alias("_prof"))
    if has["product_name"] and has["revenue"]:
        top = (
            df.where(F.col("product_name").isNotNull() & F.col("revenue").isNotNull())
            .groupBy("product_name")
            .agg(cents_sum("revenue").alias("_t"))
            .orderBy(F.col("_t").desc_nulls_last(), "product_name")
            .limit(1)
            .select(F.col("product_name").alias("_top"))
        )
        stats = stats.join(top, how="left")
    else:
        stats = stats.withColumn("_top", F.lit(None).cast("string"))
    def check(pos: int, name: str, passed, observed):
        return F.struct(
            F.lit(pos).alias("_pos"),
            F.lit(name).alias("check"),
            (passed if not isinstance(passed, bool) else F.lit(passed)).alias("passed"),
            observed.alias("observed"),
        )

    checks = F.array(
        check(0, "has_required_columns", not missing, F.lit(",".join(missing))),
        check(1, "has_rows", F.col("_rows") > 0, F.col("_rows").cast("string")),
        check(2, "revenue_positive", F.coalesce(F.col("_rev") > 0, F.lit(False)),
              F.coalesce(F.round("_rev", 2).cast("string"), F.lit(""))),
        check(3, "profit_present", F.col("_prof").isNotNull(),
              F.coalesce(F.round("_prof", 2).cast("string"), F.lit(""))),
        check(4, "top_product_exists", F.col("_top").isNotNull(), F.coalesce(F.col("_top"), F.lit(""))),
    )
    return stats.select(F.explode(checks).alias("c")).select("c.*").orderBy("_pos").drop("_pos")


class ValidationError(ValueError):
    """Raised when a data-quality check fails."""


def assert_valid(checks: DataFrame) -> DataFrame:
    """Fail when any check row did not pass; return the checks otherwise.

    The few check rows are computed once and returned as they were judged.
    """
    rows = checks.collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise ValidationError("sales table failed checks: " + ", ".join(failed))
    return checks.sparkSession.createDataFrame(rows, checks.schema)


VALIDATE_SALES_SQL = """
WITH s AS (SELECT count(*) AS n, sum(revenue::DECIMAL(18,2)) AS rev, sum(profit::DECIMAL(18,2)) AS prof FROM sales_data),
t AS (SELECT product_name FROM sales_data WHERE product_name IS NOT NULL AND revenue IS NOT NULL
      GROUP BY product_name ORDER BY sum(revenue::DECIMAL(18,2)) DESC NULLS LAST, product_name LIMIT 1)
SELECT "check", passed, observed FROM (
  SELECT 0 AS pos, 'has_required_columns' AS "check", true AS passed, '' AS observed
  UNION ALL SELECT 1, 'has_rows', n > 0, n::VARCHAR FROM s
  UNION ALL SELECT 2, 'revenue_positive', coalesce(rev > 0, false), coalesce(rev::VARCHAR, '') FROM s
  UNION ALL SELECT 3, 'profit_present', prof IS NOT NULL, coalesce(prof::VARCHAR, '') FROM s
  UNION ALL SELECT 4, 'top_product_exists', (SELECT count(*) FROM t) > 0, coalesce((SELECT product_name FROM t), '')
) ORDER BY pos
"""


def annual_summary(df: DataFrame) -> DataFrame:
    """One closing row: crore totals, orders, means, return rate and the leaders.

    One scan: each line is expanded into one entry per leader dimension plus
    one totals entry, and all of them are aggregated in a single
    partial-plus-final pass; the totals and the five leaders are both read
    from that aggregate.
    """
    entries = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in LEADER_DIMENSIONS]
    entries.append(F.struct(F.lit("").alias("dimension"), F.lit(None).cast("string").alias("value")))
    rows = df.select(
        F.explode(F.array(*entries)).alias("_e"), "revenue", "profit", "profit_margin_pct", "return_flag"
    ).select("_e.dimension", "_e.value", "revenue", "profit", "profit_margin_pct", "return_flag")
    grouped = (
        rows.where((F.col("dimension") == "") | F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(
            cents_sum("revenue").alias("_rev_c"),
            cents_sum("profit").alias("_prof_c"),
            F.count(F.lit(1)).alias("_rows"),
            F.count("revenue").alias("_rev_n"),
            cents_sum("profit_margin_pct").alias("_m_c"),
            F.count("profit_margin_pct").alias("_m_n"),
            F.count_if(F.col("return_flag") == "Yes").alias("_yes"),
        )
    )
    # One global aggregate over the grouped rows: totals from the totals entry,
    # each leader by min_by over its own dimension's rows (NULL keys skipped).
    total = F.col("dimension") == ""
    key = leader_key("value", "_rev_c")
    names = dict(zip(LEADER_DIMENSIONS, ["top_product", "top_city", "top_brand", "top_channel", "best_quarter"]))
    final = grouped.agg(
        F.sum(F.when(total, F.col("_rev_c"))).alias("_rev_c"),
        F.sum(F.when(total, F.col("_prof_c"))).alias("_prof_c"),
        F.coalesce(F.sum(F.when(total, F.col("_rows"))), F.lit(0)).alias("total_orders"),
        F.sum(F.when(total, F.col("_rev_n"))).alias("_rev_n"),
        F.sum(F.when(total, F.col("_m_c"))).alias("_m_c"),
        F.sum(F.when(total, F.col("_m_n"))).alias("_m_n"),
        F.sum(F.when(total, F.col("_yes"))).alias("_yes"),
        *[
            F.min_by(F.when(F.col("dimension") == d, F.col("value")), F.when(F.col("dimension") == d, key)).alias(n)
            for d, n in names.items()
        ],
    )
    return (
        final.withColumn("_crore_c", F.lit(1_000_000_000).cast("decimal(38,0)"))
        .withColumn("_rev_n100", (F.col("_rev_n") * 100).cast("decimal(38,0)"))
        .select(
            round_ratio("_rev_c", "_crore_c", digits=2).alias("revenue_crore"),
            round_ratio("_prof_c", "_crore_c", digits=2).alias("profit_crore"),
            F.col("total_orders").cast("long").alias("total_orders"),
            round_ratio("_rev_c", "_rev_n100", digits=0).alias("avg_order_value"),
            (round_ratio("_m_c", "_m_n", digits=0) / 100).alias("avg_profit_margin"),
            round_ratio("_yes", "total_orders", digits=2, pre_scale=100).alias("return_rate_pct"),
            *names.values(),
        )
    )


def _annual_summary_sql() -> str:
    def leader(col: str) -> str:
        return (
            f"(SELECT {col} FROM sales_data WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY sum(revenue::DECIMAL(18,2)) DESC NULLS LAST, {col} LIMIT 1)"
        )

    def ratio(a: str, b: str, digits: int) -> str:
        s = 10 ** digits
        return (
            f"CASE WHEN ({b}) = 0 THEN NULL ELSE (sign({a}) * ((2 * abs(({a}) * {s}) + ({b})) // (2 * ({b}))))::DOUBLE / {s} END"
        )

    rev = "sum(round(revenue * 100)::HUGEINT)"
    prof = "sum(round(profit * 100)::HUGEINT)"
    return f"""
SELECT {ratio(rev, '1000000000::HUGEINT', 2)} AS revenue_crore,
       {ratio(prof, '1000000000::HUGEINT', 2)} AS profit_crore,
       count(*) AS total_orders,
       {ratio(rev, 'count(revenue)::HUGEINT * 100', 0)} AS avg_order_value,
       {_exact_mean_sql('profit_margin_pct')} AS avg_profit_margin,
       {ratio("(count(*) FILTER (WHERE return_flag = 'Yes'))::HUGEINT * 100", 'count(*)::HUGEINT', 2)} AS return_rate_pct,
       {leader('product_name')} AS top_product, {leader('city')} AS top_city, {leader('brand')} AS top_brand,
       {leader('sales_channel')} AS top_channel, {leader('quarter')} AS best_quarter
FROM sales_data
"""


ANNUAL_SUMMARY_SQL = _annual_summary_sql()
