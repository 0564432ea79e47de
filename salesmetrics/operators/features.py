"""Feature preparation for the revenue models.

Dictionaries (label codes, one-hot slots) are built from distinct values with
an aggregation and are the only thing shipped to every task; their size is
checked before they are broadcast. Feature rows stay distributed: encoding is
a join against the dictionary, scaling uses per-slot statistics computed by
one aggregation, and the train/test side of a row is a hash of its own values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.operators.ordering import dense_codes
from salesmetrics.operators.projections import BROADCAST_ROW_LIMIT
from salesmetrics.schema import CATEGORICAL_COLUMNS
from salesmetrics.session import checkpoint_root

# The ten numeric notebook features, in order; the dashboard adds the return flag.
NOTEBOOK_NUMERIC = [
    "unit_price", "discount_percent", "selling_price", "quantity", "month_num",
    "day_of_week", "day_of_month", "week_of_year", "is_weekend", "festival",
]
APP_NUMERIC = [*NOTEBOOK_NUMERIC, "return_flag_num"]
NOTEBOOK_FEATURES = [*NOTEBOOK_NUMERIC, *[f"{c}_enc" for c in CATEGORICAL_COLUMNS]]


def _date_parts(d: Column) -> list[Column]:
    dow = F.weekday(d)
    return [
        dow.cast("int").alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.month(d).cast("int").alias("month_num"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        (dow >= 5).cast("int").alias("is_weekend"),
    ]


def _flags() -> list[Column]:
    return [
        F.coalesce(F.col("festival_season").cast("int"), F.lit(0)).alias("festival"),
        (F.coalesce(F.col("return_flag") == "Yes", F.lit(False))).cast("int").alias("return_flag_num"),
    ]


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out evenly; adaptive execution chooses the number of partitions by size."""
    return df.hint("rebalance")


def materialize(df: DataFrame) -> DataFrame:
    """Spread and checkpoint a feature table that several passes will read.

    Statistics, training and scoring then read the checkpoint (and survive
    executor loss without recomputing the whole lineage).
    """
    checkpoint_root(df.sparkSession)
    return spread(df).checkpoint(eager=True)


def with_date_features(complete: DataFrame) -> DataFrame:
    """All columns plus the calendar parts and 0/1 flags."""
    return complete.select("*", *_date_parts(F.col("date")), *_flags())


def date_features(complete: DataFrame) -> DataFrame:
    """Weekday (Monday 0), day, month, ISO week, weekend and flags per line."""
    return complete.select(
        "date", "return_flag", "festival_season", *_date_parts(F.col("date")), *_flags()
    ).select(
        "date", "return_flag", "festival_season", "day_of_week", "day_of_month", "month_num",
        "week_of_year", "is_weekend", "festival", "return_flag_num",
    )


DATE_FEATURES_SQL_TEMPLATE = """
SELECT date, return_flag, festival_season, (isodow(date) - 1)::INTEGER AS day_of_week,
       day(date)::INTEGER AS day_of_month, month(date)::INTEGER AS month_num,
       weekofyear(date)::INTEGER AS week_of_year, (isodow(date) >= 6)::INTEGER AS is_weekend,
       coalesce(festival_season::INTEGER, 0) AS festival,
       (coalesce(return_flag = 'Yes', false))::INTEGER AS return_flag_num
FROM ({complete})
"""


def category_dictionary(complete: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, value, code): each value's 0-based rank among its column's
    distinct values, compared by Unicode code point.

    Ranks come from ``dense_codes`` (range partitions plus offsets), so a
    column with very many distinct values is never ranked in one task.
    """
    cols = cols or CATEGORICAL_COLUMNS
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    )
    long = complete.select(pairs.alias("p")).select("p.*")
    return dense_codes(long, "column_name", "value")


def materialized_dictionary(complete: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The dictionary, computed once and checkpointed, for repeated joins."""
    checkpoint_root(complete.sparkSession)
    return category_dictionary(complete, cols).checkpoint(eager=True)


def label_encode(complete: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The label-code dictionary of the categorical modelling columns."""
    cols = cols or CATEGORICAL_COLUMNS
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    return category_dictionary(complete, cols).orderBy(pos[F.col("column_name")], "code")


def encode_columns(complete: DataFrame, dictionary: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Add ``<col>_enc`` codes by joining each column with its dictionary."""
    cols = cols or CATEGORICAL_COLUMNS
    small = dictionary.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    out = complete
    for c in cols:
        codes = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("code").alias(f"{c}_enc")
        )
        out = out.join(F.broadcast(codes) if small else codes, c, "left")
    return out


def one_hot_slots(complete: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, value, feature_name, slot): one indicator slot per level.

    Columns keep the given order, values ascend within a column; no level is
    dropped. The slot offset of a column is the number of levels before it.
    """
    cols = cols or CATEGORICAL_COLUMNS
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    dic = category_dictionary(complete, cols).withColumn("_col_pos", pos[F.col("column_name")])
    sizes = dic.groupBy("column_name", "_col_pos").agg(F.count(F.lit(1)).alias("_d"))
    offsets = sizes.select(
        "column_name",
        (F.sum("_d").over(Window.orderBy("_col_pos").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        dic.join(offsets, "column_name")
        .select(
            "column_name",
            "value",
            F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("feature_name"),
            (F.coalesce(F.col("_off"), F.lit(0)) + F.col("code")).cast("int").alias("slot"),
        )
        .orderBy("slot")
    )


def one_hot_encode(complete: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The one-hot slot layout of the categorical modelling columns."""
    return one_hot_slots(complete, cols)


def _dictionary_sql(complete: str) -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT DISTINCT {i} AS col_pos, '{c}' AS column_name, {c} AS value FROM ({complete})"
        for i, c in enumerate(CATEGORICAL_COLUMNS)
    )
    return f"""
SELECT col_pos, column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
FROM ({parts})
"""


def label_encode_sql(complete: str) -> str:
    return f"SELECT column_name, value, code FROM ({_dictionary_sql(complete)}) ORDER BY col_pos, code"


def one_hot_encode_sql(complete: str) -> str:
    return f"""
WITH d AS ({_dictionary_sql(complete)}),
s AS (SELECT col_pos, count(*) AS n FROM d GROUP BY col_pos),
o AS (SELECT col_pos, coalesce(sum(n) OVER (ORDER BY col_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM s)
SELECT column_name, value, column_name || '_' || value AS feature_name, (off + code)::INTEGER AS slot
FROM d JOIN o USING (col_pos) ORDER BY slot
"""


def assemble_features(df: DataFrame, feature_columns: list[str], label: str = "revenue") -> DataFrame:
    """An ordered ``features`` array of doubles and a ``label`` column.

    The array converts to an MLlib vector with ``array_to_vector`` at
    training time, so the matrix itself stays a plain, inspectable table.
    """
    return df.select(
        F.array(*[F.col(c).cast("double") for c in feature_columns]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def notebook_feature_matrix(complete: DataFrame) -> DataFrame:
    """18 ordered features per complete line (ten numeric, eight label codes)."""
    dictionary = materialized_dictionary(complete)
    encoded = encode_columns(with_date_features(spread(complete)), dictionary)
    return assemble_features(encoded, NOTEBOOK_FEATURES)


def _indicator(code_col: str):
    """Element function for ``transform``: 1.0 at the row's code, else 0.0."""
    return lambda i: (i == F.col(code_col)).cast("double")


def app_feature_matrix(complete: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Eleven numeric features then one 0/1 per one-hot slot.

    Returns the matrix, the ordered feature names (numeric names, then
    ``<column>_<value>`` per slot) and each feature's source column. The slot
    layout (a dictionary-sized list) is read on the driver to fix the length.
    """
    checkpoint_root(complete.sparkSession)
    slots = one_hot_slots(complete).checkpoint(eager=True)
    layout = slots.select("column_name", "value", "feature_name", "slot").orderBy("slot").collect()
    small = len(layout) <= BROADCAST_ROW_LIMIT
    base = with_date_features(spread(complete))
    parts = [F.array(*[F.col(c).cast("double") for c in APP_NUMERIC])]
    for c in CATEGORICAL_COLUMNS:
        levels = [r for r in layout if r["column_name"] == c]
        if not levels:
            continue
        codes = slots.where(F.col("column_name") == c).select(
            F.col("value").alias(c), (F.col("slot") - levels[0]["slot"]).alias(f"_{c}_code")
        )
        base = base.join(F.broadcast(codes) if small else codes, c, "left")
        idx = F.sequence(F.lit(0), F.lit(len(levels) - 1))
        parts.append(F.transform(idx, _indicator(f"_{c}_code")))
    matrix = base.select(F.concat(*parts).alias("features"), F.col("revenue").cast("double").alias("label"))
    names = [*APP_NUMERIC, *[r["feature_name"] for r in layout]]
    sources = [*APP_NUMERIC, *[r["column_name"] for r in layout]]
    return matrix, names, sources


def train_test_split(rows: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Tag each row ``train`` or ``test`` by a seeded hash of its own values.

    The side never depends on partitioning or order; identical rows share a side.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    u = F.pmod(h, F.lit(1 << 30)) / float(1 << 30)
    return rows.select(F.when(u < test_size, "test").otherwise("train").alias("split"), *rows.columns)


def feature_scaling(split: DataFrame, width: int, column: str = "features") -> list[tuple[float, float]]:
    """Per-slot mean and population std over the train rows (std 0 becomes 1).

    One aggregation; only 2 x width numbers reach the driver.
    """
    train = split.where(F.col("split") == "train")
    aggs = []
    for i in range(width):
        x = F.col(column)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    out = []
    for i in range(width):
        m, s = row[f"m{i}"], row[f"s{i}"]
        out.append((m if m is not None else 0.0, s if s not in (None, 0.0) else 1.0))
    return out


def standardize(split: DataFrame, width: int = len(NOTEBOOK_FEATURES), column: str = "features") -> DataFrame:
    """Scale each slot by the train rows' mean and population std, both sides.

    The statistics are one aggregation; the scaled rows are a projection of
    the split (the category dictionary is checkpointed, so recomputing the
    split is a scan plus broadcast joins).
    """
    stats = feature_scaling(split, width, column)
    scaled = F.array(*[(F.col(column)[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(stats)])
    return split.select("split", scaled.alias("scaled"), "label")


def notebook_feature_matrix_sql(complete: str) -> str:
    """DuckDB: the 18 ordered notebook features and the label per complete line."""
    codes = ", ".join(f"(SELECT code FROM d WHERE column_name = '{c}' AND value = c.{c})::DOUBLE" for c in CATEGORICAL_COLUMNS)
    return f"""
WITH d AS ({_dictionary_sql(complete)}),
c AS ({complete})
SELECT [unit_price::DOUBLE, discount_percent::DOUBLE, selling_price::DOUBLE, quantity::DOUBLE,
        month(date)::DOUBLE, (isodow(date) - 1)::DOUBLE, day(date)::DOUBLE, weekofyear(date)::DOUBLE,
        (isodow(date) >= 6)::INTEGER::DOUBLE, coalesce(festival_season::INTEGER, 0)::DOUBLE,
        {codes}] AS features,
       revenue::DOUBLE AS label
FROM c
"""
