"""The sales table layout and the column groups the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 sales columns in table order, with their stored types.
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("date", T.StringType()),
    ("month", T.StringType()),
    ("quarter", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("unit_price", T.DoubleType()),
    ("discount_percent", T.IntegerType()),
    ("selling_price", T.DoubleType()),
    ("quantity", T.IntegerType()),
    ("revenue", T.DoubleType()),
    ("cost", T.DoubleType()),
    ("profit", T.DoubleType()),
    ("profit_margin_pct", T.DoubleType()),
    ("city", T.StringType()),
    ("region", T.StringType()),
    ("sales_channel", T.StringType()),
    ("payment_method", T.StringType()),
    ("return_flag", T.StringType()),
    ("customer_segment", T.StringType()),
    ("festival_season", T.BooleanType()),
]

SALES_COLUMNS = [name for name, _ in SALES_FIELDS]
SALES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALES_FIELDS])

# Columns a data-quality check requires to exist.
REQUIRED_COLUMNS = [
    "order_id", "date", "product_name", "category", "brand", "quantity",
    "revenue", "profit", "city", "region", "sales_channel", "payment_method",
]

# Numeric columns described by the profiling jobs.
NUMERIC_COLUMNS = [
    "unit_price", "discount_percent", "selling_price", "quantity",
    "revenue", "cost", "profit", "profit_margin_pct",
]

# The sixteen columns a line needs for modelling (date parsed).
MODEL_COLUMNS = [
    "date", "product_name", "category", "brand", "unit_price",
    "discount_percent", "selling_price", "quantity", "revenue", "city",
    "region", "sales_channel", "payment_method", "return_flag",
    "customer_segment", "festival_season",
]

# Categorical modelling columns, in feature order.
CATEGORICAL_COLUMNS = [
    "product_name", "category", "brand", "city", "region",
    "sales_channel", "payment_method", "customer_segment",
]

# Columns copied into the recent-sales report, in order.
RECENT_SALES_COLUMNS = [
    "order_id", "date", "product_name", "category", "brand", "quantity",
    "revenue", "profit", "city", "region", "sales_channel", "payment_method",
]

# Columns an insert-form submission fills in the sales table.
FORM_COLUMNS = ["date", "category", "product_name", "brand", "region", "revenue", "profit"]
