"""Column expressions shared by the jobs: dates, exact money arithmetic, text."""

from salesmetrics.functions.dates import month_name, parse_date, year_month
from salesmetrics.functions.money import (
    as_money,
    cents,
    cents_sum,
    money_decimal_sum,
    money_sum,
    round_ratio,
)
from salesmetrics.functions.text import cell_text, shorten

__all__ = [
    "as_money",
    "cell_text",
    "cents",
    "cents_sum",
    "money_decimal_sum",
    "money_sum",
    "month_name",
    "parse_date",
    "round_ratio",
    "shorten",
    "year_month",
]
