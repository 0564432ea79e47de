"""Exact money arithmetic.

Money is stored as doubles holding two decimals. Summing those doubles gives a
result that depends on the order of addition and loses cents once totals pass
about 10^13, so sums are taken over whole cents (exact, and independent of
partitioning). Cents come from double arithmetic per row, then one integral
decimal sum. Means and ratios that are reported rounded are computed from
integer sums with an integer rounding step, so halves round away from zero
exactly, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: str | Column) -> Column:
    """A two-decimal value as ``decimal(18,2)``; NaN or out of range gives NULL.

    For row-level exact arithmetic. Sums use ``cents`` instead, which avoids
    a decimal object per row.
    """
    return _col(c).try_cast(MONEY)


def cents(c: str | Column) -> Column:
    """A two-decimal money value as whole cents (a long), with double arithmetic only.

    ``sign(x) * floor(|x| * 100 + 0.5)`` is the exact cent count of a value
    stored with two decimals (and the nearest cent otherwise). NaN and
    infinities give NULL.
    """
    x = _col(c).cast("double")
    return (F.signum(x) * F.floor(F.abs(x) * 100 + 0.5)).try_cast("long")


def cents_sum(c: str | Column) -> Column:
    """Exact sum in cents of the non-null values, as an integral decimal.

    Summed as ``decimal(20,0)``: the running value stays a machine long until
    it passes 10^18 and then widens, so it never overflows.
    """
    return F.sum(cents(c).cast("decimal(20,0)"))


def money_sum(c: str | Column) -> Column:
    """Exact sum of the non-null two-decimal values, as a double; NULL if none."""
    return cents_sum(c).cast("double") / 100


def money_decimal_sum(c: str | Column) -> Column:
    """Exact sum of the non-null two-decimal values as a two-decimal decimal."""
    return (cents_sum(c) / F.lit(100)).cast("decimal(38,2)")


def round_ratio(numerator: str, denominator: str, digits: int = 2, pre_scale: int = 1) -> Column:
    """``round(numerator * pre_scale / denominator, digits)``, halves away from zero.

    Both arguments name integral columns (counts or cent sums). The quotient is
    formed with integer division, so the rounding is exact. NULL when the
    denominator is 0 or NULL.
    """
    a = f"(CAST(`{numerator}` AS DECIMAL(38,0)) * {pre_scale * 10 ** digits})"
    b = f"CAST(`{denominator}` AS DECIMAL(38,0))"
    q = f"((2 * abs({a}) + abs({b})) div (2 * abs({b})))"
    expr = (
        f"CASE WHEN {b} IS NULL OR {b} = 0 THEN NULL "
        f"ELSE CAST(signum({a}) * signum({b}) * {q} AS DOUBLE) / {10 ** digits} END"
    )
    return F.expr(expr)
