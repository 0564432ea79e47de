"""Cell text for printed reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain_double(c: Column) -> Column:
    """Shortest round-trip text of a double in plain decimal form (``11536200.0``).

    The JVM renders large and tiny doubles in scientific form (``1.15362E7``);
    this rewrites those into plain digits with the same value.
    """
    s = c.cast("string")
    mant = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)", 1)
    digits_raw = F.concat(
        F.regexp_extract(s, r"^-?(\d)\.", 1), F.regexp_extract(s, r"\.(\d+)E", 1)
    )
    digits = F.regexp_replace(digits_raw, r"(?<=.)0+$", "")
    exp = F.regexp_extract(s, r"E(-?\d+)$", 1).cast("int")
    ndig = F.length(digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp + 1 - ndig, F.lit(0))))
    big = F.when(
        ndig <= exp + 1,
        F.concat(sign, whole, F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substring(digits, F.lit(1), exp + 1), F.lit("."),
                 F.substring(digits, exp + 2, ndig))
    )
    tiny = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), F.abs(exp) - 1), digits)
    sci = F.when(exp >= 0, big).otherwise(tiny)
    return F.when(mant == "", s).otherwise(sci)


def cell_text(c: str | Column, data_type: T.DataType) -> Column:
    """A cell as text: NULL is empty, numbers as digits, doubles round-trip."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = _plain_double(col.cast("double"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def shorten(c: Column, max_length: int = 38, keep: int = 35) -> Column:
    """Text over ``max_length`` characters becomes its first ``keep`` and ``...``."""
    return F.when(
        F.length(c) > max_length, F.concat(F.substring(c, 1, keep), F.lit("..."))
    ).otherwise(c)
