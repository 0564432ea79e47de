"""Date handling for the text ``date`` column.

A line's date is valid when, after removing surrounding white space, it reads
exactly as ``YYYY-MM-DD`` and names a real calendar day. Anything else
(``DD/MM/YYYY``, ``2024-04-31``, month 13, empty, ``N/A``) becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^\s*(\d{4}-\d{2}-\d{2})\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column = "date") -> Column:
    """The calendar date named by a ``YYYY-MM-DD`` text, else NULL."""
    text = F.regexp_extract(_col(c), ISO_DAY, 1)
    return F.try_to_date(text, "yyyy-MM-dd")


def year_month(d: str | Column) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def month_name(d: str | Column) -> Column:
    """Full English month name of a date (``January``)."""
    return F.date_format(_col(d), "MMMM")
