"""Number formatting of the published report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column) -> Column:
    """``1234.5`` → ``1,234.50``: thousands separators and two decimals."""
    return F.format_number(c.cast("double"), 2)


def one_decimal(c: Column) -> Column:
    """``0.25`` → ``0.2``: one decimal, no separators; NULL prints as ``nan``."""
    text = F.call_function("format_number", c.cast("double"), F.lit("0.0"))
    return F.coalesce(text, F.lit("nan"))
