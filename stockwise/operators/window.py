"""The trailing sales window the analysis reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cutoff_date(as_of: dt.date, window_days: int = 365) -> dt.date:
    """First day of the window: ``as_of − window_days``, inclusive."""
    return as_of - dt.timedelta(days=window_days)


def recent_sales(sales: DataFrame, as_of: dt.date, window_days: int = 365) -> DataFrame:
    """Sales dated on or after the cutoff, with no upper bound: future-dated sales count.

    The bound is a date literal, so on a stored sales table it reaches the Parquet scan
    as a pushed filter; where the table is laid out by ``sale_month``, the scan skips the
    folders of earlier months.
    """
    first = cutoff_date(as_of, window_days)
    if "sale_month" in sales.columns:
        sales = sales.where(F.col("sale_month") >= F.lit(first.replace(day=1)))
    return sales.where(F.col("sale_date") >= F.lit(first))


def sales_up_to(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Sales dated on or before ``as_of``, the history known at that date."""
    return sales.where(F.col("sale_date") <= F.lit(as_of))
