"""Jobs over the whole sales history (no trailing window) of a warehouse or a folder of raw exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockwise.operators import sales as sales_ops
from stockwise.operators.window import cutoff_date
from stockwise.plans.star import Source, resolve_as_of, star_of


def monthly_part_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Quantity, revenue and sale lines per part per calendar month."""
    return sales_ops.monthly_part_revenue(star_of(spark, source).sales)


def monthly_category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue, quantity, sale lines and parts per category per calendar month."""
    star = star_of(spark, source)
    return sales_ops.monthly_category_revenue(star.sales, star.parts)


def daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Shop-wide revenue, quantity, lines, parts and work orders per sale date."""
    return sales_ops.daily_revenue(star_of(spark, source).sales)


def price_history_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Unit price range and weighted average per part per month."""
    return sales_ops.price_history_monthly(star_of(spark, source).sales)


def returns_by_part(spark: SparkSession, source: Source) -> DataFrame:
    """Returned quantity and value per part and the share of sold quantity returned."""
    return sales_ops.returns_by_part(star_of(spark, source).sales)


def work_order_summary(spark: SparkSession, source: Source) -> DataFrame:
    """One row per work order: dates, lines, parts, quantity and revenue."""
    return sales_ops.work_order_summary(star_of(spark, source).sales)


def co_sold_part_pairs(spark: SparkSession, source: Source, min_orders: int = 3) -> DataFrame:
    """Pairs of parts used on the same work orders, for kits and joint reordering."""
    return sales_ops.co_sold_part_pairs(star_of(spark, source).sales, min_orders)


def part_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Lifetime sales profile per part."""
    return sales_ops.part_sales_summary(star_of(spark, source).sales)


def price_outliers(spark: SparkSession, source: Source, factor: int = 10) -> DataFrame:
    """Sale lines priced far above the part's median price."""
    return sales_ops.price_outliers(star_of(spark, source).numbered_sales, factor)


def days_since_last_sale(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Every part with its last sale up to ``as_of`` and the days since."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    return sales_ops.days_since_last_sale(star.sales, star.parts, day)


def dead_stock_parts(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, window_days: int = 365) -> DataFrame:
    """Active parts with no sale in the trailing window."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    return sales_ops.dead_stock_parts(star.sales, star.parts, cutoff_date(day, window_days))
