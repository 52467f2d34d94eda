"""ABC (Pareto) classification of parts by their share of revenue.

Parts are ranked by revenue, highest first, ties by ``part_id``. A part's running revenue
includes itself; its class follows from the exact running share (see
``stockwise.functions.classes.abc_class``). The running total is computed with the
bucketed prefix sum, so no step holds every part in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.classes import abc_class
from stockwise.functions.numeric import round_ratio
from stockwise.operators.prefix import ordered_running_sum


def part_totals(sales: DataFrame) -> DataFrame:
    """Quantity, revenue and number of sale lines per part; returns subtract."""
    return sales.groupBy("part_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").alias("total_value"),
        F.count(F.lit(1)).alias("sale_lines"),
    )


def revenue_total(sales: DataFrame) -> DataFrame:
    """One row: total revenue (0.00 when empty), distinct parts sold, sale lines."""
    return sales.agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(22,2)").alias("total_value"),
        F.count_distinct("part_id").alias("parts_sold"),
        F.count(F.lit(1)).alias("sale_lines"),
    )


def classify_abc(
    totals: DataFrame,
    a_pct: int = 80,
    b_pct: int = 95,
    group_cols: Sequence[str] = (),
    rank_col: str = "revenue_rank",
) -> DataFrame:
    """Add ``rank_col``, ``running_value``, ``class_total``, ``cumulative_pct`` and ``abc_class``.

    ``totals`` holds one row per part with ``part_id`` and ``total_value``. With
    ``group_cols`` each group (NULL included) is classified on its own total.
    ``cumulative_pct`` is the running share in percent, rounded half away from zero to
    two places, NULL for a zero total; the class compares unrounded values.
    """
    ranked = ordered_running_sum(
        totals,
        "total_value",
        "part_id",
        group_cols=group_cols,
        rank_col=rank_col,
        running_col="running_value",
        total_col="class_total",
    )
    running, total = F.col("running_value"), F.col("class_total")
    return ranked.withColumns(
        {
            "cumulative_pct": round_ratio(running * F.lit(100), total, 2, 5),
            "abc_class": abc_class(running, total, a_pct, b_pct),
        }
    )
