"""Class rules of the ABC (Pareto) and XYZ (variability) classifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def abc_class(running: Column, total: Column, a_pct: int = 80, b_pct: int = 95) -> Column:
    """ABC class from a part's running revenue (itself included) and the grand total.

    For a positive total: 'A' while ``running·100 <= a_pct·total``, 'B' while
    ``<= b_pct·total``, else 'C'. The comparison is exact (no rounded share), so the part
    that crosses ``a_pct`` is already 'B'. A negative total flips both tests; a zero total
    makes every part 'C'.
    """
    lhs = running * F.lit(100)
    a_lim = total * F.lit(a_pct)
    b_lim = total * F.lit(b_pct)
    return (
        F.when((total > 0) & (lhs <= a_lim), "A")
        .when((total > 0) & (lhs <= b_lim), "B")
        .when((total < 0) & (lhs >= a_lim), "A")
        .when((total < 0) & (lhs >= b_lim), "B")
        .otherwise("C")
    )


def xyz_class(cv: Column, x_max: float = 0.5, y_max: float = 1.0) -> Column:
    """XYZ class from the coefficient of variation: X steady, Y variable, Z erratic or unknown."""
    return F.when(cv <= x_max, "X").when(cv <= y_max, "Y").otherwise("Z")
