"""Exact decimal rounding and moment formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, scale: int, precision: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Spark's decimal division keeps only a few digits when operands are wide, and rounding
    that already rounded quotient again can move a value across a half. The rounding is
    done on integers instead: ``(2·|n|·10^s + |d|) div (2·|d|)`` is the rounded magnitude.
    NULL when ``den`` is zero or the result does not fit ``decimal(precision, scale)``.
    """
    factor = 2 * 10**scale
    two_scaled = F.lit(factor).cast(f"decimal({len(str(factor))},0)")
    magnitude = F.call_function(
        "div", F.abs(num) * two_scaled + F.abs(den), F.abs(den) * F.lit(2)
    )
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(f"1e-{scale}").cast(f"decimal({scale + 1},{scale})")
    shifted = signed.cast("decimal(38,0)") * unit
    return F.when(den != 0, shifted.try_cast(f"decimal({precision},{scale})"))


def sample_stddev_from_moments(n_days: Column, q: Column, qq: Column) -> Column:
    """Sample standard deviation of ``n_days`` values from their sum and sum of squares.

    Days without sales add nothing to either moment, so sparse per-day totals suffice:
    ``sqrt((N·QQ − Q²) / (N·(N − 1)))``. The numerator is formed in exact decimals, so it
    cannot cancel below zero; a single day gives 0.
    """
    num = (n_days.cast("decimal(10,0)") * qq - q * q).cast("double")
    n = n_days.cast("double")
    return F.when(n_days > 1, F.sqrt(num / (n * (n - F.lit(1.0))))).otherwise(F.lit(0.0))
