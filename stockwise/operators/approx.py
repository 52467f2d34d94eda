"""Sketch-style aggregates: quantiles, daily-demand percentiles, distinct work orders and
heavy-hitter codes, each within a stated error and computed without a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def revenue_quantiles(totals: DataFrame, qs: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-part revenue; rank error at most ``1/accuracy`` of P."""
    arr = F.percentile_approx(F.col("total_value").cast("double"), list(qs), accuracy)
    probs = F.array(*[F.lit(float(q)) for q in qs])
    return totals.agg(arr.alias("v")).select(
        F.inline(F.arrays_zip(probs.alias("q"), F.col("v").alias("total_value")))
    )


def daily_demand_percentile(daily: DataFrame, n_days: Column, p: float = 0.95) -> DataFrame:
    """Per part, a daily value whose ascending rank over the ``N`` calendar days is at
    ``ceil(p·N)``, days without sales counted as zero.

    Works on each part's histogram of daily quantities plus one bucket for its zero days,
    so a part contributes at most its number of distinct daily values; no dense series is
    built.
    """
    hist = daily.groupBy("part_id", F.col("quantity").cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    sold = daily.groupBy("part_id").agg(F.count(F.lit(1)).alias("sale_days"))
    zeros = sold.select("part_id", F.lit(0.0).alias("v"), (n_days - F.col("sale_days")).alias("c"))
    merged = hist.unionByName(zeros).where(F.col("c") > 0).groupBy("part_id", "v").agg(F.sum("c").alias("c"))
    w = Window.partitionBy("part_id").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    target = F.ceil(F.lit(p) * n_days.cast("double"))
    cum = merged.select("part_id", "v", F.sum("c").over(w).alias("cum"))
    return cum.where(F.col("cum") >= target).groupBy("part_id").agg(F.min("v").alias("p95"))


def distinct_work_orders(sales: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Sketched number of distinct non-NULL work orders per part (0 when none).

    The sketch keeps small counts exact and errs by about 1 percent on large ones.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("order_ref", log2_buckets))
    return sales.groupBy("part_id").agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias("work_orders"))


def heavy_hitter_codes(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Raw codes holding at least ``share`` of all lines, with their line counts.

    Counting per code uses map-side partial aggregation, so even a code holding a third
    of the lines is combined before the shuffle; the counts are exact, which is within
    any stated error.
    """
    n = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.where(F.col("codigo_peca").isNotNull()).groupBy("codigo_peca").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return counts.where(F.col("lines") >= F.lit(share) * n)
