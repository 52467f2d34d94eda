"""The inventory policy: ABC class, daily demand, safety stock and reorder point per part.

One aggregate by part and day, then by part, feeds both analyses: it yields each part's
revenue for the classification and the moments for the demand statistics, so the two
never need joining back together. The per-part frame is checkpointed once and read by
the prefix sum, the calendar length and the final projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.config import DEFAULTS, PolicyParams
from stockwise.functions.numeric import round_ratio
from stockwise.operators.abc import classify_abc
from stockwise.operators.demand import part_moments, with_daily_stats
from stockwise.operators.replenishment import effective_lead_time, reorder_point, safety_stock
from stockwise.schemas import POLICY_COLUMNS


def policy_columns(
    window_sales: DataFrame, parts: DataFrame, params: PolicyParams = DEFAULTS, moments: DataFrame | None = None
) -> DataFrame:
    """Unrounded policy per part sold in the window, with intermediate columns kept.

    Columns: part_id, total_quantity, total_value, revenue_rank, running_value,
    class_total, cumulative_pct, abc_class, calendar_days, daily_mean, daily_stddev,
    lead_time_days (as recorded), lead_used, safety_stock, reorder_point (doubles).
    ``moments`` may pass an already checkpointed ``window_moments(window_sales)``.
    """
    if moments is None:
        moments = window_moments(window_sales)
    classified = classify_abc(moments, params.a_pct, params.b_pct)
    n = moments.select((F.datediff(F.max("last_sale"), F.min("first_sale")) + 1).cast("int")).scalar()
    stats = with_daily_stats(classified, n)
    leads = parts.select("part_id", "lead_time_days")
    joined = stats.join(leads, "part_id", "left")
    lead = effective_lead_time(F.col("lead_time_days"), params.default_lead_time)
    ss = safety_stock(params.z, F.col("daily_stddev"), lead)
    return joined.withColumns(
        {
            "lead_used": lead,
            "safety_stock": ss,
            "reorder_point": reorder_point(F.col("daily_mean"), lead, ss),
        }
    )


def window_moments(window_sales: DataFrame) -> DataFrame:
    """The checkpointed per-part aggregate both analyses read (one row per part sold)."""
    return part_moments(window_sales).checkpoint(eager=True)


def round_policy(policy: DataFrame) -> DataFrame:
    """Round once, half away from zero, to the stored types; stamp the run time."""
    return policy.select(
        "part_id",
        F.col("total_quantity").cast("decimal(22,2)").alias("total_quantity"),
        F.col("total_value").cast("decimal(22,2)").alias("total_value"),
        "cumulative_pct",
        "abc_class",
        round_ratio(F.col("total_quantity"), F.col("calendar_days"), 4, 12).alias("daily_mean"),
        F.col("daily_stddev").try_cast("decimal(12,4)").alias("daily_stddev"),
        F.col("safety_stock").try_cast("decimal(12,2)").alias("safety_stock"),
        F.col("reorder_point").try_cast("decimal(12,2)").alias("reorder_point"),
        F.localtimestamp().alias("updated_at"),
    ).select(*POLICY_COLUMNS)


def inventory_policy(window_sales: DataFrame, parts: DataFrame, params: PolicyParams = DEFAULTS) -> DataFrame:
    """The stored policy table for the parts sold in ``window_sales``."""
    return round_policy(policy_columns(window_sales, parts, params))
