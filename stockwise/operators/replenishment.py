"""Safety stock and reorder point from demand statistics and lead times.

safety_stock = z · daily_stddev · sqrt(L) and reorder_point = daily_mean · L + safety_stock,
where L is the part's lead time in days, the default when it has none. A negative lead
time gives NULL for both; nothing is rounded up to whole units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def effective_lead_time(lead: Column, default_lead_time: int = 7) -> Column:
    """The recorded lead time, or the default when it is NULL (0 stays 0)."""
    return F.coalesce(lead, F.lit(default_lead_time)).cast("int")


def safety_stock(z: Column | float, stddev: Column, lead: Column) -> Column:
    z = z if isinstance(z, Column) else F.lit(float(z))
    return F.when(lead >= 0, z * stddev * F.sqrt(lead.cast("double")))


def reorder_point(mean: Column, lead: Column, safety: Column) -> Column:
    return F.when(lead >= 0, mean * lead.cast("double") + safety)


def reorder_points(stats: DataFrame, parts: DataFrame, z: float = 1.65, default_lead_time: int = 7) -> DataFrame:
    """Per demand-statistics row: lead time used, safety stock and reorder point (doubles)."""
    leads = parts.select("part_id", "lead_time_days")
    joined = stats.join(leads, "part_id", "left")
    lead = effective_lead_time(F.col("lead_time_days"), default_lead_time)
    ss = safety_stock(z, F.col("daily_stddev"), lead)
    return joined.select(
        "part_id",
        lead.alias("lead_time_days"),
        "daily_mean",
        "daily_stddev",
        ss.alias("safety_stock"),
        reorder_point(F.col("daily_mean"), lead, ss).alias("reorder_point"),
    )


def service_level_scenarios(stats: DataFrame, parts: DataFrame, levels, default_lead_time: int = 7) -> DataFrame:
    """Three rows per part: safety stock and reorder point at each named service level."""
    scenarios = F.array(*[F.struct(F.lit(name).alias("service_level"), F.lit(float(z)).alias("z")) for name, z in levels])
    leads = parts.select("part_id", "lead_time_days")
    joined = stats.join(leads, "part_id", "left").select("*", F.inline(scenarios))
    lead = effective_lead_time(F.col("lead_time_days"), default_lead_time)
    ss = safety_stock(F.col("z"), F.col("daily_stddev"), lead)
    return joined.select(
        "part_id",
        "service_level",
        "z",
        ss.alias("safety_stock"),
        reorder_point(F.col("daily_mean"), lead, ss).alias("reorder_point"),
    )
