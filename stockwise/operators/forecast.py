"""Daily demand forecast per part.

Absolute error is smallest for the median, not the mean, of the daily distribution, and
shop demand is intermittent: most parts sell on few days, so their median day is zero.
The model learns, per part and weekday, the median daily quantity over the training
year (no-sale days counted as zero) and forecasts it, floored at zero; the weekday term
carries the workshop's weekly rhythm. Medians come from per-(part, weekday) histograms
of daily quantities, so the work is bounded by distinct daily values, not by sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekday_median_forecast(sales: DataFrame, cutoff: dt.date, horizon: int = 28, history_days: int = 365) -> DataFrame:
    """Forecast rows for every part sold in the ``history_days`` before ``cutoff`` and
    each of the ``horizon`` dates from ``cutoff`` on."""
    start = cutoff - dt.timedelta(days=history_days)
    train = sales.where((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(cutoff)))
    daily = train.groupBy("part_id", "sale_date").agg(F.sum("quantity").cast("double").alias("q"))
    weekday = F.dayofweek("sale_date").alias("wd")
    hist = daily.groupBy("part_id", weekday, "q").agg(F.count(F.lit(1)).alias("c"))
    # Days per weekday in the training span (a literal table of seven rows).
    days = [start + dt.timedelta(days=i) for i in range(history_days)]
    per_wd = {}
    for d in days:
        wd = (d.isoweekday() % 7) + 1
        per_wd[wd] = per_wd.get(wd, 0) + 1
    spark = sales.sparkSession
    weekdays = F.array(*[F.struct(F.lit(wd).alias("wd"), F.lit(n).alias("n")) for wd, n in sorted(per_wd.items())])
    sold = hist.groupBy("part_id", "wd").agg(F.sum("c").alias("sold_days"))
    grid = daily.select("part_id").distinct().select("part_id", F.inline(weekdays))
    zeros = grid.join(sold, ["part_id", "wd"], "left").select(
        "part_id", "wd", F.lit(0.0).alias("q"), (F.col("n") - F.coalesce("sold_days", F.lit(0))).alias("c")
    )
    merged = hist.unionByName(zeros).where(F.col("c") > 0).groupBy("part_id", "wd", "q").agg(F.sum("c").alias("c"))
    w = Window.partitionBy("part_id", "wd").orderBy("q").rowsBetween(Window.unboundedPreceding, 0)
    cum = merged.select(
        "part_id", "wd", "q",
        F.sum("c").over(w).alias("cum"),
        F.sum("c").over(Window.partitionBy("part_id", "wd")).alias("tot"),
    )
    median = cum.where(F.col("cum") * 2 >= F.col("tot")).groupBy("part_id", "wd").agg(F.min("q").alias("m"))
    horizon_days = spark.createDataFrame(
        [(cutoff + dt.timedelta(days=i),) for i in range(horizon)], "forecast_date date"
    ).withColumn("wd", F.dayofweek("forecast_date"))
    return median.join(F.broadcast(horizon_days), "wd").select(
        "part_id", "forecast_date", F.greatest(F.col("m"), F.lit(0.0)).alias("forecast")
    )
