"""Replaying the reorder policy day by day on the demand that followed.

Spark sums the demand by part and day and deals the parts out; within a task, each day is worked out
for a block of parts at once. Quantities are whole hundredths.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# These functions travel with the tasks, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Days times parts that a task works on at once.
CELLS = 1 << 22
RESULT = (
    "part_code string, demand bigint, lost_quantity bigint, lost_days int, orders bigint, "
    "ordered_quantity bigint, mean_stock double"
)


def replay_parts(parts: pd.DataFrame, days: int) -> pd.DataFrame:
    """One row per part after ``days`` days.

    Of a day, goods arrive first, then demand takes what there is, then an order is placed if stock
    and goods on order are below the reorder point. A part without a reorder point never orders.
    """
    count = len(parts)
    wanted, arriving = np.zeros((2, days, count), np.int64)
    for i, (at, units) in enumerate(zip(parts["days"], parts["units"])):
        if at is not None:
            wanted[at, i] = units
    lead, pack = parts["lead_time_days"].to_numpy(), parts["pack"].to_numpy()
    orders_at_all = parts["reorder_point"].notna().to_numpy()
    point = parts["reorder_point"].fillna(0).to_numpy(np.int64)
    stock = parts["on_hand"].to_numpy(np.int64).copy()
    on_order, lost, lost_days, orders, ordered, shelf = np.zeros((6, count), np.int64)
    for day in range(days):
        stock += arriving[day]
        on_order -= arriving[day]
        sold = np.minimum(wanted[day], np.maximum(stock, 0))
        stock -= sold
        lost += wanted[day] - sold
        lost_days += wanted[day] > sold
        missing = np.where(orders_at_all, np.maximum(point - stock - on_order, 0), 0)
        order = -(-missing // pack) * pack
        on_order += order
        orders += order > 0
        ordered += order
        in_time = np.flatnonzero((order > 0) & (lead < days - day))
        arriving[day + lead[in_time], in_time] = order[in_time]
        shelf += stock
    return pd.DataFrame({
        "part_code": parts["part_code"].to_numpy(), "demand": np.maximum(wanted, 0).sum(axis=0), "lost_quantity": lost,
        "lost_days": lost_days, "orders": orders, "ordered_quantity": ordered // 100, "mean_stock": shelf / days / 100,
    })


def replay_policy(policy: DataFrame, stock: DataFrame, sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What each part of ``policy`` would have lost, ordered and kept on the shelf from ``first`` to ``last``.

    ``policy`` has part_id, part_code, lead_time_days (at least 1) and reorder_point. ``stock`` is what
    lay on the shelf before the first day; parts never counted had nothing and come in single units.
    """
    days = (last - first).days + 1
    daily = sales.where(F.col("sale_date").between(first, last)).groupBy("part_id", "sale_date").agg(
        (F.sum("quantity") * 100).cast("bigint").alias("units")
    )
    # One entry for each day with sales at most.
    series = daily.groupBy("part_id").agg(
        F.collect_list(F.struct(F.datediff("sale_date", F.lit(first)).alias("day"), "units")).alias("sold")
    )
    held = policy.join(stock, F.col("part_code") == F.col("codigo"), "left").join(series, "part_id", "left").select(
        "part_code",
        "lead_time_days",
        (F.col("reorder_point") * 100).cast("bigint").alias("reorder_point"),
        F.coalesce((F.col("on_hand") * 100).cast("bigint"), F.lit(0)).alias("on_hand"),
        (F.coalesce("pack_size", F.lit(1)).cast("bigint") * 100).alias("pack"),
        F.col("sold.day").alias("days"),
        F.col("sold.units").alias("units"),
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = max(1, CELLS // days)
        for batch in batches:
            for at in range(0, len(batch), size):
                yield replay_parts(batch.iloc[at : at + size], days)

    def quantity(name: str):
        return (F.col(name).cast("decimal(22,0)") / 100).cast("decimal(22,2)").alias(name)

    return held.mapInPandas(run, RESULT).select(
        "part_code", quantity("demand"), quantity("lost_quantity"), "lost_days", "orders", "ordered_quantity", "mean_stock"
    )
