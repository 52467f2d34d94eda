"""Ordered running totals without moving every row to one task.

A window with an ordering but no partition sends the whole input to a single task. For a
rank and running sum in ``value desc, id asc`` order this module splits the order into
buckets instead:

1. Range-partition the rows on the order key; a bucket is one partition, a contiguous
   stretch of the global order. Tied values may still split by ``id``.
2. Count and sum each bucket, and prefix-sum that ``groups × buckets`` table into offsets.
3. Run the window per (group, bucket) and add the offsets.

The borders, which Spark samples, decide balance only, never the answer. There are as many
buckets as the session has shuffle partitions, at every input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_running_sum(
    df: DataFrame,
    value: str,
    ident: str,
    group_cols: Sequence[str] = (),
    rank_col: str = "rank",
    running_col: str = "running",
    total_col: str = "group_total",
    buckets: int | None = None,
) -> DataFrame:
    """Add rank, inclusive running sum of ``value`` and the group total, ordered by
    ``value desc, ident asc`` within each group of ``group_cols`` (NULL is a group).

    The bucketed rows are checkpointed: they are read for the offsets and for the result,
    and both reads must see the same borders. ``value`` and ``ident`` must not be NULL.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(buckets, F.col(value).desc(), F.col(ident).asc())
    bucketed = ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)

    keys = list(group_cols) + ["_bucket"]
    stats = bucketed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")
    )
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    offsets = stats.select(
        *[F.col(k).alias(f"_o{j}") for j, k in enumerate(keys)],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_value_offset"),
        F.sum("_s").over(whole).alias(total_col),
    )
    if not group_cols:
        # One row per bucket: a proven bound, so broadcasting is safe.
        offsets = F.broadcast(offsets)
    cond = [F.col(k).eqNullSafe(F.col(f"_o{j}")) for j, k in enumerate(keys)]
    joined = bucketed.join(offsets, cond, "inner")
    order = Window.partitionBy(*keys).orderBy(F.col(value).desc(), F.col(ident).asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        *[c for c in df.columns],
        (F.col("_rank_offset") + F.row_number().over(order)).cast("bigint").alias(rank_col),
        (F.col("_value_offset") + F.sum(value).over(running)).alias(running_col),
        F.col(total_col),
    )
