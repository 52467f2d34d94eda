"""Daily demand per part over the shared sales calendar.

The calendar runs from the first to the last sale of the window over all parts, so every
part is measured over the same ``N`` days, and days without a sale count as zero. The
statistics come from sparse moments: a zero day adds nothing to the sum or the sum of
squares, so only days with sales are ever stored or shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.numeric import sample_stddev_from_moments

#: Days of the calendar that dense rows go through for all parts of a task at a time.
STRETCH_DAYS = 512


def daily_part_quantity(sales: DataFrame) -> DataFrame:
    """Per ``(part_id, sale_date)``: summed quantity and revenue, and the number of lines."""
    return sales.groupBy("part_id", "sale_date").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("value"),
        F.count(F.lit(1)).alias("sale_lines"),
    )


def calendar_bounds(sales: DataFrame) -> tuple[Column, Column]:
    """First and last sale date over all parts, as scalar subqueries (computed once)."""
    lo = sales.select(F.min("sale_date")).scalar()
    hi = sales.select(F.max("sale_date")).scalar()
    return lo, hi


def calendar_days(sales: DataFrame) -> Column:
    """Number of calendar days ``N`` as a scalar subquery."""
    return sales.select((F.datediff(F.max("sale_date"), F.min("sale_date")) + 1).cast("int")).scalar()


def sales_calendar(sales: DataFrame) -> DataFrame:
    """Every date from the first to the last sale over all parts, numbered from 1.

    ``has_sales`` marks dates with any sale. The calendar is bounded by the date span,
    not by the number of sales; it is empty when there are no sales.
    """
    span = sales.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.posexplode(F.sequence("lo", "hi")).alias("pos", "calendar_date")
    )
    sold = sales.select(F.col("sale_date").alias("calendar_date")).distinct().withColumn(
        "has_sales", F.lit(True)
    )
    return days.join(sold, "calendar_date", "left").select(
        "calendar_date",
        (F.col("pos") + 1).cast("int").alias("day_number"),
        F.coalesce("has_sales", F.lit(False)).alias("has_sales"),
    )


def _moving_total(sales: DataFrame, days: int) -> DataFrame:
    """Quantity and sale lines of the last ``days`` days, per part and calendar date.

    A day's sales enter the total on their date and leave it ``days`` later. The total
    changes on those dates only, so it is summed over these few rows and then repeated for
    every date up to the next change; the dense rows are neither joined nor shuffled.
    A task gives the dates of one stretch of the calendar for all its parts before those of the next:
    the few dates that then recur take little room in a columnar file, unlike a long run of new ones.
    Quantities are whole cents in a bigint, so sums run on primitive longs.
    """
    first, last = calendar_bounds(sales)
    # An explicit partition count: the sparse input is small next to the dense rows made
    # from it, and adaptive execution would otherwise coalesce it into a few tasks.
    parallelism = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily = daily_part_quantity(sales).repartition(parallelism, "part_id")
    cents = (F.col("quantity") * F.lit(100)).cast("bigint")
    enters = F.struct(F.col("sale_date").alias("day"), cents.alias("q"), F.col("sale_lines").alias("n"))
    leaves = F.struct(F.date_add("sale_date", days).alias("day"), (-cents).alias("q"), (-F.col("sale_lines")).alias("n"))
    changes = daily.select("part_id", F.inline(F.array(enters, leaves))).groupBy("part_id", "day").agg(
        F.sum("q").alias("q"), F.sum("n").alias("n")
    )
    in_order = Window.partitionBy("part_id").orderBy("day")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    spans = changes.select(
        "part_id",
        "day",
        F.sum("q").over(upto).alias("q"),
        F.sum("n").over(upto).alias("n"),
        # A part's first change also brings the dates before it, where the total is 0.
        F.when(F.row_number().over(in_order) == 1, first).otherwise(F.col("day")).alias("start"),
        F.least(F.date_sub(F.lead("day").over(in_order), 1), last).alias("end"),
    )
    none = F.lit(0).cast("bigint")
    earlier = F.struct("start", F.date_sub("day", 1).alias("end"), none.alias("q"), none.alias("n"))
    since = F.struct(F.col("day").alias("start"), "end", "q", "n")
    # Totals get their final type here, once for all dates they hold on.
    level = spans.select("part_id", F.inline(F.array(earlier, since))).where(F.col("start") <= F.col("end")).select(
        "part_id", "start", "end", _from_cents(F.col("q")).alias("quantity"), F.col("n").alias("sale_lines")
    )
    opens = F.date_from_unix_date((F.col("stretch") * STRETCH_DAYS).cast("int"))
    closes = F.date_from_unix_date(((F.col("stretch") + 1) * STRETCH_DAYS - 1).cast("int"))
    stretches = F.sequence(*[F.floor(F.unix_date(c) / STRETCH_DAYS) for c in ("start", "end")])
    pieces = level.withColumn("stretch", F.explode(stretches)).withColumns(
        {"start": F.greatest("start", opens), "end": F.least("end", closes)}
    )
    in_stretches = pieces.sortWithinPartitions("stretch", "part_id", "start")
    dates = F.explode(F.sequence("start", "end")).alias("calendar_date")
    return in_stretches.select("part_id", dates, "quantity", "sale_lines")


def _from_cents(c) -> Column:
    return (c.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(22,2)")


def daily_demand_dense(sales: DataFrame) -> DataFrame:
    """Zero-filled series: each part sold times each calendar date, 0.00 on no-sale days."""
    return _moving_total(sales, 1).select("part_id", "calendar_date", "quantity")


def part_moments(sales: DataFrame) -> DataFrame:
    """Per part: window totals and the sparse daily moments ``Q`` and ``QQ``.

    One aggregate by part and day, then one by part, yields revenue, quantity, lines and
    both moments together, and the first and last sale dates.
    """
    daily = daily_part_quantity(sales)
    return daily.groupBy("part_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("value").alias("total_value"),
        F.sum("sale_lines").alias("sale_lines"),
        F.sum(F.col("quantity") * F.col("quantity")).alias("sum_sq"),
        F.count(F.lit(1)).alias("sale_days"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def with_daily_stats(moments: DataFrame, n_days: Column) -> DataFrame:
    """Add ``calendar_days``, ``daily_mean`` and ``daily_stddev`` (doubles, unrounded)."""
    n = n_days
    return moments.withColumns(
        {
            "calendar_days": n,
            "daily_mean": F.col("total_quantity").cast("double") / n.cast("double"),
            "daily_stddev": sample_stddev_from_moments(n, F.col("total_quantity"), F.col("sum_sq")),
        }
    )


def demand_stats(sales: DataFrame) -> DataFrame:
    """Mean and sample deviation of each part's daily demand over the shared calendar."""
    stats = with_daily_stats(part_moments(sales), calendar_days(sales))
    return stats.select("part_id", "calendar_days", "daily_mean", "daily_stddev")


def weekly_demand_stats(sales: DataFrame) -> DataFrame:
    """Mean and sample deviation of weekly demand (Monday to Sunday), empty weeks as zero."""
    weekly = sales.withColumn("week", F.to_date(F.date_trunc("week", "sale_date")))
    per_week = weekly.groupBy("part_id", "week").agg(F.sum("quantity").alias("q"))
    per_part = per_week.groupBy("part_id").agg(
        F.sum("q").alias("total_quantity"), F.sum(F.col("q") * F.col("q")).alias("sum_sq")
    )
    w = weekly.select(
        (F.datediff(F.max("week"), F.min("week")) / 7 + 1).cast("int")
    ).scalar()
    return per_part.select(
        "part_id",
        w.alias("weeks"),
        (F.col("total_quantity").cast("double") / w.cast("double")).alias("weekly_mean"),
        sample_stddev_from_moments(w, F.col("total_quantity"), F.col("sum_sq")).alias("weekly_stddev"),
    )


def demand_intermittency(sales: DataFrame) -> DataFrame:
    """Share of calendar days without a sale and mean interval between sale days."""
    n = calendar_days(sales)
    days = sales.groupBy("part_id").agg(F.count_distinct("sale_date").cast("int").alias("sale_days"))
    return days.select(
        "part_id",
        n.alias("calendar_days"),
        "sale_days",
        (F.lit(1.0) - F.col("sale_days") / n.cast("double")).alias("zero_day_share"),
        (n.cast("double") / F.col("sale_days")).alias("mean_interval"),
    )


def rolling_demand(sales: DataFrame, days: int = 28) -> DataFrame:
    """Trailing ``days``-day quantity and line count per part for every calendar date."""
    return _moving_total(sales, days).select(
        "part_id",
        "calendar_date",
        F.col("quantity").alias(f"qty_{days}d"),
        F.col("sale_lines").alias(f"sale_lines_{days}d"),
    )


def pivot_last_days(sales: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Wide view of the ``days`` dates ending on ``as_of``: ``day_1`` (oldest) … ``day_<days>``.

    The pivot values are given explicitly, so Spark needs no pass to discover them, and
    the date filter is a literal range that reaches the scan.
    """
    first = as_of - dt.timedelta(days=days - 1)
    recent = sales.where((F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") <= F.lit(as_of)))
    offset = (F.datediff("sale_date", F.lit(first)) + 1).alias("day")
    wide = recent.select("part_id", offset, "quantity").groupBy("part_id").pivot(
        "day", list(range(1, days + 1))
    ).agg(F.sum("quantity"))
    return wide.select(
        "part_id",
        *[F.coalesce(F.col(str(d)), F.lit(0)).cast("decimal(22,2)").alias(f"day_{d}") for d in range(1, days + 1)],
    )
