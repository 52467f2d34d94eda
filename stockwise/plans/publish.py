"""Publishing the inventory policy, the nightly refresh, backtests and class changes."""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.config import DEFAULTS, PolicyParams
from stockwise.functions.numeric import sample_stddev_from_moments
from stockwise.operators import report
from stockwise.operators.abc import classify_abc
from stockwise.operators.demand import daily_part_quantity
from stockwise.operators.policy import policy_columns, round_policy, window_moments
from stockwise.operators.replenishment import effective_lead_time, reorder_point, safety_stock
from stockwise.operators.window import recent_sales
from stockwise.plans.loads import (
    incremental_sales_load,
    stored_parts,
    stored_sales,
    warehouse_for,
)
from stockwise.plans.star import resolve_as_of, star_of
from stockwise.plans.storage import Warehouse
from stockwise.schemas import POLICY
from stockwise.sources.exports import read_table

POLICY_TABLE = "inventory_policy"


def publish_policy(wh: Warehouse, window_sales: DataFrame, parts: DataFrame, params: PolicyParams = DEFAULTS) -> DataFrame:
    """Replace the stored policy atomically; keep the previous one when the window is empty.

    The new version becomes visible only when its write commits, so a failed run leaves
    the previous policy complete and readable.
    """
    moments = window_moments(window_sales)
    if not moments.isEmpty():
        wh.publish(POLICY_TABLE, round_policy(policy_columns(window_sales, parts, params, moments)))
    return wh.read(POLICY_TABLE, POLICY)


def inventory_policy(
    spark: SparkSession,
    source: str,
    as_of: dt.date | str | None = None,
    warehouse: str | Warehouse | None = None,
    params: PolicyParams = DEFAULTS,
) -> DataFrame:
    """Flagship: compute the policy from the exports of ``source`` and publish it."""
    wh = warehouse_for(spark, warehouse)
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    return publish_policy(wh, recent_sales(star.sales, day, params.window_days), star.parts, params)


def nightly_refresh(
    spark: SparkSession,
    source: str,
    as_of: dt.date | str | None = None,
    warehouse: str | Warehouse | None = None,
    params: PolicyParams = DEFAULTS,
) -> DataFrame:
    """Load new nightly files, recompute and publish the policy, refresh the report tables.

    Every step is idempotent: the load skips committed files, and each publish writes a
    new version, so rerunning after a failure converges to the result of one clean run.
    """
    wh = warehouse_for(spark, warehouse)
    incremental_sales_load(spark, source, wh)
    sales, parts = stored_sales(wh), stored_parts(wh)
    day = resolve_as_of(read_table(spark, source, "sale_export"), as_of)
    window = recent_sales(sales, day, params.window_days)
    previous = wh.versions(POLICY_TABLE)
    policy = publish_policy(wh, window, parts, params)
    if wh.versions(POLICY_TABLE) == previous:
        return policy
    wh.publish("abc_summary", report.abc_summary(policy, params.window_days))
    wh.publish("top_class_a", report.top_class_a(policy, parts))
    wh.publish("class_c_list", report.class_c_list(policy, parts))
    return policy


# -- backtest and class changes ------------------------------------------------------------
def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of the months from ``first``'s month to ``last``'s, within [first, last]."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        end = dt.date(y, m, calendar.monthrange(y, m)[1])
        if first <= end <= last:
            out.append(end)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _months_back(end: dt.date, months: int) -> dt.date:
    y, m = end.year, end.month - months
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, calendar.monthrange(y, m)[1])


def _windows_of_pieces(ends: list[dt.date], window_days: int) -> tuple[list[dt.date], list[list[dt.date]]]:
    """The dates at which a window begins or has just ended, in order, and for each stretch
    from one of them to the next the ends of the windows that hold it."""
    edges = sorted({e - dt.timedelta(days=window_days) for e in ends} | {e + dt.timedelta(days=1) for e in ends})
    return edges, [[e for e in ends if e - dt.timedelta(days=window_days) <= x <= e] for x in edges]


def policy_by_as_of(
    daily: DataFrame, parts: DataFrame, ends: list[dt.date], params: PolicyParams = DEFAULTS
) -> DataFrame:
    """Policy rows per ``(as_of, part)`` for the windows that end on ``ends``.

    The windows overlap, but their edges cut the calendar into pieces that lie wholly inside
    or outside each. Demand per part and day is summed per piece, and only those sums are
    copied to the windows. Each as_of date is a group of the bucketed prefix sum, so all
    dates are classified in one distributed pass.
    """
    edges, windows = _windows_of_pieces(ends, params.window_days)
    piece = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= F.col("sale_date")))
    sums = ["total_quantity", "total_value", "sum_sq"]
    pieces = daily.where(F.col("sale_date").between(edges[0], ends[-1])).groupBy("part_id", piece.alias("piece")).agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("value").alias("total_value"),
        F.sum(F.col("quantity") * F.col("quantity")).alias("sum_sq"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    holders = F.array(*[F.array(*[F.lit(e) for e in w]).cast("array<date>") for w in windows])
    copied = pieces.withColumn("as_of", F.explode(F.element_at(holders, F.col("piece"))))
    moments = copied.groupBy("as_of", "part_id").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    ).checkpoint(eager=True)
    classified = classify_abc(moments, params.a_pct, params.b_pct, group_cols=["as_of"])
    span = moments.groupBy("as_of").agg(
        (F.datediff(F.max("last_sale"), F.min("first_sale")) + 1).cast("int").alias("calendar_days")
    )
    stats = classified.join(F.broadcast(span), "as_of")
    n = F.col("calendar_days")
    stats = stats.withColumns(
        {
            "daily_mean": F.col("total_quantity").cast("double") / n.cast("double"),
            "daily_stddev": sample_stddev_from_moments(n, F.col("total_quantity"), F.col("sum_sq")),
        }
    )
    joined = stats.join(parts.select("part_id", "lead_time_days"), "part_id", "left")
    lead = effective_lead_time(F.col("lead_time_days"), params.default_lead_time)
    ss = safety_stock(params.z, F.col("daily_stddev"), lead)
    return joined.withColumn("reorder_point", reorder_point(F.col("daily_mean"), lead, ss).try_cast("decimal(12,2)"))


def monthly_policy_backtest(
    spark: SparkSession,
    source: str,
    first_month_end: dt.date | str | None = None,
    last_month_end: dt.date | str | None = None,
    months: int = 18,
    params: PolicyParams = DEFAULTS,
) -> DataFrame:
    """The policy at every month end, using only sales dated on or before it.

    Defaults: the month end of the newest nightly file and the ``months − 1`` before it.
    Only sums over the pieces between window edges are copied to the month ends.
    """
    star = star_of(spark, source)
    last = resolve_as_of(star.nights, last_month_end)
    if last_month_end is None:
        last = dt.date(last.year, last.month, calendar.monthrange(last.year, last.month)[1])
    first = resolve_as_of(star.nights, first_month_end) if first_month_end else _months_back(last, months - 1)
    ends = month_ends(first, last)
    policies = policy_by_as_of(daily_part_quantity(star.sales), star.parts, ends, params)
    per = policies.groupBy("as_of").agg(
        *[F.count_if(F.col("abc_class") == k).alias(f"parts_{k.lower()}") for k in ("A", "B", "C")],
        F.sum("total_value").alias("total_value"),
        F.sum("reorder_point").alias("reorder_point_sum"),
    )
    grid = spark.createDataFrame([(e,) for e in ends], "as_of date")
    return grid.join(per, "as_of", "left").select(
        "as_of",
        *[F.coalesce(f"parts_{k}", F.lit(0)).cast("bigint").alias(f"parts_{k}") for k in ("a", "b", "c")],
        F.coalesce("total_value", F.lit(0)).cast("decimal(22,2)").alias("total_value"),
        F.coalesce("reorder_point_sum", F.lit(0)).cast("decimal(22,2)").alias("reorder_point_sum"),
    )


def _year_before(day: dt.date) -> dt.date:
    try:
        return day.replace(year=day.year - 1)
    except ValueError:
        return day.replace(year=day.year - 1, day=28)


def revenue_of_windows(sales: DataFrame, parts: DataFrame, ends: dict[str, dt.date], window_days: int) -> DataFrame:
    """(side, part_id, total_value): revenue per part in the windows that end on the named dates.

    Sales name their part by ``part_id`` or ``part_code``; a part has one row of sums, not one per line,
    when its code is matched. A window in which it sold nothing has no row.
    """
    part = "part_id" if "part_id" in sales.columns else "part_code"
    within = {side: F.col("sale_date").between(end - dt.timedelta(days=window_days), end) for side, end in ends.items()}
    sums = sales.where(reduce(or_, within.values())).groupBy(part).agg(
        *[F.sum(F.when(held, F.col("line_total"))).alias(side) for side, held in within.items()]
    )
    if part != "part_id":
        sums = sums.join(parts.select("part_id", part), part)
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("total_value")) for side in ends])
    return sums.select("part_id", F.inline(sides)).where(F.col("total_value").isNotNull())


def abc_class_changes(
    spark: SparkSession,
    source: str,
    as_of_before: dt.date | str | None = None,
    as_of_after: dt.date | str | None = None,
    params: PolicyParams = DEFAULTS,
) -> DataFrame:
    """Parts whose ABC class moved between two dates, appeared or dropped out.

    Defaults: the night of the newest nightly file and the same day a year earlier.
    The sales are read once and summed up for both windows before they meet the parts, and both
    sides are classified in one grouped prefix-sum pass.
    """
    star = star_of(spark, source)
    after = resolve_as_of(star.nights, as_of_after)
    before = resolve_as_of(star.nights, as_of_before) if as_of_before else _year_before(after)
    totals = revenue_of_windows(star.sales_to_sum, star.parts, {"before": before, "after": after}, params.window_days)
    classified = classify_abc(totals, params.a_pct, params.b_pct, group_cols=["side"])
    wide = classified.groupBy("part_id").agg(
        F.max(F.when(F.col("side") == "before", F.col("abc_class"))).alias("class_before"),
        F.max(F.when(F.col("side") == "after", F.col("abc_class"))).alias("class_after"),
    )
    return wide.withColumn("changed", ~F.col("class_before").eqNullSafe(F.col("class_after")))

