"""Analysis jobs over the trailing window.

Each job takes ``(spark, source)`` and keyword parameters and returns a DataFrame. The
source is a ``Warehouse``, whose stored sales are read from the window's months only, or a
folder of raw exports, which are conformed on the way. When
``as_of`` is not given it is the night of the newest nightly file, the day the analysis
would run on. The window holds sales dated on or after ``as_of − 365`` days, with no
upper bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.config import DEFAULTS, SERVICE_LEVELS, PolicyParams
from stockwise.operators import abc, approx, demand, forecast, replenishment, report
from stockwise.operators import sales as sales_ops
from stockwise.operators.policy import policy_columns, round_policy
from stockwise.operators.window import recent_sales as window_of
from stockwise.plans.star import Source, Star, resolve_as_of, star_of


def _window(spark: SparkSession, source: Source, as_of, params: PolicyParams = DEFAULTS) -> tuple[Star, DataFrame]:
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    return star, window_of(star.sales, day, params.window_days)


def recent_sales(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Every window sale: part, date, quantity and line total, with its line key."""
    star = star_of(spark, source)
    sales = window_of(star.numbered_sales, resolve_as_of(star.nights, as_of))
    return sales.select("sale_id", "batch_id", "line_no", "part_id", "sale_date", "quantity", "line_total")


def part_totals(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Quantity, revenue and sale lines per part over the window."""
    _, sales = _window(spark, source, as_of)
    return abc.part_totals(sales)


def revenue_total(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Grand total of window revenue with the number of parts sold and of sale lines."""
    _, sales = _window(spark, source, as_of)
    return abc.revenue_total(sales)


def abc_classes(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, params: PolicyParams = DEFAULTS) -> DataFrame:
    """ABC class of each part sold in the window, with its rank and cumulative share."""
    _, sales = _window(spark, source, as_of, params)
    classified = abc.classify_abc(abc.part_totals(sales), params.a_pct, params.b_pct)
    return classified.select(
        "part_id", "total_quantity", "total_value", "revenue_rank", "cumulative_pct", "abc_class"
    )


def sales_calendar(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """The shared daily calendar of the demand statistics."""
    _, sales = _window(spark, source, as_of)
    return demand.sales_calendar(sales)


def daily_part_quantity(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Quantity and sale lines per part per day in the window."""
    _, sales = _window(spark, source, as_of)
    return demand.daily_part_quantity(sales).select(
        "part_id", "sale_date", "quantity", "sale_lines"
    )


def daily_demand_dense(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Zero-filled daily series: each part sold times each calendar day."""
    _, sales = _window(spark, source, as_of)
    return demand.daily_demand_dense(sales)


def demand_stats(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Mean and sample deviation of each part's daily demand, zero days included."""
    _, sales = _window(spark, source, as_of)
    return demand.demand_stats(sales)


def reorder_points(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, params: PolicyParams = DEFAULTS) -> DataFrame:
    """Unrounded safety stock and reorder point per part."""
    star, sales = _window(spark, source, as_of, params)
    return replenishment.reorder_points(demand.demand_stats(sales), star.parts, params.z, params.default_lead_time)


def inventory_policy_frame(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, params: PolicyParams = DEFAULTS) -> DataFrame:
    """The rounded policy rows, computed but not published."""
    star, sales = _window(spark, source, as_of, params)
    return round_policy(policy_columns(sales, star.parts, params))


# -- classes and policy views ------------------------------------------------------------
def _policy(spark, source, as_of, params=DEFAULTS):
    star, sales = _window(spark, source, as_of, params)
    return star, policy_columns(sales, star.parts, params)


def abc_by_category(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, params: PolicyParams = DEFAULTS) -> DataFrame:
    """ABC classes computed within each category on its own revenue total."""
    star, sales = _window(spark, source, as_of, params)
    totals = abc.part_totals(sales).join(star.parts.select("part_id", "category"), "part_id", "left")
    classified = abc.classify_abc(totals, params.a_pct, params.b_pct, group_cols=["category"], rank_col="category_rank")
    return classified.select("category", "part_id", "total_value", "category_rank", "cumulative_pct", "abc_class")


def _classified(spark, source, as_of, params=DEFAULTS):
    star, sales = _window(spark, source, as_of, params)
    return star, abc.classify_abc(abc.part_totals(sales), params.a_pct, params.b_pct)


def category_class_counts(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Parts and revenue per category and shop-wide ABC class."""
    star, classified = _classified(spark, source, as_of)
    return report.category_class_counts(classified, star.parts)


def supplier_revenue(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Window revenue per usual supplier, parts sold and how many are class A."""
    star, classified = _classified(spark, source, as_of)
    return report.supplier_revenue(classified, star.parts)


def part_margin(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Gross margin per part over the window at its recorded unit cost."""
    star, sales = _window(spark, source, as_of)
    return sales_ops.part_margin(abc.part_totals(sales), star.parts)


def below_cost_sales(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Window sale lines priced below the part's unit cost, with the money lost."""
    star = star_of(spark, source)
    sales = window_of(star.numbered_sales, resolve_as_of(star.nights, as_of))
    return sales_ops.below_cost_sales(sales, star.parts)


def top_parts_by_quantity(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, n: int = 20) -> DataFrame:
    """The parts with the most units sold in the window."""
    star, sales = _window(spark, source, as_of)
    return sales_ops.top_parts_by_quantity(abc.part_totals(sales), star.parts, n)


def weekday_demand_profile(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Window quantity, lines and revenue per category and weekday."""
    star, sales = _window(spark, source, as_of)
    return sales_ops.weekday_demand_profile(sales, star.parts)


def abc_xyz_matrix(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, x_max: float = 0.5, y_max: float = 1.0) -> DataFrame:
    """Each part's ABC class with the XYZ class of its daily-demand variability."""
    _, policy = _policy(spark, source, as_of)
    return report.abc_xyz_matrix(policy, x_max, y_max)


def abc_xyz_counts(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, x_max: float = 0.5, y_max: float = 1.0) -> DataFrame:
    """Nine ABC × XYZ cells with parts and revenue."""
    _, policy = _policy(spark, source, as_of)
    return report.abc_xyz_counts(policy, x_max, y_max)


def demand_intermittency(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Share of zero days and mean interval between sale days per part."""
    _, sales = _window(spark, source, as_of)
    return demand.demand_intermittency(sales)


def weekly_demand_stats(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Weekly demand mean and sample deviation per part, empty weeks as zero."""
    _, sales = _window(spark, source, as_of)
    return demand.weekly_demand_stats(sales)


def rolling_28_day_demand(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Trailing 28-day demand per part for every calendar day."""
    _, sales = _window(spark, source, as_of)
    return demand.rolling_demand(sales, 28)


def service_level_scenarios(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Safety stock and reorder point at 90, 95 and 99 percent service."""
    star, sales = _window(spark, source, as_of)
    return replenishment.service_level_scenarios(demand.demand_stats(sales), star.parts, SERVICE_LEVELS)


def lead_time_default_coverage(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Classified parts per class that rely on the default, an invalid or their own lead time."""
    star, classified = _classified(spark, source, as_of)
    return report.lead_time_default_coverage(classified, star.parts)


def abc_summary(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, params: PolicyParams = DEFAULTS) -> DataFrame:
    """Report summary: parts per class and the total revenue considered."""
    _, policy = _policy(spark, source, as_of, params)
    return report.abc_summary(policy, params.window_days)


def top_class_a(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, n: int = 20) -> DataFrame:
    """Report list: the top class A parts with share and reorder point."""
    star, policy = _policy(spark, source, as_of)
    return report.top_class_a(round_policy(policy), star.parts, n)


def class_c_list(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, n: int = 30) -> DataFrame:
    """Report list: the highest-revenue class C parts."""
    star, policy = _policy(spark, source, as_of)
    return report.class_c_list(round_policy(policy), star.parts, n)


def report_rows(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Formatted report lines of the class A and class C lists."""
    star, policy = _policy(spark, source, as_of)
    return report.report_rows(policy, star.parts)


def class_revenue_share(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Revenue and share of the total per class."""
    _, policy = _policy(spark, source, as_of)
    return report.class_revenue_share(policy)


def pareto_deciles(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Revenue per tenth of the parts sold, ranked by revenue."""
    _, classified = _classified(spark, source, as_of)
    return report.pareto_deciles(classified)


def demand_pivot_week(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per part sold in the last seven days, one column per day."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    return demand.pivot_last_days(star.sales, day, 7)


# -- approximate aggregates and forecast ---------------------------------------------------
def approx_revenue_quantiles(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """Approximate quantiles of per-part window revenue."""
    _, sales = _window(spark, source, as_of)
    return approx.revenue_quantiles(abc.part_totals(sales))


def approx_daily_demand_p95(spark: SparkSession, source: Source, as_of: dt.date | str | None = None) -> DataFrame:
    """95th percentile of each part's daily demand over the shared calendar."""
    _, sales = _window(spark, source, as_of)
    return approx.daily_demand_percentile(demand.daily_part_quantity(sales), demand.calendar_days(sales), 0.95)


def approx_distinct_work_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimated distinct work orders per part over the whole history."""
    return approx.distinct_work_orders(star_of(spark, source).sales)


def approx_top_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Raw sale codes holding at least one percent of the lines; needs the raw exports."""
    return approx.heavy_hitter_codes(star_of(spark, source).lines)


def demand_forecast(spark: SparkSession, source: Source, cutoff: dt.date | str | None = None, horizon: int = 28) -> DataFrame:
    """Daily forecast per part for the ``horizon`` days from ``cutoff``.

    Default cutoff: ``horizon`` days before the newest nightly file, so the forecast
    period is the last stretch of known history and can be scored against it.
    """
    star = star_of(spark, source)
    if cutoff is None:
        cutoff = resolve_as_of(star.nights, None) - dt.timedelta(days=horizon)
    day = resolve_as_of(star.nights, cutoff)
    return forecast.weekday_median_forecast(star.sales, day, horizon)
