"""Stock jobs: what to order, money on the shelf, stock-outs and how reliable suppliers are.

Each job knows only sales dated on or before its analysis date, by default the night of the
newest nightly file.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.config import DEFAULTS, PolicyParams
from stockwise.operators import budget as budgets
from stockwise.operators import distribution, replay, stock
from stockwise.operators.ingest import conform_parts
from stockwise.operators.leadtime import lead_time_history
from stockwise.operators.matching import similar_descriptions
from stockwise.operators.policy import policy_columns, round_policy
from stockwise.operators.replenishment import effective_lead_time
from stockwise.operators.window import recent_sales, sales_up_to
from stockwise.plans.star import Star, resolve_as_of, star_of
from stockwise.sources.exports import read_table


def _known_policy(star: Star, day: dt.date, params: PolicyParams = DEFAULTS) -> DataFrame:
    """The unrounded policy of a day, from what was sold up to it."""
    window = sales_up_to(recent_sales(star.sales, day, params.window_days), day)
    return policy_columns(window, star.parts, params)


def _trial_days(star: Star, cutoff: dt.date | str | None, last_day: dt.date | str | None) -> tuple[dt.date, dt.date]:
    """First and last day on which a policy is tried out, by default the 181 days up to the newest night."""
    last = resolve_as_of(star.nights, last_day)
    return resolve_as_of(star.nights, cutoff) if cutoff else last - dt.timedelta(days=180), last


def _points_before(star: Star, first: dt.date, params: PolicyParams) -> DataFrame:
    """Reorder point and lead time of parts, as known before a day; parts delivered at once are left out."""
    lead = effective_lead_time(F.col("lead_time_days"), params.default_lead_time)
    leads = star.parts.select("part_id", "part_code", lead.alias("lead_time_days")).where("lead_time_days >= 1")
    known = round_policy(_known_policy(star, first - dt.timedelta(days=1), params)).select("part_id", "reorder_point")
    return known.join(leads, "part_id")


def reorder_suggestions(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """What to order today, in whole supplier packs, for each part below its reorder point."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    levels = stock.stock_on(read_table(spark, source, "stock_levels"), day)
    return stock.reorder_suggestions(round_policy(_known_policy(star, day)), star.parts, levels)


def order_budget(
    spark: SparkSession, source: str, as_of: dt.date | str | None = None, budget: Decimal | None = None
) -> DataFrame:
    """Which of the suggested orders to place first when the money for the day is short.

    Orders go by revenue class, days of cover and cost. Suppliers may ask for a least order value.
    Without a ``budget`` there is a quarter of what all suggested orders cost.
    """
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    policy = _known_policy(star, day).checkpoint()
    levels = stock.stock_on(read_table(spark, source, "stock_levels"), day)
    suggested = stock.reorder_suggestions(round_policy(policy), star.parts, levels)
    demand = policy.select("part_id", "abc_class", "daily_mean", "total_quantity").join(star.parts.select("part_id", "part_code", "unit_cost"), "part_id")
    sells = F.col("daily_mean") > 0
    # The calendar is the same for all parts, so stock over total demand orders exactly by days of cover.
    exact = (F.col("on_hand") * 100).cast("decimal(18,0)") / (F.col("total_quantity") * 100).cast("decimal(18,0)")
    cost = (F.col("order_quantity") * F.col("unit_cost")).cast("decimal(22,2)")
    orders = suggested.join(demand, "part_code").select(
        "part_code", "supplier", "abc_class",
        F.when(sells, F.col("on_hand").cast("double") / F.col("daily_mean")).alias("days_of_cover"),
        F.when(sells, exact).alias("cover"),
        "order_quantity", cost.alias("cost"), (cost * 100).cast("bigint").alias("cents"),
    )
    order = [F.col(c).asc_nulls_last() for c in ("abc_class", "cover", "cost", "part_code")]
    ranked = budgets.ranked_by(orders, order, "priority").checkpoint()
    cents = int(budget * 100) if budget is not None else int(ranked.agg(F.sum("cents")).first()[0] or 0) // 4
    chosen = budgets.choose_orders(ranked, budgets.minimum_orders(read_table(spark, source, "supplier_terms"), day), cents)
    return chosen.select("part_code", "supplier", "abc_class", "days_of_cover", "order_quantity", "cost", "priority", "placed")


def capital_in_stock(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Money tied up per part on the shelf, with its revenue class and days of cover."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    levels = stock.stock_on(read_table(spark, source, "stock_levels"), day)
    return stock.capital_in_stock(_known_policy(star, day), star.parts, levels)


def lost_demand_days(
    spark: SparkSession, source: str, as_of: dt.date | str | None = None, window_days: int = DEFAULTS.window_days
) -> DataFrame:
    """Days each part was out of stock in the window, and its daily demand without them."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    window = sales_up_to(recent_sales(star.sales, day, window_days), day)
    return stock.lost_demand_days(window, star.parts, read_table(spark, source, "stock_levels"))


def reorder_point_coverage(
    spark: SparkSession,
    source: str,
    cutoff: dt.date | str | None = None,
    last_day: dt.date | str | None = None,
    params: PolicyParams = DEFAULTS,
) -> DataFrame:
    """How often the reorder points known before ``cutoff`` covered a lead time's demand after it.

    Defaults: the half year (181 days) up to the newest nightly file.
    """
    star = star_of(spark, source)
    first, last = _trial_days(star, cutoff, last_day)
    return stock.reorder_point_coverage(_points_before(star, first, params).checkpoint(), star.sales, first, last)


def policy_replay(
    spark: SparkSession,
    source: str,
    cutoff: dt.date | str | None = None,
    last_day: dt.date | str | None = None,
    params: PolicyParams = DEFAULTS,
) -> DataFrame:
    """What the policy known before ``cutoff`` would have lost, ordered and kept on the shelf after it.

    Defaults: the half year (181 days) up to the newest nightly file.
    """
    star = star_of(spark, source)
    first, last = _trial_days(star, cutoff, last_day)
    held = stock.stock_on(read_table(spark, source, "stock_levels"), first - dt.timedelta(days=1))
    return replay.replay_policy(_points_before(star, first, params), held, star.sales, first, last)


def stock_discrepancies(spark: SparkSession, source: str) -> DataFrame:
    """Where units vanish or turn up: stock counts that earlier counts, receipts and sales don't explain."""
    star = star_of(spark, source)
    levels, receipts = read_table(spark, source, "stock_levels"), read_table(spark, source, "purchase_receipts")
    return stock.stock_discrepancies(levels, receipts, star.sales, star.parts)


def supplier_lead_time_reliability(spark: SparkSession, source: str) -> DataFrame:
    """Quoted lead times against observed deliveries per supplier, with a measured lead time."""
    parts = conform_parts(read_table(spark, source, "part_export"))
    notices = read_table(spark, source, "lead_time_updates")
    return stock.supplier_reliability(read_table(spark, source, "purchase_receipts"), notices, parts)


def substitute_parts(
    spark: SparkSession, source: str, as_of: dt.date | str | None = None, percent: int = 85, window_days: int = DEFAULTS.window_days
) -> DataFrame:
    """Parts with nearly the same description, and what one sold while the other was out of stock."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    window = sales_up_to(recent_sales(star.sales, day, window_days), day)
    daily = window.groupBy("part_id", "sale_date").agg(F.sum("quantity").alias("quantity")).checkpoint()
    similar = similar_descriptions(star.parts, percent)
    return stock.substitute_sales(similar, daily, star.parts, read_table(spark, source, "stock_levels"))


def lead_time_demand(
    spark: SparkSession, source: str, as_of: dt.date | str | None = None, params: PolicyParams = DEFAULTS
) -> DataFrame:
    """The reorder point from the real distribution of a lead time's demand, beside the policy's."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    lead = effective_lead_time(F.col("lead_time_days"), params.default_lead_time)
    leads = star.parts.select("part_id", "part_code", lead.alias("lead_time_days")).where("lead_time_days >= 1")
    points = round_policy(_known_policy(star, day, params)).select("part_id", "reorder_point").join(leads, "part_id")
    window = sales_up_to(recent_sales(star.sales, day, params.window_days), day)
    return distribution.lead_time_demand(points, window)


def demand_shifts(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The date on which each part's demand level changed most, over the whole sales history."""
    star = star_of(spark, source)
    return distribution.demand_shifts(sales_up_to(star.sales_to_sum, resolve_as_of(star.nights, as_of)), star.parts)


def stock_age(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """How old the stock on the shelf is, first in, first out, and what it cost."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    levels = stock.stock_on(read_table(spark, source, "stock_levels"), day)
    return stock.stock_age(levels, star.parts, read_table(spark, source, "purchase_receipts"), day)


def slow_moving_returns(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Stock with more than a year of cover that the supplier takes back, with its value."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    capital, aged = capital_in_stock(spark, source, day), stock_age(spark, source, day)
    return stock.slow_moving_returns(capital, aged, star.parts, read_table(spark, source, "supplier_terms"), day)


def known_reorder_points(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """(part_code, reorder_point) of a day's policy, fixed in a checkpoint for long-running readers."""
    star = star_of(spark, source)
    policy = round_policy(_known_policy(star, resolve_as_of(star.nights, as_of)))
    points = policy.where(F.col("reorder_point").isNotNull()).join(star.parts, "part_id")
    return points.select("part_code", "reorder_point").checkpoint()


def waiting_terms(
    spark: SparkSession, source: str, as_of: dt.date | str | None = None, params: PolicyParams = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """What long-running readers need to know about waits: ``known_reorder_points`` with each part's
    usual lead time, and the lead times quoted for a span of days (part_code, first_day, end_day, lead)."""
    parts = conform_parts(read_table(spark, source, "part_export"))
    usual = parts.select("part_code", effective_lead_time(F.col("lead_time_days"), params.default_lead_time).alias("usual_lead"))
    points = known_reorder_points(spark, source, as_of).join(usual, "part_code").checkpoint()
    history = lead_time_history(read_table(spark, source, "lead_time_updates"), parts)

    def first_midnight(at: str):
        return F.date_add(F.to_date(F.col(at) - F.expr("INTERVAL 1 MICROSECOND")), 1)

    end = F.coalesce(first_midnight("valid_to"), F.lit(dt.date.max))
    spans = history.select("part_code", first_midnight("valid_from").alias("first_day"), end.alias("end_day"), F.col("lead_time_days").alias("lead"))
    return points, spans.where("first_day < end_day").checkpoint()
