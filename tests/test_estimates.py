"""Jobs without an exact SQL statement, checked against brute force and held-out data."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from stockwise.operators.abc import part_totals
from stockwise.operators.demand import daily_demand_dense
from stockwise.operators.policy import inventory_policy
from stockwise.operators.window import recent_sales
from stockwise.plans import analysis, publish
from stockwise.plans.star import latest_export_date, star_of


def _rank_ok(values_sorted, v, target, slack):
    lo = sum(1 for x in values_sorted if x < v) + 1
    hi = sum(1 for x in values_sorted if x <= v)
    return lo - slack <= target <= hi + slack


def test_revenue_quantiles_rank_error(spark, sf_mid):
    star = star_of(spark, sf_mid)
    window = recent_sales(star.sales, latest_export_date(star.nights))
    values = sorted(float(r.total_value) for r in part_totals(window).collect())
    p = len(values)
    for r in analysis.approx_revenue_quantiles(spark, sf_mid).collect():
        assert _rank_ok(values, r.total_value, r.q * p, 0.01 * p + 1), r


def test_daily_p95_is_a_daily_value_at_the_right_rank(spark, sf_small):
    star = star_of(spark, sf_small)
    window = recent_sales(star.sales, latest_export_date(star.nights))
    dense = {}
    for r in daily_demand_dense(window).collect():
        dense.setdefault(r.part_id, []).append(float(r.quantity))
    for r in analysis.approx_daily_demand_p95(spark, sf_small).collect():
        vals = sorted(dense[r.part_id])
        n = len(vals)
        assert r.p95 in vals
        assert _rank_ok(vals, r.p95, 0.95 * n, 0.01 * n + 1), (r, n)


def test_distinct_work_orders_within_five_percent(spark, sf_mid):
    star = star_of(spark, sf_mid)
    exact = {r.part_id: r.n for r in star.sales.groupBy("part_id").agg(F.count_distinct("order_ref").alias("n")).collect()}
    for r in analysis.approx_distinct_work_orders(spark, sf_mid).collect():
        e = exact[r.part_id]
        assert (r.work_orders == 0) if e == 0 else abs(r.work_orders - e) <= 0.05 * e, (r, e)


def test_heavy_hitter_codes(spark, sf_mid):
    lines = star_of(spark, sf_mid).lines
    n = lines.count()
    exact = {r.codigo_peca: r["count"] for r in lines.where(F.col("codigo_peca").isNotNull()).groupBy("codigo_peca").count().collect()}
    got = {r.codigo_peca: r.lines for r in analysis.approx_top_codes(spark, sf_mid).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(k - exact[c]) <= 0.001 * n for c, k in got.items())


def test_forecast_beats_the_flat_mean_on_held_out_days(spark, sf_mid):
    star = star_of(spark, sf_mid)
    cutoff = latest_export_date(star.nights) - dt.timedelta(days=28)
    fc = analysis.demand_forecast(spark, sf_mid)
    assert fc.where(F.col("forecast") < 0).count() == 0
    history = star.sales.where((F.col("sale_date") >= F.lit(cutoff - dt.timedelta(days=365))) & (F.col("sale_date") < F.lit(cutoff)))
    mean = {r.part_id: float(r.q) / 365 for r in history.groupBy("part_id").agg(F.sum("quantity").alias("q")).collect()}
    held = star.sales.where((F.col("sale_date") >= F.lit(cutoff)) & (F.col("sale_date") < F.lit(cutoff + dt.timedelta(days=28))))
    actual = {(r.part_id, r.sale_date): float(r.q) for r in held.groupBy("part_id", "sale_date").agg(F.sum("quantity").alias("q")).collect()}
    rows = fc.collect()
    assert {r.part_id for r in rows} == set(mean) and len(rows) == 28 * len(mean)
    model = sum(abs(actual.get((r.part_id, r.forecast_date), 0.0) - r.forecast) for r in rows)
    flat = sum(abs(actual.get((r.part_id, r.forecast_date), 0.0) - mean[r.part_id]) for r in rows)
    assert model <= flat, (model, flat)


def test_backtest_equals_one_policy_per_month_end(spark, sf_small):
    star = star_of(spark, sf_small)
    got = {r.as_of: r for r in publish.monthly_policy_backtest(spark, sf_small).collect()}
    for day in sorted(got)[-3:]:
        known = star.sales.where(F.col("sale_date") <= F.lit(day))
        policy = inventory_policy(recent_sales(known, day), star.parts).collect()
        r = got[day]
        counts = [sum(1 for p in policy if p.abc_class == k) for k in "ABC"]
        assert [r.parts_a, r.parts_b, r.parts_c] == counts
        assert r.total_value == sum(p.total_value for p in policy)
        assert r.reorder_point_sum == sum(p.reorder_point for p in policy if p.reorder_point is not None)
    assert len(got) == 18 and all(math.isfinite(float(r.total_value)) for r in got.values())


def test_small_counts_of_work_orders_are_exact(spark):
    from stockwise.operators.approx import distinct_work_orders

    rows = [(part, f"OS-{part}-{i % (part % 40 + 1)}") for part in range(800) for i in range(45)] + [(900, None)]
    got = {r.part_id: r.work_orders for r in distinct_work_orders(spark.createDataFrame(rows, "part_id bigint, order_ref string")).collect()}
    assert got == {part: part % 40 + 1 for part in range(800)} | {900: 0}
