"""Demand over a lead time and shifts of demand, against full enumerations on small made-up series."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from stockwise.operators import distribution
from tests import builders

START = dt.date(2026, 1, 1)


def series(spark, daily: dict[int, dict[int, float]], days: int):
    """Sales of parts by day number; part 0 fixes the calendar's ends."""
    rows = [(p, START + dt.timedelta(days=d), q, 1) for p, sold in daily.items() for d, q in sold.items()]
    ends = [(0, START, 1, 1), (0, START + dt.timedelta(days=days - 1), 1, 1)]
    return builders.sales(spark, rows + ends)


def test_lead_time_demand_equals_enumeration(spark, monkeypatch):
    days, daily = 8, {1: {0: 2, 3: 2, 5: 0.5}, 2: {2: 1, 4: -1, 6: 12000.01}, 3: {i: 3 for i in range(8)}}
    points = [(1, "P1", 3, "4.00"), (2, "P2", 4, "0.99"), (3, "P3", 2, "5.99"), (0, "P0", 1, None)]
    points = [(i, c, n, p and Decimal(p)) for i, c, n, p in points]
    frame = spark.createDataFrame(points, "part_id bigint, part_code string, lead_time_days int, reorder_point decimal(12,2)")
    expected = {}
    for part, code, lead, point in points:
        quantities = [Decimal(str(daily.get(part, {0: 1, 7: 1}).get(d, 0))) for d in range(days)]
        totals = sorted(sum(draw) for draw in product(quantities, repeat=lead))
        covered = None if point is None else sum(t <= point for t in totals) / len(totals)
        expected[code] = covered, next(t for i, t in enumerate(totals, 1) if Fraction(i, len(totals)) >= Fraction(95, 100))
    for table in (distribution.TABLE, 0):
        monkeypatch.setattr(distribution, "TABLE", table)
        for r in distribution.lead_time_demand(frame, series(spark, daily, days)).collect():
            coverage, exact = expected[r.part_code]
            assert r.exact_reorder_point == exact
            assert r.coverage == (None if coverage is None else pytest.approx(coverage, abs=1e-12))


def test_both_ways_of_summing_days_agree(monkeypatch):
    quantities, chances = np.array([-100, 0, 50, 700, 12_345]), np.array([0.01, 0.7, 0.2, 0.08, 0.01])
    table = dict(zip(*distribution.total_of_days(quantities, chances, 9)))
    monkeypatch.setattr(distribution, "TABLE", 0)
    totals, listed = distribution.total_of_days(quantities, chances, 9)
    assert sum(listed) == pytest.approx(1, abs=1e-12)
    assert all(table[t] == pytest.approx(c, abs=1e-12) for t, c in zip(totals, listed))


def test_very_many_totals_need_little_memory(monkeypatch):
    draw = random.Random(3)
    quantities = np.array(sorted({0, *(draw.randrange(1, 900_000) for _ in range(300))}))
    chances = np.array([draw.random() for _ in quantities])
    chances /= chances.sum()
    monkeypatch.setattr(distribution, "TABLE", 1 << 23)
    limits = [None, -1, 2_500_000.5, 7 * int(quantities.max())]
    tables = [distribution.coverage_of_days(quantities, chances, 7, x, 0.95) for x in limits]
    monkeypatch.setattr(distribution, "TABLE", 1 << 21)
    for stretch in (1 << 20, 3 << 18):
        monkeypatch.setattr(distribution, "STRETCH", stretch)
        tracemalloc.start()
        found = [distribution.coverage_of_days(quantities, chances, 7, x, 0.95) for x in limits]
        assert tracemalloc.get_traced_memory()[1] < 200_000_000
        tracemalloc.stop()
        for (coverage, exact), (expected, total) in zip(found, tables):
            assert exact == total and coverage == (None if expected is None else pytest.approx(expected, abs=1e-12))


def test_the_best_split_equals_a_trial_of_all():
    draw = random.Random(1)
    for _ in range(300):
        days, least = draw.randrange(8, 40), draw.randrange(1, 5)
        sold = {draw.randrange(days): draw.choice([-100, 0, 50, 100, 300]) for _ in range(draw.randrange(1, 12))}
        series = [sold.get(d, 0) for d in range(days)]

        def error(part):
            return sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)

        splits = range(least, days - least + 1)
        best = min(splits, key=lambda n: (error(series[:n]) + error(series[n:]), n))
        places = sorted(sold)
        assert distribution.best_split(places, [sold[p] for p in places], days, least) == (best, sum(series[:best]))


def test_planted_shifts_are_found(spark):
    days = 120
    daily = {1: {d: 1 if d < 70 else 5 for d in range(days)}, 2: {d: 4 for d in range(0, 40)}, 3: {5: 1, 6: -1}}
    parts = builders.parts(spark, {i: None for i in range(4)})
    found = {r.part_code: r for r in distribution.demand_shifts(series(spark, daily, days), parts).collect()}
    assert found["P1"].shift_date == START + dt.timedelta(days=70) and found["P1"].explained == 1.0
    assert (found["P1"].mean_before, found["P1"].mean_after) == (1.0, 5.0)
    assert found["P2"].shift_date == START + dt.timedelta(days=40) and found["P2"].mean_after == 0
    assert len(found) == 4
    assert distribution.demand_shifts(series(spark, {}, 55), parts).count() == 0
    assert distribution.demand_shifts(series(spark, {}, 55).limit(0), parts).count() == 0


def test_days_without_sales_explain_nothing(spark):
    rows = [(1, START, 1, 1), (1, START, -1, 1), (1, START + dt.timedelta(days=60), 0, 1)]
    found = distribution.demand_shifts(builders.sales(spark, rows), builders.parts(spark, {1: None})).first()
    assert found.shift_date == START + dt.timedelta(days=28) and found.explained is None


def test_sales_are_summed_up_before_their_codes_are_matched(spark):
    rows = [(1, START, 1, 1), (1, START + dt.timedelta(days=60), 3, 1), (9, START + dt.timedelta(days=900), 1, 1)]
    sold = builders.sales(spark, rows).selectExpr("concat('P', part_id) AS part_code", "sale_date", "quantity")
    found = distribution.demand_shifts(sold, builders.parts(spark, {1: None}))
    # A code without a part doesn't stretch the calendar.
    assert [(r.part_code, r.mean_before, r.mean_after) for r in found.collect()] == [("P1", 1 / 33, 3 / 28)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("sum(")
