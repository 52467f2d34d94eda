"""The replayed policy against going through each part's days one by one."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from stockwise.operators import replay
from stockwise.plans import stock as plans
from stockwise.operators.stock import stock_on
from stockwise.plans.star import star_of
from tests import builders

POLICY = "part_id bigint, part_code string, lead_time_days int, reorder_point decimal(12,2)"
STOCK = "codigo string, on_hand decimal(12,2), pack_size int, counted_on date"


def one_by_one(lead, point, on_hand, pack, demand, days):
    stock, due, out = on_hand, defaultdict(Decimal), defaultdict(Decimal)
    for day in range(days):
        stock += due.pop(day, 0)
        wanted = demand.get(day, Decimal(0))
        sold = wanted if wanted < 0 else min(wanted, max(stock, Decimal(0)))
        stock -= sold
        out["demand"] += max(wanted, 0)
        out["lost_quantity"] += wanted - sold
        out["lost_days"] += wanted > sold
        waiting = stock + sum(due.values())
        if point is not None and waiting < point:
            order = math.ceil((point - waiting) / pack) * pack
            due[day + lead] += order
            out["orders"] += 1
            out["ordered_quantity"] += order
        out["stock"] += stock
    names = ("demand", "lost_quantity", "lost_days", "orders", "ordered_quantity")
    return [*(out[n] for n in names), pytest.approx(float(out["stock"] / days))]


def test_small_cases_by_hand(spark):
    policy = [(1, "P1", 2, Decimal(5)), (2, "P2", 1, None), (3, "P3", 9, Decimal("0.50"))]
    stock = [("P1", Decimal(4), 3, None), ("P2", Decimal(-1), 1, None)]
    sales = builders.sales(spark, [(1, "2026-01-01", 2, 1), (1, "2026-01-02", 4, 1), (2, "2026-01-02", -3, 1), (2, "2026-01-03", 5, 1), (1, "2026-02-01", 9, 1)])
    found = replay.replay_policy(
        spark.createDataFrame(policy, POLICY), spark.createDataFrame(stock, STOCK), sales, dt.date(2026, 1, 1), dt.date(2026, 1, 3)
    )
    rows = {r.part_code: [float(v) for v in r[1:]] for r in found.collect()}
    # P1 orders 3 for 2 on hand, loses 2 on the second day, orders 3 more, and gets the first 3.
    assert rows["P1"] == pytest.approx([6, 2, 1, 2, 6, 5 / 3])
    assert rows["P2"] == pytest.approx([5, 3, 1, 0, 0, 1 / 3])
    assert rows["P3"] == pytest.approx([0, 0, 0, 1, 1, 0])


def test_every_part_equals_going_day_by_day(spark, sf_small, monkeypatch):
    monkeypatch.setattr(replay, "CELLS", 2000)
    first, last = dt.date(2026, 1, 1), dt.date(2026, 6, 30)
    star = star_of(spark, sf_small)
    codes = {r.part_id: r.part_code for r in star.parts.collect()}
    demand = defaultdict(lambda: defaultdict(Decimal))
    for r in star.sales.where(star.sales.sale_date.between(first, last)).collect():
        demand[codes[r.part_id]][(r.sale_date - first).days] += r.quantity
    levels = spark.read.parquet(f"{sf_small}/stock_levels.parquet")
    held = {r.codigo: (r.on_hand, r.pack_size) for r in stock_on(levels, dt.date(2025, 12, 31)).collect()}
    points = {r.part_code: r for r in plans.reorder_point_coverage(spark, sf_small, first, last).collect()}
    found = {r.part_code: list(r[1:]) for r in plans.policy_replay(spark, sf_small, first, last).collect()}
    assert set(found) == set(points) and len(found) > 10
    for code, r in points.items():
        on_hand, pack = held.get(code, (Decimal(0), 1))
        assert found[code] == one_by_one(r.lead_time_days, r.reorder_point, on_hand, pack, demand[code], 181), code
