"""The classification and replenishment rules on small hand-checkable inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from stockwise.operators.abc import classify_abc
from stockwise.operators.policy import inventory_policy, policy_columns
from stockwise.operators.prefix import ordered_running_sum
from stockwise.operators.window import recent_sales
from tests import builders

AS_OF = dt.date(2026, 6, 18)


def _totals(spark, values):
    rows = [(i + 1, Decimal(str(v))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "part_id bigint, total_value decimal(22,2)")


def _classes(spark, values):
    out = classify_abc(_totals(spark, values)).orderBy("part_id").collect()
    return [r.abc_class for r in out], [r.cumulative_pct for r in out]


def test_hand_checked_policy(spark):
    sales = builders.sales(
        spark,
        [
            (1, "2026-06-15", 1, 100),
            (1, "2026-06-15", 1, 100),
            (1, "2026-06-18", 6, 100),
            (2, "2026-06-16", 3, 50),
            (3, "2026-06-16", 1, 25),
            (4, "2026-06-18", 2.5, 10),
            (5, "2025-06-17", 9, 999),
        ],
    )
    parts = builders.parts(spark, {1: 4, 2: None, 3: 16, 4: 0, 5: 7})
    got = {r.part_id: r for r in inventory_policy(recent_sales(sales, AS_OF), parts).collect()}
    expected = {
        1: ("8.00", "800.00", "80.00", "A", "2.0000", "2.8284", "9.33", "17.33"),
        2: ("3.00", "150.00", "95.00", "B", "0.7500", "1.5000", "6.55", "11.80"),
        3: ("1.00", "25.00", "97.50", "C", "0.2500", "0.5000", "3.30", "7.30"),
        4: ("2.50", "25.00", "100.00", "C", "0.6250", "1.2500", "0.00", "0.00"),
    }
    assert set(got) == set(expected)
    for pid, exp in expected.items():
        r = got[pid]
        actual = (
            str(r.total_quantity), str(r.total_value), str(r.cumulative_pct), r.abc_class,
            str(r.daily_mean), str(r.daily_stddev), str(r.safety_stock), str(r.reorder_point),
        )
        assert actual == exp, (pid, actual)


def test_window_is_inclusive_with_no_upper_bound(spark):
    sales = builders.sales(spark, [(1, "2025-06-18", 1, 1), (2, "2030-01-01", 1, 1), (3, "2025-06-17", 1, 1)])
    assert sorted(r.part_id for r in recent_sales(sales, AS_OF).collect()) == [1, 2]


@pytest.mark.parametrize(
    "values, classes",
    [
        ([90, 10], ["B", "C"]),
        ([5], ["C"]),
        ([70, 10, 10, 10], ["A", "A", "B", "C"]),
        ([0, 0], ["C", "C"]),
        ([100, -20], ["C", "C"]),
        ([-10, -90], ["A", "C"]),
    ],
)
def test_class_boundaries(spark, values, classes):
    assert _classes(spark, values)[0] == classes


def test_shares_for_zero_and_negative_totals(spark):
    assert _classes(spark, [0, 0])[1] == [None, None]
    assert _classes(spark, [100, -20])[1] == [Decimal("125.00"), Decimal("100.00")]
    assert _classes(spark, [-10, -90])[1] == [Decimal("10.00"), Decimal("100.00")]


def test_single_sale_and_negative_lead_time(spark):
    sales = builders.sales(spark, [(1, "2026-06-18", 3, 2), (2, "2026-06-18", 1, 1)])
    parts = builders.parts(spark, {1: None, 2: -1})
    got = {r.part_id: r for r in policy_columns(sales, parts).collect()}
    assert got[1].daily_mean == 3.0 and got[1].daily_stddev == 0.0 and got[1].reorder_point == 21.0
    assert got[2].safety_stock is None and got[2].reorder_point is None


def _global_running(rows, groups=None):
    """Brute force: rank and running sum per group in value desc, id asc order."""
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r[2] if groups else None, []).append(r)
    for g, rs in by.items():
        rs.sort(key=lambda r: (-r[1], r[0]))
        run = Decimal(0)
        total = sum(r[1] for r in rs)
        for i, r in enumerate(rs, start=1):
            run += r[1]
            out[r[0]] = (i, run, total)
    return out


@pytest.mark.parametrize("grouped", [False, True])
def test_bucketed_prefix_sum_equals_global_order(spark, grouped):
    rng = random.Random(11)
    rows = [
        # Many ties on purpose, so equal values straddle bucket boundaries.
        (i, Decimal(rng.choice([5, 5, 5, 7, 9, 11, -3, 0])) + Decimal(rng.randint(0, 2)), rng.choice(["a", "b", None]))
        for i in range(1, 400)
    ]
    df = spark.createDataFrame(rows, "part_id bigint, total_value decimal(22,2), grp string")
    ranked = ordered_running_sum(
        df, "total_value", "part_id", group_cols=["grp"] if grouped else (), buckets=16
    ).collect()
    expected = _global_running(rows, groups=grouped)
    for r in ranked:
        assert (r["rank"], r["running"], r["group_total"]) == expected[r.part_id], r
