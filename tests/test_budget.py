"""The choice of orders equals going through all of them one by one, on made-up orders."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stockwise.operators import budget


def one_by_one(orders, minimums, money):
    """Priorities of the placed orders: start anew without a supplier until none is short."""
    left_out = set()
    while True:
        left, placed = money, []
        for priority, supplier, cents in orders:
            if cents is not None and supplier not in left_out and cents <= left:
                left -= cents
                placed.append((priority, supplier, cents))
        short = []
        for supplier, least in minimums.items():
            own = [(p, c) for p, s, c in placed if s == supplier]
            if own and sum(c for _, c in own) < least:
                short.append((own[0][0], supplier))
        if not short:
            return {p for p, _, _ in placed}
        left_out.add(max(short)[1])


@pytest.mark.parametrize("seed, block", [(1, 20_000), (2, 10), (3, 7), (4, 10)])
def test_choice_equals_going_one_by_one(spark, monkeypatch, seed, block):
    monkeypatch.setattr(budget, "BLOCK", block)
    draw = random.Random(seed)
    suppliers = [None, *"ABCDEF"]
    orders = [(i, draw.choice(suppliers), draw.choice([None, *[int(10 ** draw.uniform(1, 4)) for _ in range(9)]])) for i in range(1, 121)]
    money = sum(c or 0 for *_, c in orders) // 4
    minimums = {s: draw.randrange(500, 40_000) for s in "ABCDEX"}
    frame = spark.createDataFrame(orders, "priority bigint, supplier string, cents bigint").repartition(2).checkpoint()
    found = {r.priority for r in budget.choose_orders(frame, minimums, money).where("placed").collect()}
    expected = one_by_one(orders, minimums, money)
    assert found == expected and 0 < len(expected) < 120
    assert budget.choose_orders(frame, {}, 0).where("placed").isEmpty()


def test_rows_are_numbered_in_one_order(spark):
    rows = [(i * 37 % 101 if i % 9 else None, i) for i in range(500)]
    frame = spark.createDataFrame(rows, "value bigint, ident bigint").repartition(5)
    ranked = budget.ranked_by(frame, [F.col("value").asc_nulls_last(), F.col("ident").asc()], "place")
    found = [(r.value, r.ident) for r in ranked.orderBy("place").collect()]
    assert found == sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert sorted(r.place for r in ranked.collect()) == list(range(1, 501))


def test_the_terms_in_force_give_the_minimum(spark):
    import datetime as dt

    rows = [(1, "A", 1, 100.0), (2, "A", 5, 300.0), (3, "A", 5, 200.0), (4, "A", 9, 900.0), (5, "B", 1, None), (6, "C", 2, 0.0), (7, "D", 8, 5.0)]
    rows = [(i, s, dt.date(2026, 1, d), m) for i, s, d, m in rows]
    terms = spark.createDataFrame(rows, "term_id bigint, fornecedor string, vigente_desde date, pedido_minimo double")
    assert budget.minimum_orders(terms, dt.date(2026, 1, 7)) == {"A": 20_000}
