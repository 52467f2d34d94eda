"""Overdue deliveries from two streams equal a plain evaluation, in any order and across restarts."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from types import SimpleNamespace

import pandas as pd

from stockwise.plans.storage import Warehouse
from stockwise.streaming.alerts import STOCK_LEVELS
from stockwise.streaming.overdue import RECEIPTS, _follow, overdue_until_drained

START = dt.date(2026, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def expected(counts, receipts, points, leads, as_of):
    """(level_id, due day) of each wait that nothing ended."""
    found = set()
    for part, (point, usual) in points.items():
        own = [c for c in counts if c[1] == part and c[3] is not None]
        for before, (level, _, on, balance) in zip([None, *own], own):
            if balance > point or (before and before[3] <= point):
                continue
            due = on + next((n for p, a, b, n in leads if p == part and a <= on < b), usual)
            arrived = any(p == part and at is not None and on < at <= due for p, at in receipts)
            refilled = any(c[0] > level and c[2] <= due and c[3] > point for c in own)
            if due < as_of and not arrived and not refilled:
                found.add((level, due))
    return found


def test_waits_equal_a_plain_evaluation(spark, tmp_path):
    draw = random.Random(5)
    points = {"A": (5.0, 7), "B": (0.0, 0), "C": (2.5, 20), "D": (9.0, -1)}
    leads = [("A", 20, 40, 3), ("A", 40, 9999, 12), ("C", 0, 30, 2)]
    days = sorted(draw.randrange(90) for _ in range(160))
    # Made-up counts with some that weren't written down and some of unknown codes.
    counts = [(i, draw.choice("ABCDX"), d, draw.choice([None, 0.0, 2.0, 6.0, 12.0])) for i, d in enumerate(days)]
    receipts = [(draw.choice("ABCDX"), draw.choice([None, *range(90)])) for _ in range(14)]
    # Some deliveries come on the last day of a wait.
    waits = sorted(expected(counts, receipts, points, leads, 80))
    receipts += [(counts[level][1], due) for level, due in waits[::3] if due > counts[level][2]]
    wanted = expected(counts, receipts, points, leads, 80)
    assert 5 < len(wanted) < len(waits)

    rows = [(c, Decimal(str(p)), n) for c, (p, n) in points.items()]
    known = spark.createDataFrame(rows, "part_code string, reorder_point decimal(12,2), usual_lead int")
    spans = [(p, day(a), day(b), n) for p, a, b, n in leads]
    quoted = spark.createDataFrame(spans, "part_code string, first_day date, end_day date, lead int")

    def write(name, table, schema):
        spark.createDataFrame(table, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def drain():
        folders = [str(tmp_path / x) for x in ("counts", "receipts")]
        found = overdue_until_drained(spark, *folders, known, quoted, day(80), Warehouse(spark, str(tmp_path / "wh")))
        return {(r.level_id, (r.due_on - START).days) for r in found.collect()}

    delivered = [(i, p, None, None, None if at is None else day(at), 1.0) for i, (p, at) in enumerate(receipts)]
    write("receipts", delivered[:1], RECEIPTS)
    for half in (counts[:70], counts[70:]):
        write("counts", [(i, p, day(d), b, 1) for i, p, d, b in half], STOCK_LEVELS)
        found = drain()
    # Most deliveries are only known after all counts; some come twice.
    write("receipts", delivered[1:] + delivered[:5], RECEIPTS)
    assert found != wanted and drain() == wanted
    assert drain() == wanted


def test_parts_are_followed_together(spark):
    rows = [("A", 1, day(0), day(5), 0.0, True), ("B", 2, day(1), day(4), 1.0, True), ("B", None, day(3), None, None, None)]
    events = pd.DataFrame(rows, columns=["part_code", "level_id", "day", "due_on", "saldo", "low"])
    state = SimpleNamespace(exists=False, update=lambda kept: None)
    found = pd.concat(_follow((7,), iter([events[:1], events[1:]]), state))
    assert list(zip(found.part_code, found.level_id, found.is_open)) == [("A", 1, True)]
