"""Lead-time notices: current quote, type-2 history across month boundaries, merge."""

from __future__ import annotations

import datetime as dt

from stockwise.operators.leadtime import current_lead_times, lead_time_history, merge_lead_times
from tests import builders

T = dt.datetime

# Made-up supplier notices. P1 repeats 10 across a month boundary (no new interval),
# has two notices at one instant (the higher id wins), one redelivered notice, and
# invalid quotes that are ignored. Notices for unknown or lower-case codes are ignored.
NOTICES = [
    (1, "P1", "Forn A", 10, T(2026, 1, 5, 8)),
    (2, "P1", "Forn A", 10, T(2026, 2, 1, 9)),
    (3, "P1", "Forn A", 12, T(2026, 2, 20, 9)),
    (4, "P1", "Forn B", 15, T(2026, 2, 20, 9)),
    (4, "P1", "Forn B", 15, T(2026, 2, 20, 9)),
    (5, "P1", "Forn A", None, T(2026, 3, 2, 9)),
    (6, "P1", "Forn A", -3, T(2026, 3, 3, 9)),
    (7, "P1", "Forn A", 15, T(2026, 4, 1, 9)),
    (8, "P1", "Forn A", 0, T(2026, 5, 30, 9)),
    (9, "p1", "Forn A", 99, T(2026, 6, 1, 9)),
    (10, "ZZ", "Forn C", 5, T(2026, 6, 1, 9)),
]


def _updates(spark):
    return spark.createDataFrame(
        NOTICES, "notice_id bigint, codigo string, fornecedor string, prazo_dias int, informed_at timestamp_ntz"
    )


def _parts(spark):
    parts = builders.parts(spark, {1: 7, 2: None})
    return parts


def test_history_intervals(spark):
    got = sorted(tuple(r) for r in lead_time_history(_updates(spark), _parts(spark)).collect())
    assert got == [
        ("P1", T(2026, 1, 5, 8), T(2026, 2, 20, 9), 10, 1),
        ("P1", T(2026, 2, 20, 9), T(2026, 5, 30, 9), 15, 4),
        ("P1", T(2026, 5, 30, 9), None, 0, 8),
    ]


def test_current_quote_and_merge(spark):
    current = {r.part_code: r for r in current_lead_times(_updates(spark), _parts(spark)).collect()}
    assert set(current) == {"P1"}
    assert (current["P1"].lead_time_days, current["P1"].notice_id, current["P1"].notices) == (0, 8, 6)
    merged = {r.part_code: r.lead_time_days for r in merge_lead_times(_parts(spark), _updates(spark)).collect()}
    assert merged == {"P1": 0, "P2": None}
    again = merge_lead_times(merge_lead_times(_parts(spark), _updates(spark)), _updates(spark))
    assert {r.part_code: r.lead_time_days for r in again.collect()} == merged
