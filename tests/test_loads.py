"""Load jobs: validation before writing, stable ids, quarantine, idempotent reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockwise.plans import loads
from stockwise.plans.star import star_from_frames
from stockwise.plans.storage import Warehouse
from tests import builders

# Made-up legacy parts file: repeated code with another description, an all-digit code,
# the literal code NA, a comma decimal cost and a lead time in words.
PARTS = [
    (2, "P1", "Filtro de óleo", "Filtros", "Forn A", "45.9", "7", "S"),
    (3, "P1", "outra descrição", "Filtros", "Forn B", "50", "", "S"),
    (4, "007", "Vela", "Ignição", None, "45,90", "15 dias", "N"),
    (5, "NA", "Correia", None, "Forn A", "0", "-1", None),
]
# Made-up nightly lines: a replayed file (batch 2), a lower-case code, a bad date on a
# matched line, a bad date on an unmatched line, a fractional quantity.
LINES = [
    (1, "2026-06-01", 1, "P1", "2026-06-01", "2", "10.00", "OS-1"),
    (1, "2026-06-01", 2, "p1", "2026-06-01", "1", "10.00", None),
    (1, "2026-06-01", 3, "X9", "ontem", "1", "1.00", None),
    (2, "2026-06-02", 1, "007", "2026-06-02", "0.50", "0.25", "OS-2"),
    (2, "2026-06-02", 1, "007", "2026-06-02", "0.50", "0.25", "OS-2"),
    (2, "2026-06-02", 2, "NA", "31/02/2025", "1", "3.00", None),
    (3, "2026-06-03", 1, "P1", "2026-05-30", "1,5", "3.00", None),
]


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def test_load_parts_first_line_wins_and_texts_survive(spark, wh):
    parts = loads.load_parts_frame(wh, builders.part_export(spark, PARTS))
    got = {r.part_code: r for r in parts.collect()}
    assert set(got) == {"P1", "007", "NA"}
    assert got["P1"].description == "Filtro de óleo" and str(got["P1"].unit_cost) == "45.90"
    assert got["P1"].lead_time_days == 7 and got["P1"].active
    assert got["007"].unit_cost is None and got["007"].lead_time_days is None and not got["007"].active
    assert got["NA"].lead_time_days == -1 and got["NA"].active
    assert len({r.part_id for r in got.values()}) == 3


def test_load_parts_refuses_repeats_and_missing_descriptions(spark, wh):
    loads.load_parts_frame(wh, builders.part_export(spark, PARTS))
    before = wh.versions("parts")
    with pytest.raises(loads.LoadError):
        loads.load_parts_frame(wh, builders.part_export(spark, PARTS))
    missing = [(9, "Z1", None, None, None, None, None, None)]
    with pytest.raises(loads.LoadError):
        loads.load_parts_frame(wh, builders.part_export(spark, missing))
    assert wh.versions("parts") == before


def test_new_parts_get_new_ids_and_old_ids_stay(spark, wh):
    first = {r.part_code: r.part_id for r in loads.load_parts_frame(wh, builders.part_export(spark, PARTS)).collect()}
    more = [(2, "Q7", "Nova peça", None, None, "1.00", "3", "S")]
    after = {r.part_code: r.part_id for r in loads.load_parts_frame(wh, builders.part_export(spark, more)).collect()}
    assert all(after[c] == i for c, i in first.items())
    assert after["Q7"] not in first.values()


def test_strict_sales_load_refuses_malformed_matched_lines(spark, wh):
    loads.load_parts_frame(wh, builders.part_export(spark, PARTS))
    with pytest.raises(loads.LoadError):
        loads.write_sales_segment(wh, builders.sale_export(spark, LINES), loads.stored_parts(wh), strict=True)
    assert loads.stored_sales(wh).count() == 0
    # A bad date on an unmatched line never refuses the load.
    clean = [r for r in LINES if r[3] in ("p1", "X9") or (r[3] == "007")]
    loads.write_sales_segment(wh, builders.sale_export(spark, clean), loads.stored_parts(wh), strict=True)
    assert loads.stored_sales(wh).count() == 1


def test_quarantine_load_and_line_rules(spark, wh):
    loads.load_parts_frame(wh, builders.part_export(spark, PARTS))
    seg = loads.write_sales_segment(wh, builders.sale_export(spark, LINES), loads.stored_parts(wh))
    sales = {(r.batch_id, r.line_no): r for r in loads.stored_sales(wh).collect()}
    assert set(sales) == {(1, 1), (2, 1)}
    assert str(sales[(2, 1)].line_total) == "0.13"
    reasons = {(r.batch_id, r.line_no): r.reason for r in loads.stored_quarantine(wh).collect()}
    assert reasons == {(2, 2): "bad_date", (3, 1): "bad_quantity"}
    manifest = {r.batch_id: (r.lines_written, r.lines_quarantined) for r in seg.manifest.collect()}
    assert manifest == {1: (1, 0), 2: (1, 1), 3: (0, 1)}


def test_incremental_load_is_idempotent_and_resumes(spark, wh):
    loads.load_parts_frame(wh, builders.part_export(spark, PARTS))
    parts = loads.stored_parts(wh)
    early = builders.sale_export(spark, [r for r in LINES if r[0] == 1])
    everything = builders.sale_export(spark, LINES)
    assert sorted(r.batch_id for r in loads.write_sales_segment(wh, early, parts).manifest.collect()) == [1]
    # A run stopped after writing lines but before its manifest leaves nothing visible.
    everything.limit(1).write.parquet(wh.segment_path(loads.SALES_TABLE, "lines", wh.new_segment()))
    assert sorted(r.batch_id for r in loads.write_sales_segment(wh, everything, parts).manifest.collect()) == [2, 3]
    assert loads.write_sales_segment(wh, everything, parts).manifest.count() == 0
    stored = loads.stored_sales(wh).select("batch_id", "line_no")
    assert stored.count() == stored.distinct().count() == 2
    batch = star_from_frames(builders.part_export(spark, PARTS), everything).sales
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, batch.select("batch_id", "line_no").collect()))


def test_load_star_schema_counts(spark, tmp_path):
    src = tmp_path / "src"
    builders.part_export(spark, PARTS).write.parquet(str(src / "part_export.parquet"))
    builders.sale_export(spark, LINES).write.parquet(str(src / "sale_export.parquet"))
    report = {r.table_name: r for r in loads.load_star_schema(spark, str(src), str(tmp_path / "wh")).collect()}
    assert (report["parts"].rows_read, report["parts"].rows_written, report["parts"].rows_dropped) == (4, 3, 1)
    assert (report["sales"].rows_read, report["sales"].rows_written, report["sales"].rows_dropped) == (7, 2, 5)


def test_failed_parts_load_stops_sales(spark, tmp_path):
    src = tmp_path / "src"
    bad = PARTS + [(9, "Z1", None, None, None, None, None, None)]
    builders.part_export(spark, bad).write.parquet(str(src / "part_export.parquet"))
    builders.sale_export(spark, LINES).write.parquet(str(src / "sale_export.parquet"))
    with pytest.raises(loads.LoadError):
        loads.load_star_schema(spark, str(src), str(tmp_path / "wh"))
    assert Warehouse(spark, str(tmp_path / "wh")).segments(loads.SALES_TABLE) == []


def test_empty_window_keeps_previous_policy(spark, tmp_path):
    from stockwise.plans.publish import publish_policy

    wh = Warehouse(spark, str(tmp_path / "wh"))
    sales = builders.sales(spark, [(1, "2026-06-18", 2, 5)])
    parts = builders.parts(spark, {1: 3})
    first = publish_policy(wh, sales, parts).collect()
    again = publish_policy(wh, sales.where(F.lit(False)), parts).collect()
    assert [r.part_id for r in again] == [r.part_id for r in first] == [1]
    assert len(wh.versions("inventory_policy")) == 1


def test_any_batch_and_line_number_gets_its_own_sale_id(spark, wh):
    loads.load_parts_frame(wh, builders.part_export(spark, PARTS))
    numbers = [(202401010230, 1), (202401010230, -5), (-7, 2**31 - 1), (3, -(2**31)), (4, 0)]
    rows = [(b, "2026-06-01", n, "P1", "2026-06-01", "2", "10.00", None) for b, n in numbers]
    for part in (rows[:3], rows):
        loads.write_sales_segment(wh, builders.sale_export(spark, part), loads.stored_parts(wh))
    stored = loads.stored_sales(wh).collect()
    assert sorted((r.batch_id, r.line_no) for r in stored) == sorted(numbers)
    assert len({r.sale_id for r in stored}) == len(numbers)


def test_numbers_followed_by_a_line_break_are_malformed(spark, wh):
    loads.load_parts_frame(wh, builders.part_export(spark, [(1, "P1", "x", None, None, "12.5\n", "7\n", None)]))
    part = loads.stored_parts(wh).first()
    assert part.unit_cost is None and part.lead_time_days is None
    rows = [(1, "2026-06-01", 1, "P1", "2026-06-01\n", "2", "1.00", None), (1, "2026-06-01", 2, "P1", "2026-06-01", "2\n", "1.00", None)]
    loads.write_sales_segment(wh, builders.sale_export(spark, rows), loads.stored_parts(wh))
    assert sorted(r.reason for r in loads.stored_quarantine(wh).collect()) == ["bad_date", "bad_quantity"]


def test_strict_load_writes_nothing_when_it_refuses(spark, wh):
    loads.load_parts_frame(wh, builders.part_export(spark, PARTS))
    with pytest.raises(loads.LoadError):
        loads.write_sales_segment(wh, builders.sale_export(spark, LINES), loads.stored_parts(wh), strict=True)
    assert not wh.exists(f"{wh.root}/{loads.SALES_TABLE}")


def test_second_parts_file_counts_only_new_rows(spark, tmp_path):
    target = str(tmp_path / "wh")
    for name, parts in (("one", PARTS), ("two", [(2, "Q7", "Nova peça", None, None, "1.00", "3", "S")])):
        builders.part_export(spark, parts).write.parquet(str(tmp_path / name / "part_export.parquet"))
        builders.sale_export(spark, LINES).write.parquet(str(tmp_path / name / "sale_export.parquet"))
        report = {r.table_name: r for r in loads.load_star_schema(spark, str(tmp_path / name), target).collect()}
    assert (report["parts"].rows_read, report["parts"].rows_written, report["parts"].rows_dropped) == (1, 1, 0)
