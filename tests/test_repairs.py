"""Sale lines brought back after typing errors: which are read, and how they are stored."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockwise.plans import legacy, loads, repairs
from stockwise.plans.storage import Warehouse
from tests import builders

# Made-up parts: 'x1' and 'X1' have one folded form, so ' x1' could mean either.
PARTS = [(i, code, "peça", None, None, "1", "3", "S") for i, code in enumerate(["P1", "x1", "X1", "Q2"], start=1)]
# Made-up lines with typing errors. Line: codigo, data, quantidade, valor_unit.
TYPED = {
    1: ("P1", "2026-06-01", "2", "10.00"),
    2: (" p1 ", "2026-06-01", "1", "10.00"),
    3: ("P1", "31/05/2026", "1,5", "3,335"),
    4: (" x1", "2026-06-01", "1", "1"),
    5: ("x1", "01/06/2026", "1", "1"),
    6: ("P1", "31/02/2026", "1", "1"),
    7: ("P1", "2026-06-01", "1.000,5", "1"),
    8: (None, "2026-06-01", "1", "1"),
    9: ("q2", "2026-06-01", "9999999999,99", "9999"),
    10: ("P1", "2026-06-01", "1,", None),
}
LINES = [(1, "2026-06-01", n, *fields, f"OS-{n}") for n, fields in TYPED.items()]


def _source(spark, path, parts=PARTS):
    builders.part_export(spark, parts).write.parquet(f"{path}/part_export.parquet")
    builders.sale_export(spark, LINES + LINES[1:2]).write.parquet(f"{path}/sale_export.parquet")
    return str(path)


def test_lines_with_one_reading_join_the_sales_once(spark, tmp_path):
    source, wh = _source(spark, tmp_path / "src"), Warehouse(spark, str(tmp_path / "wh"))
    loads.load_sales_quarantine(spark, source, wh)
    before = {r.line_no: r.reason for r in loads.stored_quarantine(wh).collect()}
    assert set(before) == {3, 5, 6, 7, 10}
    found = {r.line_no: r for r in repairs.repair_sale_lines(spark, source, wh).collect()}
    assert {n: r.part_code for n, r in found.items()} == {2: "P1", 3: "P1", 5: "x1"}
    assert [str(v) for v in found[3][3:]] == ["2026-05-31", "1.50", "3.34", "5.01", "OS-3"]
    assert {r.line_no: r.reason for r in loads.stored_quarantine(wh).collect()} == {n: before[n] for n in (6, 7, 10)}
    assert repairs.repair_sale_lines(spark, source, wh).count() == 0
    stored = loads.stored_sales(wh)
    assert sorted(r.line_no for r in stored.collect()) == [1, 2, 3, 5]
    assert stored.select("sale_id").distinct().count() == 4
    assert loads.incremental_sales_load(spark, source, wh).count() == 0


def test_a_repaired_line_stays_with_its_part_when_its_own_code_is_added(spark, tmp_path):
    source, wh = _source(spark, tmp_path / "src"), Warehouse(spark, str(tmp_path / "wh"))
    repairs.repair_sale_lines(spark, source, wh)
    later = _source(spark, tmp_path / "later", [*PARTS, (9, " p1 ", "peça", None, None, "1", "3", "S")])
    assert [r.lines_written for r in legacy.add_new_parts(spark, later, wh).where(F.col("part_code") == " p1 ").collect()] == [0]
    assert sorted(r.line_no for r in loads.stored_sales(wh).collect()) == [1, 2, 3, 5]
