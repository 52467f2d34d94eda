"""Legacy CSV files of any layout, and parts that appear after the first load."""

from __future__ import annotations

import pytest

from stockwise.plans import legacy, loads
from stockwise.plans.storage import Warehouse
from stockwise.sources.csv import read_headered_csv
from tests import builders
from tests.test_loads import LINES, PARTS


def test_files_with_other_headers_order_and_dates(spark, tmp_path):
    # Made-up legacy files with quoted commas and line breaks, a code like a number, and a repeated code.
    (tmp_path / "PECAS.csv").write_text(
        'PRECO,NOME,COD\n45.9,"Filtro, de\nóleo",P1\n50,outra,P1\n"45,90",Vela,007\n', encoding="utf-8"
    )
    (tmp_path / "VENDAS.csv").write_text(
        "OS,DIA,QTD,VALOR,COD\nOS-1,01/06/2026,2,10.00,P1\n,2026-06-01,1,10.00,P1\n,02/06/2026,1,3.00,007\n,02/06/2026,1,3.00,X\n",
        encoding="utf-8",
    )
    wh = Warehouse(spark, str(tmp_path / "wh"))
    found = legacy.load_csv_files(
        spark,
        str(tmp_path / "PECAS.csv"),
        str(tmp_path / "VENDAS.csv"),
        {"COD": "part_code", "NOME": "description", "PRECO": "unit_cost"},
        {"COD": "part_code", "DIA": "sale_date", "QTD": "quantity", "VALOR": "unit_price", "OS": "order_ref"},
        "dd/MM/yyyy",
        wh,
    )
    rows = {r.part_code: r for r in found.collect()}
    assert set(rows) == {"P1", "007"}
    assert rows["P1"].description == "Filtro, de\nóleo" and str(rows["P1"].unit_cost) == "45.90"
    assert rows["007"].unit_cost is None and rows["007"].lead_time_days == 7 and rows["007"].active
    assert (rows["P1"].sale_lines, str(rows["P1"].total_value)) == (1, "20.00")
    assert [r.reason for r in loads.stored_quarantine(wh).collect()] == ["bad_date"]


def test_later_files_add_their_sales_and_reruns_nothing(spark, tmp_path):
    # Made-up sales files; the second has the first one's name in another folder.
    header, texts = "COD,DIA,QTD,VALOR\n", ["P1,2026-06-01,2,10.00\nP2,2026-06-01,1,5.00\n", "P1,2026-06-02,1,10.00\n"]
    for night, text in enumerate(texts):
        (tmp_path / str(night)).mkdir()
        (tmp_path / str(night) / "VENDAS.csv").write_text(header + text)
    (tmp_path / "PECAS.csv").write_text("COD,NOME\nP1,Filtro\nP2,Vela\n")
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def load(folder, line_breaks=True):
        found = legacy.load_csv_files(
            spark, str(tmp_path / "PECAS.csv"), str(tmp_path / folder), {"COD": "part_code", "NOME": "description"},
            {"COD": "part_code", "DIA": "sale_date", "QTD": "quantity", "VALOR": "unit_price"}, warehouse=wh, line_breaks=line_breaks,
        )
        return {r.part_code: (r.sale_lines, str(r.total_value)) for r in found.collect()}

    first, both = {"P1": (1, "20.00"), "P2": (1, "5.00")}, {"P1": (2, "30.00"), "P2": (1, "5.00")}
    assert load("0") == first
    assert load("0", line_breaks=False) == first
    assert load("1") == both
    # A copy under another name is the same file.
    (tmp_path / "1" / "COPIA.csv").write_text(header + texts[1])
    assert load("[01]") == both


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("N\n" + "".join(f"{i}\n" for i in range(1, 5001)))
    (tmp_path / "b.csv").write_text("N\n" + "".join(f"{i}\n" for i in range(1, 301)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = legacy.in_file_order(read_headered_csv(spark, str(tmp_path), line_breaks=False))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    found = lines.collect()
    assert len(found) == 5300 and all(r["N"] == str(r["_line"]) for r in found)


def test_new_parts_bring_their_earlier_sales(spark, tmp_path, monkeypatch):
    source = tmp_path / "today"
    builders.part_export(spark, PARTS).write.parquet(str(source / "part_export.parquet"))
    builders.sale_export(spark, LINES).write.parquet(str(source / "sale_export.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.load_parts_frame(wh, builders.part_export(spark, PARTS[:2]))
    loads.write_sales_segment(wh, builders.sale_export(spark, LINES), loads.stored_parts(wh))
    before = {r.part_code: r.part_id for r in loads.stored_parts(wh).collect()}

    # A run that stops after storing the parts is completed by the next one.
    with monkeypatch.context() as stopped:
        stopped.setattr(legacy, "write_lines", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            legacy.add_new_parts(spark, str(source), wh)
    added = {r.part_code: (r.lines_written, r.lines_quarantined) for r in legacy.add_new_parts(spark, str(source), wh).collect()}
    assert added == {"007": (1, 0), "NA": (0, 1)}
    assert legacy.add_new_parts(spark, str(source), wh).count() == 0

    after = {r.part_code: r.part_id for r in loads.stored_parts(wh).collect()}
    assert set(after) == {"P1", "007", "NA"} and after["P1"] == before["P1"]
    assert sorted((r.batch_id, r.line_no) for r in loads.stored_sales(wh).collect()) == [(1, 1), (2, 1)]
    assert sorted((r.batch_id, r.line_no) for r in loads.stored_quarantine(wh).collect()) == [(2, 2), (3, 1)]
    assert len({r.sale_id for r in loads.stored_sales(wh).collect()}) == 2
