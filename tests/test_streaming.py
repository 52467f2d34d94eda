"""Streaming ingest: same final tables as the batch load, across replays and restarts."""

from __future__ import annotations
from stockwise.plans import loads
from stockwise.plans.star import star_from_frames
from stockwise.plans.storage import Warehouse
from stockwise.streaming.ingest import (
    streamed_aggregate,
)
from tests import builders
from tests.test_loads import LINES, PARTS

# Made-up later file that replays a line of batch 1 after other files arrived.
LATE = [
    (4, "2026-06-04", 1, "P1", "2026-05-01", "4", "2.00", "OS-3"),
    (1, "2026-06-01", 1, "P1", "2026-06-01", "2", "10.00", "OS-1"),
]


def _write_file(spark, rows, folder, name):
    builders.sale_export(spark, rows).coalesce(1).write.parquet(f"{folder}/staging-{name}")
    import glob
    import shutil

    (src,) = glob.glob(f"{folder}/staging-{name}/part-*.parquet")
    shutil.copy(src, f"{folder}/incoming/{name}.parquet")


def test_only_replays_open_earlier_line_files(spark, tmp_path, monkeypatch):
    from stockwise.streaming import ingest

    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.load_parts_frame(wh, builders.part_export(spark, PARTS))
    tables, parts = ingest.StreamTables(wh), loads.stored_parts(wh)
    opened = []
    stored_lines = ingest.StreamTables.stored_lines
    monkeypatch.setattr(
        ingest.StreamTables, "stored_lines", lambda self, status=None, epochs=None: opened.append(epochs) or stored_lines(self, status, epochs)
    )
    monkeypatch.setattr(ingest, "EPOCHS_PER_TOTAL", 2)
    for epoch, rows in enumerate(([r for r in LINES if r[0] == 1], [r for r in LINES if r[0] > 1], LATE, LATE)):
        ingest.process_micro_batch(tables, parts, builders.sale_export(spark, rows), epoch)
        assert opened == [[], [], [{0}], [{0}, {0, 2}]][epoch]
    star = star_of_rows(spark, LINES + LATE)
    totals = {r.part_id: r.sale_lines for r in streamed_aggregate(tables, "part_totals").collect()}
    assert totals == {r.part_id: r["count"] for r in star.sales.groupBy("part_id").count().collect()}


def star_of_rows(spark, rows):
    return star_from_frames(builders.part_export(spark, PARTS), builders.sale_export(spark, rows))


def test_alerts_once_per_fall_across_restarts(spark, tmp_path):
    from stockwise.streaming.alerts import STOCK_LEVELS, alert_until_drained

    wh = Warehouse(spark, str(tmp_path / "wh"))
    points = spark.createDataFrame([("P1", 5.0), ("P2", 0.0)], "part_code string, p double").selectExpr(
        "part_code", "CAST(p AS DECIMAL(12,2)) AS reorder_point"
    )
    # Made-up balances: P1 falls, stays low, recovers and falls again; P2 starts low.
    counts = [("P1", 9.0), ("P1", 5.0), ("P2", 0.0), ("P1", None), ("P1", 2.0), ("X", 0.0), ("P1", 8.0), ("P1", 1.0), ("P2", -1.0)]
    rows = [(i, code, None, balance, None) for i, (code, balance) in enumerate(counts)]
    for cut in ((0, 2), (2, 5), (5, 9)):
        part = spark.createDataFrame(rows[slice(*cut)], STOCK_LEVELS)
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "counts"))
        alerts = alert_until_drained(spark, str(tmp_path / "counts"), points, wh)
    assert sorted(r.level_id for r in alerts.collect()) == [1, 2, 7]
