"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from stockwise.functions.parsing import iso_date
from stockwise.operators.demand import daily_demand_dense, rolling_demand
from stockwise.operators.ingest import LINE_COLUMNS, distinct_lines, number_files, with_sale_ids
from stockwise.operators.policy import inventory_policy
from stockwise.operators.prefix import ordered_running_sum
from stockwise.operators.sales import co_sold_part_pairs, daily_revenue, work_order_summary
from stockwise.operators.stock import stock_discrepancies, substitute_sales
from stockwise.operators.window import recent_sales
from stockwise.plans.legacy import in_file_order
from stockwise.plans.loads import lines_of_new_nights
from stockwise.plans.publish import revenue_of_windows
from tests import builders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "sales")
    builders.sales(spark, [(1, "2026-06-18", 1, 1), (2, "2024-01-01", 1, 1)]).write.parquet(path)
    window = recent_sales(spark.read.parquet(path), dt.date(2026, 6, 18))
    plan = _plan(window)
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2025-06-18)]" in plan


def test_flagship_plan_has_no_python_udf(spark, tmp_path):
    path = str(tmp_path / "sales")
    builders.sales(spark, [(1, "2026-06-18", 1, 1), (2, "2026-06-17", 2, 3)]).write.parquet(path)
    policy = inventory_policy(spark.read.parquet(path), builders.parts(spark, {1: 2, 2: None}))
    plan = _plan(policy)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_running_totals_are_split_into_buckets_at_every_size(spark):
    rows = [(i, Decimal(i % 17)) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "part_id bigint, total_value decimal(22,2)")
    ranked = ordered_running_sum(df, "total_value", "part_id")
    assert "hashpartitioning(_bucket" in _plan(ranked)


def test_a_nightly_load_scans_only_new_nights(spark, tmp_path):
    path = str(tmp_path / "sale_export")
    rows = [(night, "2026-06-01", 1, "P1", "2026-06-01", "2", "10.00", None) for night in (3, 4, 7, 8, 9)]
    builders.sale_export(spark, rows).write.parquet(path)
    export = spark.read.parquet(path)

    def new_after(*nights):
        return lines_of_new_nights(export, spark.createDataFrame([(n,) for n in nights], "batch_id bigint"))

    found = new_after(3, 4, 8)
    assert sorted(r.batch_id for r in found.collect()) == [7, 9]
    assert "GreaterThanOrEqual(batch_id,7), LessThanOrEqual(batch_id,9)" in _plan(found)
    assert new_after(3, 4, 7, 8, 9).count() == 0
    assert new_after().count() == 5


def test_only_files_delivered_twice_are_shuffled(spark):
    def line(night, number, code="P1"):
        return night, "2026-06-01", number, code, "2026-06-01", "2", "10.00", None

    rows = [line(1, n) for n in (-1, 0, 1, 63, 64, 65, 500)] + [line(2, n) for n in (1, 1, 2, 3)]
    rows += [line(3, 7, "P1"), line(3, 7, "P2"), line(3, 71), line(None, 1), line(None, 1), line(4, None), line(4, None)]
    export = builders.sale_export(spark, rows)
    found = distinct_lines(export)
    assert sorted(map(str, found.collect())) == sorted(map(str, export.select(*LINE_COLUMNS).distinct().collect()))
    plan = _plan(distinct_lines(export))
    assert plan.index("Union") < plan.index("hashpartitioning(batch_id")


def test_work_orders_are_shuffled_once(spark):
    sales = builders.sales(spark, [(1, "2026-06-18", 1, 1)]).withColumn("order_ref", F.concat(F.lit("OS-"), "part_id"))
    assert _plan(work_order_summary(sales.repartition(3))).count("hashpartitioning(order_ref") == 1


def test_a_pair_of_substitutes_is_one_row_whatever_the_days(spark):
    daily = builders.sales(spark, [(2, f"2026-06-{d:02}", d, 1) for d in (1, 3, 4, 9)] + [(1, "2026-06-04", 1, 1)])
    levels = spark.createDataFrame(
        [(1, "P1", dt.date(2026, 6, 3), 0.0), (2, "P1", dt.date(2026, 6, 5), 4.0), (3, "P1", dt.date(2026, 6, 9), 0.0), (4, "P1", dt.date(2026, 6, 10), 0.0)],
        "level_id bigint, codigo string, data date, saldo double",
    )
    similar = spark.createDataFrame([(1, 2, 0.9), (2, 1, 0.9)], "part_id bigint, other_id bigint, similarity double")
    found = substitute_sales(similar, daily, builders.parts(spark, {1: None, 2: None}), levels)
    assert len(re.findall(r"ExistingRDD\[[^]]*similarity", _plan(found))) == 1
    rows = {r.part_code: (r.stockout_days, r.sold_during, r.sold_otherwise) for r in found.collect()}
    assert rows == {"P1": (2, 12, 5), "P2": (0, 0, 1)}


def test_lines_stay_in_place_when_they_get_ids(spark):
    export = builders.sale_export(spark, [(1, "2026-06-01", n, "P1", "2026-06-01", "2", "10.00", None) for n in range(3)])
    files = number_files(export).checkpoint()
    plan = _plan(with_sale_ids(export.repartition(3), files).hint("merge"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_lines_of_csv_files_stay_in_place_when_they_are_numbered(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.range(5).selectExpr("string(id) AS code").write.csv(path)
    plan = _plan(in_file_order(spark.read.csv(path)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sales_per_day_are_dealt_out_before_they_are_summed_up(spark):
    plan = _plan(daily_revenue(builders.sales(spark, [(1, "2026-06-18", 1, 1)])))
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_stock_moves_are_dealt_out_before_they_are_summed_up(spark):
    levels = spark.createDataFrame([], "level_id bigint, codigo string, data date, saldo double")
    receipts = spark.createDataFrame([], "receipt_id bigint, codigo string, recebido_em date, quantidade double")
    found = stock_discrepancies(levels, receipts, builders.sales(spark, [(1, "2026-06-18", 1, 1)]), builders.parts(spark, {1: None}))
    assert "REPARTITION_BY_NUM" in _plan(found)


def test_parts_of_orders_are_dealt_out_before_they_are_summed_up(spark):
    sales = builders.sales(spark, [(1, "2026-06-18", 1, 1)])
    assert "REPARTITION_BY_NUM" in _plan(co_sold_part_pairs(sales))


def test_iso_dates_are_read_by_a_cast(spark):
    texts = ["2024-02-29", "2025-02-29", "2025-13-01", "0001-01-01", "9999-12-31", "2025-1-1", "2025-01-01 ", "2025-01-01T00:00:00", "31/01/2025", None]
    dates = spark.createDataFrame([(t,) for t in texts], "typed string").select("typed", iso_date("typed").alias("day"))
    assert "gettimestamp" not in _plan(dates)
    assert {r.typed for r in dates.where("day IS NOT NULL AND string(day) = typed").collect()} == {"2024-02-29", "0001-01-01", "9999-12-31"}
    assert dates.where("day IS NOT NULL").count() == 3


def test_dense_rows_take_little_room_in_a_file(spark, tmp_path):
    sold = [(part, day, 2, 1) for part in range(400) for day in ("2026-06-01", "2061-12-31")]
    for name, dense in (("daily", daily_demand_dense), ("rolling", rolling_demand)):
        path = tmp_path / name
        dense(builders.sales(spark, sold)).write.parquet(str(path))
        rows = spark.read.parquet(str(path)).count()
        assert rows == 400 * ((dt.date(2061, 12, 31) - dt.date(2026, 6, 1)).days + 1)
        assert sum(f.stat().st_size for f in path.glob("*.parquet")) < 1.5 * rows


def test_revenue_is_summed_up_before_codes_are_matched(spark):
    days = ["2025-01-01", "2025-06-30", "2025-12-01", "2026-06-30", "2026-07-01"]
    sold = builders.sales(spark, [(part, day, 1, 10 + i) for part in (1, 9) for i, day in enumerate(days)])
    coded = sold.withColumn("part_code", F.concat(F.lit("P"), "part_id")).drop("part_id")
    ends = {"before": dt.date(2025, 6, 30), "after": dt.date(2026, 6, 30)}
    found = revenue_of_windows(coded, builders.parts(spark, {1: None}), ends, 365)
    assert {(r.side, r.part_id): r.total_value for r in found.collect()} == {("before", 1): 21, ("after", 1): 36}
    plan = _plan(found)
    assert plan.index("Join") < plan.index("sum(")
