"""Analysis of stored tables: the same rows as from the raw exports, and a pruned scan."""

from __future__ import annotations

import pytest

from stockwise.plans import analysis, history, loads
from stockwise.plans.storage import Warehouse
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def stored(spark, sf_small, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    loads.load_star_schema(spark, sf_small, wh)
    return wh


@pytest.mark.parametrize(
    "job",
    [analysis.recent_sales, analysis.inventory_policy_frame, analysis.below_cost_sales, history.price_outliers, history.dead_stock_parts],
)
def test_stored_tables_give_the_same_rows(spark, sf_small, stored, job):
    expected = job(spark, sf_small)
    columns = [c for c in expected.columns if c != "updated_at"]
    assert_same_rows(job(spark, stored), expected, columns)


def test_the_window_reads_only_its_months(spark, stored):
    window = analysis.recent_sales(spark, stored, "2026-06-30")
    plan = window._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "isnotnull(sale_month" in filters and ">= 2025-06-01" in filters
    assert window.count() > 0
