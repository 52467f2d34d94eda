"""Lead-time jobs: notices of a source folder against its parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockwise.config import DEFAULTS, PolicyParams
from stockwise.operators import leadtime
from stockwise.operators.ingest import conform_parts
from stockwise.operators.policy import policy_columns, round_policy
from stockwise.operators.window import recent_sales
from stockwise.plans.loads import PARTS_TABLE, stored_parts, warehouse_for, load_parts_frame
from stockwise.plans.star import resolve_as_of, star_of
from stockwise.plans.storage import Warehouse
from stockwise.sources.exports import read_table


def _inputs(spark: SparkSession, source: str):
    parts = conform_parts(read_table(spark, source, "part_export"))
    return parts, read_table(spark, source, "lead_time_updates")


def current_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """The lead time currently quoted for each known part."""
    parts, updates = _inputs(spark, source)
    return leadtime.current_lead_times(updates, parts)


def lead_time_history(spark: SparkSession, source: str) -> DataFrame:
    """Validity intervals of each part's quoted lead time."""
    parts, updates = _inputs(spark, source)
    return leadtime.lead_time_history(updates, parts)


def supplier_lead_time_stats(spark: SparkSession, source: str) -> DataFrame:
    """Lead-time statistics per supplier from its notices."""
    return leadtime.supplier_lead_time_stats(read_table(spark, source, "lead_time_updates"))


def lead_time_upsert(spark: SparkSession, source: str, warehouse: str | Warehouse | None = None) -> DataFrame:
    """Merge the notices into the stored parts and publish the result as the new version."""
    wh = warehouse_for(spark, warehouse)
    if not wh.has_table(PARTS_TABLE):
        load_parts_frame(wh, read_table(spark, source, "part_export"))
    merged = leadtime.merge_lead_times(stored_parts(wh), read_table(spark, source, "lead_time_updates"))
    wh.publish(PARTS_TABLE, merged)
    return stored_parts(wh)


def policy_with_quoted_lead_times(
    spark: SparkSession, source: str, as_of: dt.date | str | None = None, params: PolicyParams = DEFAULTS
) -> DataFrame:
    """The inventory policy with the lead times suppliers quoted merged into the parts."""
    star = star_of(spark, source)
    day = resolve_as_of(star.nights, as_of)
    parts = leadtime.merge_lead_times(star.parts, read_table(spark, source, "lead_time_updates"))
    window = recent_sales(star.sales, day, params.window_days)
    return round_policy(policy_columns(window, parts, params))
