"""Bring back sale lines that were left out for typing errors, so revenue and demand are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators.ingest import distinct_lines, with_sale_ids
from stockwise.operators.repair import readable_lines
from stockwise.plans.loads import (
    LINES,
    MANIFEST,
    REPAIRED,
    SALES_TABLE,
    incremental_sales_load,
    loaded_batches,
    repaired_keys,
    stored_parts,
    warehouse_for,
)
from stockwise.plans.storage import Warehouse
from stockwise.schemas import SALES_COLUMNS
from stockwise.sources.exports import read_table


def repair_sale_lines(spark: SparkSession, source: str, warehouse: str | Warehouse | None = None) -> DataFrame:
    """Load new nightly files, then add the left-out lines that have one reading to the stored sales.

    One row per line repaired now. Repaired lines leave the quarantine, all others stay in it with
    their reason. They form a segment of their own, which counts once it is complete; lines repaired
    before are passed over, so a further run, or one after a stop, adds nothing twice.
    """
    wh = warehouse_for(spark, warehouse)
    incremental_sales_load(spark, source, wh)
    parts = stored_parts(wh)
    files = loaded_batches(wh).groupBy("batch_id").agg(F.min("file_no").alias("file_no"))
    lines = with_sale_ids(distinct_lines(read_table(spark, source, "sale_export")), files)
    new = readable_lines(lines, parts).join(repaired_keys(wh), ["batch_id", "line_no"], "left_anti")
    rows = new.withColumnRenamed("num_os", "order_ref").select(
        *SALES_COLUMNS, F.lit(REPAIRED).alias("status"), F.trunc("sale_date", "month").alias("sale_month")
    )
    segment = wh.new_segment()
    path = wh.segment_path(SALES_TABLE, "lines", segment)
    rows.hint("rebalance", "sale_month").write.partitionBy("status", "sale_month").parquet(path)
    written = spark.read.schema(LINES).parquet(path)
    if not written.isEmpty():
        # No nightly file is loaded here, so the manifest that completes the segment is empty.
        spark.createDataFrame([], MANIFEST).write.parquet(wh.segment_path(SALES_TABLE, "manifest", segment))
    return written.join(parts.select("part_id", "part_code"), "part_id").select(
        "batch_id", "line_no", "part_code", "sale_date", "quantity", "unit_price", "line_total", "order_ref"
    )
