"""The raw exports of the legacy counter system, as the load jobs receive them.

``part_export`` is the parts file (one row per line, ``line_no`` in file order),
``sale_export`` the nightly files of sale lines (``batch_id`` is the file) and
``lead_time_updates`` the supplier lead-time notices. Every business field is text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Exports:
    part_export: DataFrame
    sale_export: DataFrame
    lead_time_updates: DataFrame | None = None


def read_exports(spark: SparkSession, folder: str, lead_times: bool = False) -> Exports:
    """Read the parts and sales exports (and optionally the lead-time notices) of a folder."""
    return Exports(
        part_export=read_table(spark, folder, "part_export"),
        sale_export=read_table(spark, folder, "sale_export"),
        lead_time_updates=read_table(spark, folder, "lead_time_updates") if lead_times else None,
    )
