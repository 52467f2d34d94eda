"""Export every table of a catalog database to its own headered CSV folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockwise.sources.csv import write_headered_csv


def export_tables(spark: SparkSession, database: str, dest: str) -> DataFrame:
    """Write each table of ``database`` to ``dest/<table>``, one row per table written.

    The driver only lists table names; each export is one distributed write, counted
    with an observation on the write itself.
    """
    rows = []
    for t in sorted(spark.catalog.listTables(database), key=lambda t: t.name):
        if t.isTemporary:
            continue
        obs = Observation(f"export_{t.name}")
        df = spark.table(f"{database}.{t.name}").observe(obs, F.count(F.lit(1)).alias("rows"))
        write_headered_csv(df, f"{dest.rstrip('/')}/{t.name}")
        rows.append((t.name, int(obs.get["rows"])))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")
