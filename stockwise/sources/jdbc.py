"""Parallel reads and writes of star-schema tables through a JDBC connection.

Reads split a numeric key range into ``num_partitions`` queries, one per task; writes
insert from every task in batches. The driver class must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries over ``key``."""
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lower, upperBound=upper,
        numPartitions=num_partitions, properties=properties or {},
    )


def write_table_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, mode: str = "append", properties: dict | None = None) -> None:
    """Insert ``df`` into ``table`` from every task, ``batch_size`` rows per statement batch."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})
