"""Alerts when a part's counted stock falls to its reorder point, as stock counts stream in.

A part alerts at a count at which it is low, unless it was low at its previous count. Each
part's last count is remembered between micro-batches. An epoch's alerts and counts are
overwritten when it is retried, so a restart neither loses nor doubles an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from stockwise.plans.storage import Warehouse
from stockwise.schemas import MONEY
from stockwise.streaming.ingest import StreamTables

STOCK_LEVELS = "level_id bigint, codigo string, data date, saldo double, embalagem int"
ALERTS = StructType(
    [
        StructField("level_id", LongType()),
        StructField("part_code", StringType()),
        StructField("counted_on", DateType()),
        StructField("on_hand", MONEY),
        StructField("reorder_point", MONEY),
    ]
)


def process_counts(tables: StreamTables, points: DataFrame, batch: DataFrame, epoch: int) -> None:
    """Write the alerts of one micro-batch; safe to call again for the same epoch."""
    counts = batch.where(F.col("saldo").isNotNull()).join(points, F.col("codigo") == F.col("part_code"))
    counts = counts.withColumn("low", F.col("saldo") <= F.col("reorder_point").cast("double")).persist()
    try:
        was_low = F.lag("low").over(Window.partitionBy("part_code").orderBy("level_id"))
        known = tables.aggregate("last_counts", epoch)
        if known is not None:
            counts_before = counts.join(known, "part_code", "left")
            was_low = F.coalesce(was_low, F.col("last.low"))
        else:
            counts_before = counts
        alerts = counts_before.withColumn("was_low", F.coalesce(was_low, F.lit(False))).where("low AND NOT was_low")
        alerts.select(
            "level_id", "part_code", F.col("data").alias("counted_on"), F.col("saldo").cast(MONEY).alias("on_hand"), "reorder_point"
        ).write.mode("overwrite").parquet(f"{tables.folder('alerts')}/epoch={epoch}")
        tables.add("last_counts", epoch, counts.groupBy("part_code").agg(F.max(F.struct("level_id", "low")).alias("last")))
    finally:
        counts.unpersist()


def alert_until_drained(
    spark: SparkSession, stream_dir: str, points: DataFrame, wh: Warehouse, files_per_trigger: int = 1
) -> DataFrame:
    """Process the stock counts in ``stream_dir``, which arrive in order of ``level_id``.

    ``points`` (part_code, reorder_point) stay as they are while it runs. The checkpoint lives
    in the warehouse, so calling this again goes on where it stopped. Returns all alerts.
    """
    tables = StreamTables(wh)
    counts = spark.readStream.schema(STOCK_LEVELS).option("maxFilesPerTrigger", files_per_trigger).parquet(stream_dir)
    query = (
        counts.writeStream.foreachBatch(lambda df, epoch: process_counts(tables, points, df, epoch))
        .option("checkpointLocation", f"{wh.root}/_alert_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stock alerts failed: {query.exception()}")
    return tables.written("alerts", ALERTS)
