"""Streaming ingest of nightly sale lines with exactly-once results across restarts.

A file stream of raw sale lines feeds ``foreachBatch``. Each micro-batch (epoch):

1. drops replayed copies inside the micro-batch, then lines already stored. A replay always
   carries its file's ``batch_id``, so only the lines of earlier epochs that hold one of the
   micro-batch's own nightly files are read; without a replay, none are;
2. resolves codes against the parts and writes loaded, quarantined and unmatched lines
   to ``lines/epoch=<id>`` (one job, partitioned by status);
3. writes what the micro-batch adds to the running aggregates — per part, per part and day,
   per unmatched code, per nightly file — to ``<aggregate>/epoch=<id>``.

An aggregate is the sum of its epochs. Every ``EPOCHS_PER_TOTAL`` epochs their sum so far is
written as ``<aggregate>/total=<id>``, and readers start from the newest one.

Outputs of an epoch are overwritten when the epoch is retried, and the stream's
checkpoint records which epochs committed, so stopping and restarting at any point gives
the same final tables, with no line lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from stockwise.operators.ingest import LINE_COLUMNS, distinct_lines, number_files, resolve_lines, with_sale_ids
from stockwise.plans.storage import Warehouse
from stockwise.schemas import QUARANTINE_COLUMNS, SALES, SALES_COLUMNS

SALE_EXPORT = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("export_date", DateType()),
        StructField("line_no", IntegerType()),
        StructField("codigo_peca", StringType()),
        StructField("data", StringType()),
        StructField("quantidade", StringType()),
        StructField("valor_unit", StringType()),
        StructField("num_os", StringType()),
        StructField("descricao", StringType()),
        StructField("vendedor", StringType()),
    ]
)

#: A stored line: the sale's columns when it is well-formed, and the fields as delivered.
LINES = StructType(
    SALES.fields
    + [f for f in SALE_EXPORT.fields if f.name in ("export_date", "codigo_peca", "data", "quantidade", "valor_unit", "num_os")]
    + [StructField("reason", StringType()), StructField("status", StringType())]
)

EPOCHS_PER_TOTAL = 50

#: Keys of each running aggregate, and how its other columns combine.
AGGREGATES = {
    "part_totals": (
        ["part_id"],
        {"total_quantity": "sum", "total_value": "sum", "sale_lines": "sum", "last_sale_date": "max"},
    ),
    "daily_demand": (["part_id", "sale_date"], {"quantity": "sum", "sale_lines": "sum"}),
    "unmatched_codes": (
        ["codigo_peca"],
        {"lines": "sum", "first_export_date": "min", "last_export_date": "max"},
    ),
    "files": (
        ["batch_id"],
        {
            "file_no": "min", "export_date": "min", "rows": "sum", "lines": "sum",
            "unmatched": "sum", "quarantined": "sum", "written": "sum", "late": "sum",
        },
    ),
    "file_epochs": (["batch_id", "epoch"], {}),
    "last_counts": (["part_code"], {"last": "max"}),
}


@dataclass
class StreamTables:
    """Where a streaming ingest keeps its tables."""

    wh: Warehouse

    def folder(self, name: str) -> str:
        return f"{self.wh.root}/stream_{name}"

    def _committed(self, base: str, kind: str, before: int | None) -> list[tuple[int, str]]:
        """(epoch, folder) of the committed folders ``<kind>=<epoch>``, oldest first."""
        found = []
        for name in self.wh.children(base):
            label, _, epoch = name.partition("=")
            if label == kind and (before is None or int(epoch) < before) and self.wh.committed(f"{base}/{name}"):
                found.append((int(epoch), f"{base}/{name}"))
        return sorted(found)

    def stored_lines(self, status: str | None = None, epochs: set[int] | None = None) -> DataFrame | None:
        """Lines of all epochs or of some, of one status or of all."""
        folders = [p for e, p in self._committed(self.folder("lines"), "epoch", None) if epochs is None or e in epochs]
        if status:
            folders = [f"{p}/status={status}" for p in folders if self.wh.exists(f"{p}/status={status}")]
        reader = self.wh.spark.read.schema(LINES).option("basePath", self.folder("lines"))
        return reader.parquet(*folders) if folders else None

    def written(self, name: str, schema: StructType) -> DataFrame:
        """The rows that all epochs wrote to a table that only grows."""
        paths = [p for _, p in self._committed(self.folder(name), "epoch", None)]
        spark = self.wh.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def aggregate(self, name: str, before: int | None = None) -> DataFrame | None:
        """A running aggregate over all epochs, or over those before one; None without any."""
        base = self.folder(name)
        totals = self._committed(base, "total", before)[-1:]
        since = totals[0][0] if totals else -1
        parts = [p for e, p in self._committed(base, "epoch", before) if e > since]
        paths = [p for _, p in totals] + parts
        return _combined(name, self.wh.spark.read.parquet(*paths)) if paths else None

    def add(self, name: str, epoch: int, change: DataFrame) -> None:
        """Write what an epoch adds to an aggregate, and from time to time the sum so far."""
        change.write.mode("overwrite").parquet(f"{self.folder(name)}/epoch={epoch}")
        if (epoch + 1) % EPOCHS_PER_TOTAL == 0:
            total = self.aggregate(name, epoch + 1)
            total.write.mode("overwrite").parquet(f"{self.folder(name)}/total={epoch}")


def _combined(name: str, changes: DataFrame) -> DataFrame:
    """The sum of an aggregate's changes, with the column types they have."""
    keys, others = AGGREGATES[name]
    if not others:
        return changes.select(*keys).distinct()
    return changes.groupBy(*keys).agg(
        *[getattr(F, how)(c).cast(changes.schema[c].dataType).alias(c) for c, how in others.items()]
    )


def _line_status(resolved_left: DataFrame) -> DataFrame:
    matched = F.col("part_id").isNotNull()
    ok = matched & F.col("reason").isNull()
    return resolved_left.select(
        F.when(ok, F.col("sale_id")).alias("sale_id"),
        "part_id", "sale_date", "quantity", "unit_price", "line_total",
        F.col("num_os").alias("order_ref"),
        "batch_id", "line_no", "export_date", "codigo_peca", "data", "quantidade", "valor_unit", "num_os", "reason",
        F.when(ok, "loaded").when(matched, "quarantined").otherwise("unmatched").alias("status"),
    )


def _numbered_files(known: DataFrame | None, raw: DataFrame) -> DataFrame:
    """(batch_id, file_no) of the micro-batch's nightly files: as known, or numbered after those."""
    if known is None:
        return number_files(raw)
    last = known.agg(F.max("file_no")).first()[0] or 0
    new = raw.select("batch_id").distinct().join(known, "batch_id", "left_anti")
    seen = known.join(raw.select("batch_id").distinct(), "batch_id", "left_semi")
    return seen.select("batch_id", "file_no").unionByName(number_files(new, after=last))


def process_micro_batch(tables: StreamTables, parts: DataFrame, batch: DataFrame, epoch_id: int) -> None:
    """Ingest one micro-batch; safe to call again for the same epoch."""
    spark = batch.sparkSession
    raw = batch.select(*LINE_COLUMNS).persist()
    try:
        files = _numbered_files(tables.aggregate("files", epoch_id), raw).checkpoint()
        lines = distinct_lines(raw)
        holders = tables.aggregate("file_epochs", epoch_id)
        if holders is not None:
            # At most one row per epoch: those that hold lines of the same nightly files.
            epochs = {r["epoch"] for r in holders.join(files, "batch_id").select("epoch").distinct().collect()}
            if epochs:
                seen = tables.stored_lines(epochs=epochs).select("batch_id", "line_no")
                lines = lines.join(seen, ["batch_id", "line_no"], "left_anti")
        status = _line_status(resolve_lines(with_sale_ids(lines, files), parts, how="left"))
        out = f"{tables.folder('lines')}/epoch={epoch_id}"
        status.write.mode("overwrite").partitionBy("status").parquet(out)
        new = spark.read.schema(LINES).parquet(out)

        loaded = new.where(F.col("status") == "loaded")
        tables.add("part_totals", epoch_id, loaded.groupBy("part_id").agg(
            F.sum("quantity").cast("decimal(22,2)").alias("total_quantity"),
            F.sum("line_total").cast("decimal(22,2)").alias("total_value"),
            F.count(F.lit(1)).alias("sale_lines"),
            F.max("sale_date").alias("last_sale_date"),
        ))
        tables.add("daily_demand", epoch_id, loaded.groupBy("part_id", "sale_date").agg(
            F.sum("quantity").cast("decimal(22,2)").alias("quantity"), F.count(F.lit(1)).alias("sale_lines")
        ))
        tables.add("unmatched_codes", epoch_id, new.where(F.col("status") == "unmatched").groupBy("codigo_peca").agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("export_date").alias("first_export_date"),
            F.max("export_date").alias("last_export_date"),
        ))
        ok = F.col("status") == "loaded"
        per_file = new.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == "unmatched").alias("unmatched"),
            F.count_if(F.col("status") == "quarantined").alias("quarantined"),
            F.count_if(ok).alias("written"),
            F.count_if(ok & (F.col("sale_date") < F.col("export_date"))).alias("late"),
        )
        rows = raw.groupBy("batch_id").agg(F.min("export_date").alias("export_date"), F.count(F.lit(1)).alias("rows"))
        counts = ["lines", "unmatched", "quarantined", "written", "late"]
        tables.add("files", epoch_id, files.join(rows, "batch_id").join(per_file, "batch_id", "left").select(
            "batch_id", "file_no", "export_date", "rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
        ))
        tables.add("file_epochs", epoch_id, files.select("batch_id", F.lit(epoch_id).alias("epoch")))
    finally:
        raw.unpersist()


def ingest_until_drained(
    spark: SparkSession, stream_dir: str, parts: DataFrame, wh: Warehouse, files_per_trigger: int = 1
) -> StreamTables:
    """Run the ingest over everything in ``stream_dir`` and return its tables.

    The checkpoint lives in the warehouse, so calling this again resumes where the
    previous run stopped and picks up only new files.
    """
    tables = StreamTables(wh)
    query = start_ingest(spark, stream_dir, parts, tables, f"{wh.root}/_stream_checkpoint", files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming ingest failed: {query.exception()}")
    return tables


def start_ingest(
    spark: SparkSession,
    stream_dir: str,
    parts: DataFrame,
    tables: StreamTables,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest over the files of ``stream_dir``; parts are fixed when it starts."""
    source = (
        spark.readStream.schema(SALE_EXPORT)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_dir)
    )
    writer = source.writeStream.foreachBatch(
        lambda df, epoch: process_micro_batch(tables, parts, df, epoch)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


# -- final tables ----------------------------------------------------------------------------
def streamed_sales(tables: StreamTables) -> DataFrame:
    df = tables.stored_lines("loaded")
    if df is None:
        return tables.wh.spark.createDataFrame([], SALES)
    return df.select(*SALES_COLUMNS)


def streamed_quarantine(tables: StreamTables) -> DataFrame | None:
    df = tables.stored_lines("quarantined")
    return df.select(*QUARANTINE_COLUMNS) if df is not None else None


def streamed_aggregate(tables: StreamTables, name: str) -> DataFrame | None:
    return tables.aggregate(name)


def streamed_batch_stats(tables: StreamTables) -> DataFrame:
    return tables.aggregate("files").select(
        "batch_id", "export_date", "rows", "lines",
        (F.col("rows") - F.col("lines")).alias("replayed"),
        "unmatched", "quarantined", "written", "late",
    )
