"""Load jobs: legacy exports into the warehouse's star schema.

``load_parts`` writes the parts dimension. The sales loads resolve nightly lines against
the parts read back from the warehouse, so ids are the stored ones. Every sales load
runs through the same segment writer: one Spark job writes loaded and quarantined lines
together, partitioned by status, and a manifest of the nightly files it covered commits
the segment. Batches already in a committed segment are skipped, which makes reruns and
restarts after a stop add nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from stockwise.functions.parsing import ISO_FORMAT
from stockwise.operators.ingest import (
    conform_parts,
    distinct_lines,
    number_files,
    resolve_lines,
    with_sale_ids,
)
from stockwise.plans.storage import Warehouse, shared_root
from stockwise.schemas import PARTS, PARTS_COLUMNS, QUARANTINE, QUARANTINE_COLUMNS, SALES, SALES_COLUMNS
from stockwise.sources.exports import read_table

PARTS_TABLE = "parts"
SALES_TABLE = "sales"
LOADED = "loaded"
QUARANTINED = "quarantined"
REPAIRED = "repaired"

MANIFEST = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("file_no", LongType(), False),
        StructField("export_date", DateType(), True),
        StructField("lines_written", LongType(), False),
        StructField("lines_quarantined", LongType(), False),
    ]
)
LINES = StructType(
    SALES.fields
    + [f for f in QUARANTINE.fields if f.name not in ("batch_id", "line_no")]
    + [StructField("status", StringType(), False), StructField("sale_month", DateType(), True)]
)
LINE_FIELDS = StructType([f for f in LINES.fields if f.name != "status"])


class LoadError(RuntimeError):
    """A load refused its input; nothing was written."""


def warehouse_for(spark: SparkSession, warehouse: str | Warehouse | None) -> Warehouse:
    """The given warehouse, or a fresh one under the session's shared checkpoint folder."""
    if isinstance(warehouse, Warehouse):
        return warehouse
    return Warehouse(spark, warehouse or shared_root(spark))


# -- parts ---------------------------------------------------------------------------------
def load_parts_frame(wh: Warehouse, part_export: DataFrame) -> DataFrame:
    """Validate and write the parts of ``part_export``; return the stored parts table.

    Fails, writing nothing, when a kept line has no description or its code is already
    stored. New ids continue after the stored ones and never change once written.
    """
    stored = stored_parts(wh)
    new = conform_parts(part_export, id_shift(stored, part_export))
    repeated = new.join(stored.select("part_code"), "part_code", "left_semi").count()
    if repeated:
        raise LoadError(f"parts load refused: {repeated} code(s) already stored")
    refuse_nameless(new)
    wh.publish(PARTS_TABLE, stored.unionByName(new))
    return wh.read(PARTS_TABLE)


def id_shift(stored: DataFrame, part_export: DataFrame) -> int:
    """What to add to the line numbers of a parts file so that its ids follow the stored ones."""
    last = stored.agg(F.max("part_id")).first()[0]
    first = part_export.agg(F.min("line_no")).first()[0]
    return last - first + 1 if last is not None and first is not None and first <= last else 0


def refuse_nameless(parts: DataFrame) -> None:
    """Fail when a part has no description."""
    missing = parts.where(F.col("description").isNull()).count()
    if missing:
        raise LoadError(f"parts load refused: {missing} part(s) without description")


def stored_parts(wh: Warehouse) -> DataFrame:
    return wh.read(PARTS_TABLE, PARTS).select(*PARTS_COLUMNS)


# -- sales segments ------------------------------------------------------------------------
def loaded_batches(wh: Warehouse) -> DataFrame:
    return wh.read_segments(SALES_TABLE, "manifest", MANIFEST)


def dated_sales(wh: Warehouse) -> DataFrame:
    """All loaded and repaired sale rows with ``sale_month``, the first of the month, by which they are laid out."""
    found = wh.read_segments(SALES_TABLE, "lines", LINE_FIELDS, f"status={LOADED}", f"status={REPAIRED}")
    return found.select(*SALES_COLUMNS, "sale_month")


def stored_sales(wh: Warehouse) -> DataFrame:
    """All loaded and repaired sale rows of committed segments."""
    return dated_sales(wh).select(*SALES_COLUMNS)


def repaired_keys(wh: Warehouse) -> DataFrame:
    """(batch_id, line_no) of the sale lines that were repaired."""
    return wh.read_segments(SALES_TABLE, "lines", LINE_FIELDS, f"status={REPAIRED}").select("batch_id", "line_no")


def stored_quarantine(wh: Warehouse) -> DataFrame:
    """Matched lines that could not be loaded and were not repaired since."""
    lines = wh.read_segments(SALES_TABLE, "lines", LINE_FIELDS, f"status={QUARANTINED}").select(*QUARANTINE_COLUMNS)
    return lines.join(repaired_keys(wh), ["batch_id", "line_no"], "left_anti").select(*QUARANTINE_COLUMNS)


def _segment_lines(resolved: DataFrame) -> DataFrame:
    """One row per resolved line: the sale columns when loaded, raw fields when not."""
    ok = F.col("reason").isNull()
    raw = [F.when(~ok, F.col(c)).alias(c) for c in ("codigo_peca", "data", "quantidade", "valor_unit", "num_os")]
    return resolved.select(
        F.when(ok, F.col("sale_id")).alias("sale_id"),
        "part_id",
        F.when(ok, F.col("sale_date")).alias("sale_date"),
        F.when(ok, F.col("quantity")).alias("quantity"),
        F.when(ok, F.col("unit_price")).alias("unit_price"),
        F.when(ok, F.col("line_total")).alias("line_total"),
        F.when(ok, F.col("num_os")).alias("order_ref"),
        "batch_id",
        "line_no",
        *raw,
        "reason",
        F.when(ok, F.lit(LOADED)).otherwise(F.lit(QUARANTINED)).alias("status"),
        F.when(ok, F.trunc("sale_date", "month")).alias("sale_month"),
    )


def lines_of_new_nights(sale_export: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of nightly files that aren't among the ``loaded`` ones.

    The new files are found from their numbers alone. The scan of all other columns is then held
    to the span from the first new number to the last, so it skips the history before them.
    """
    # One row per nightly file ever loaded: bounded by the number of nights, not by lines.
    known = F.broadcast(loaded.select("batch_id"))
    new = sale_export.select("batch_id").join(known, "batch_id", "left_anti")
    first, last = new.agg(F.min("batch_id"), F.max("batch_id")).first()
    return sale_export.where(F.col("batch_id").between(first, last)).join(known, "batch_id", "left_anti")


@dataclass(frozen=True)
class SegmentResult:
    manifest: DataFrame
    lines_path: str
    written: int
    quarantined: int


def write_sales_segment(
    wh: Warehouse, sale_export: DataFrame, parts: DataFrame, strict: bool = False, date_format: str = ISO_FORMAT
) -> SegmentResult:
    """Load the nightly files of ``sale_export`` not yet in a committed segment.

    With ``strict`` the lines are read once more beforehand, and a single malformed matched
    line refuses the whole load before anything is written.
    """
    loaded = loaded_batches(wh)
    pending = lines_of_new_nights(sale_export, loaded)
    files = number_files(pending, after=loaded.agg(F.max("file_no")).first()[0] or 0).checkpoint()
    if strict:
        resolved = resolve_lines(distinct_lines(pending), parts, date_format=date_format)
        malformed = resolved.where(F.col("reason").isNotNull()).count()
        if malformed:
            raise LoadError(f"sales load refused: {malformed} malformed matched line(s); nothing written")
    return write_lines(wh, pending, files, parts, date_format)


def write_lines(
    wh: Warehouse, pending: DataFrame, files: DataFrame, parts: DataFrame, date_format: str = ISO_FORMAT
) -> SegmentResult:
    """Write the sale lines of ``pending`` that match ``parts`` as one segment.

    Lines are written in one job, in folders by status and month of sale, so later window
    filters read only their months. The manifest (one row per nightly file, with its number
    from ``files`` and its lines written and quarantined) is written last and commits the
    segment.
    """
    spark = pending.sparkSession
    resolved = resolve_lines(with_sale_ids(distinct_lines(pending), files), parts, date_format=date_format)
    lines = _segment_lines(resolved)
    segment = wh.new_segment()
    lines_path, manifest_path = (wh.segment_path(SALES_TABLE, part, segment) for part in ("lines", "manifest"))
    # Rows of a month meet in few tasks, of even size, so a month has few files.
    dealt = lines.hint("rebalance", "status", "sale_month").sortWithinPartitions("status", "sale_month", "sale_date")
    dealt.write.partitionBy("status", "sale_month").parquet(lines_path)
    stored = spark.read.schema(LINES).parquet(lines_path)
    written, quarantined = stored.agg(*[F.count_if(F.col("status") == s) for s in (LOADED, QUARANTINED)]).first()
    batches = pending.groupBy("batch_id").agg(F.min("export_date").alias("export_date"))
    if written + quarantined:
        per_batch = (
            stored.groupBy("batch_id")
            .agg(
                F.count_if(F.col("status") == LOADED).alias("lines_written"),
                F.count_if(F.col("status") == QUARANTINED).alias("lines_quarantined"),
            )
        )
    else:
        per_batch = spark.createDataFrame([], "batch_id bigint, lines_written bigint, lines_quarantined bigint")
    manifest = files.join(batches, "batch_id").join(per_batch, "batch_id", "left").select(
        "batch_id",
        "file_no",
        "export_date",
        F.coalesce("lines_written", F.lit(0)).cast("bigint").alias("lines_written"),
        F.coalesce("lines_quarantined", F.lit(0)).cast("bigint").alias("lines_quarantined"),
    )
    manifest.write.parquet(manifest_path)
    result = spark.read.schema(MANIFEST).parquet(manifest_path).drop("file_no")
    return SegmentResult(result, lines_path, written, quarantined)


# -- jobs over a source folder -------------------------------------------------------------
def _parts_ready(wh: Warehouse, spark: SparkSession, source: str) -> DataFrame:
    if not wh.has_table(PARTS_TABLE):
        load_parts_frame(wh, read_table(spark, source, "part_export"))
    return stored_parts(wh)


def load_parts(spark: SparkSession, source: str, warehouse: str | Warehouse | None = None) -> DataFrame:
    """Load the legacy parts file of ``source`` into the parts dimension."""
    wh = warehouse_for(spark, warehouse)
    return load_parts_frame(wh, read_table(spark, source, "part_export")).select(*PARTS_COLUMNS)


def load_sales(spark: SparkSession, source: str, warehouse: str | Warehouse | None = None) -> DataFrame:
    """Strict sales load: refuse everything when any matched line is malformed."""
    wh = warehouse_for(spark, warehouse)
    parts = _parts_ready(wh, spark, source)
    write_sales_segment(wh, read_table(spark, source, "sale_export"), parts, strict=True)
    return stored_sales(wh)


def load_sales_quarantine(spark: SparkSession, source: str, warehouse: str | Warehouse | None = None) -> DataFrame:
    """Sales load that diverts malformed matched lines to the quarantine instead of failing."""
    wh = warehouse_for(spark, warehouse)
    parts = _parts_ready(wh, spark, source)
    write_sales_segment(wh, read_table(spark, source, "sale_export"), parts)
    return stored_sales(wh)


def incremental_sales_load(spark: SparkSession, source: str, warehouse: str | Warehouse | None = None) -> DataFrame:
    """Append the nightly files not loaded before; one output row per file loaded now."""
    wh = warehouse_for(spark, warehouse)
    parts = _parts_ready(wh, spark, source)
    return write_sales_segment(wh, read_table(spark, source, "sale_export"), parts).manifest


def load_star_schema(spark: SparkSession, source: str, warehouse: str | Warehouse | None = None) -> DataFrame:
    """Load parts, read them back, load sales against them; report rows per table."""
    wh = warehouse_for(spark, warehouse)
    part_export = read_table(spark, source, "part_export")
    sale_export = read_table(spark, source, "sale_export")
    before = stored_parts(wh).count()
    parts = load_parts_frame(wh, part_export)
    parts_read = part_export.count()
    parts_written = parts.count() - before
    seg = write_sales_segment(wh, sale_export, stored_parts(wh))
    sales_read = sale_export.count()
    rows = [
        ("parts", parts_read, parts_written, parts_read - parts_written),
        ("sales", sales_read, seg.written, sales_read - seg.written),
    ]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, rows_dropped bigint")
