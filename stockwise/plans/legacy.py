"""Loads that take the legacy system's own CSV files, and parts that appear later."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.functions.parsing import ISO_FORMAT
from stockwise.operators.ingest import PART_EXPORT_FIELDS, SALE_RAW_FIELDS, conform_parts
from stockwise.plans.loads import (
    LINES,
    LOADED,
    PARTS_TABLE,
    QUARANTINED,
    REPAIRED,
    SALES_TABLE,
    id_shift,
    load_parts_frame,
    loaded_batches,
    refuse_nameless,
    repaired_keys,
    stored_parts,
    stored_sales,
    warehouse_for,
    write_lines,
    write_sales_segment,
)
from stockwise.plans.storage import Warehouse
from stockwise.schemas import PARTS_COLUMNS
from stockwise.sources.csv import read_headered_csv
from stockwise.sources.exports import read_table

#: The export field behind each stored column that a mapping can name.
PART_FIELDS = {
    "part_code": "codigo", "description": "descricao", "category": "categoria", "supplier": "fornecedor",
    "unit_cost": "custo", "lead_time_days": "prazo_entrega", "active": "ativo",
}
SALE_FIELDS = {
    "part_code": "codigo_peca", "sale_date": "data", "quantity": "quantidade", "unit_price": "valor_unit", "order_ref": "num_os",
}
#: What a parts file without the column means; other absent columns are NULL.
ABSENT = {"prazo_entrega": "7", "ativo": "S"}


def in_file_order(lines: DataFrame) -> DataFrame:
    """Add ``_file`` (its path) and ``_line``, the row's number within the file from 1.

    Tasks read stretches of files. Counting the rows of each stretch tells where it starts, so
    large files can be split. The rows are checkpointed, because the numbers follow the tasks; what is
    counted per stretch is small and goes to the rows.
    """
    stretch = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    placed = lines.select("*", *stretch, F.monotonically_increasing_id().alias("_row")).checkpoint()
    counts = placed.groupBy("_file", "_start").agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first") + 1
    numbered = placed.join(F.broadcast(counts.select("_file", "_start", shift.alias("_shift"))), ["_file", "_start"])
    return numbered.withColumn("_line", F.col("_row") + F.col("_shift")).drop("_start", "_row", "_shift")


def file_digests(lines: DataFrame) -> DataFrame:
    """(_file, digest) of numbered lines: equal for files with the same rows in the same order."""
    fields = [F.col(f"`{c}`") for c in lines.columns if c not in ("_file", "_line")]
    row = F.xxhash64("_line", *fields, *[f.isNull() for f in fields])
    return lines.groupBy("_file").agg(F.xxhash64(F.bit_xor(row), F.sum(row.cast("decimal(20,0)"))).alias("digest"))


def _renamed(lines: DataFrame, mapping: Mapping[str, str], fields: Mapping[str, str], wanted: list[str]) -> DataFrame:
    """The export's fields from headers named in ``mapping`` (header to stored column)."""
    given = {fields[column]: F.col(f"`{header}`") for header, column in mapping.items()}
    absent = {f: F.lit(ABSENT.get(f)).cast("string") for f in wanted if f not in given}
    return lines.select("_file", "_line", *[c.alias(f) for f, c in (given | absent).items()])


def load_csv_files(
    spark: SparkSession,
    parts_path: str,
    sales_path: str,
    part_columns: Mapping[str, str],
    sale_columns: Mapping[str, str],
    date_format: str = ISO_FORMAT,
    warehouse: str | Warehouse | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load a parts file and a sales file (or folders of them) of any layout; summarise each part.

    The mappings go from header to stored column, so column order doesn't matter. The first
    line of a code wins, in order of path and line; parts already stored keep every value. A
    missing description refuses the load, and malformed sale lines go to the quarantine. A parts
    file without lead times or active flags gives 7 days and active.

    A sales file is known by its content. So a later file adds its sales, also under a name
    used before, and a file loaded again, or lying there twice, adds nothing. Files without line
    breaks inside fields (``line_breaks=False``) are read by many tasks.
    """
    wh = warehouse_for(spark, warehouse)
    lines = in_file_order(read_headered_csv(spark, parts_path, line_breaks=line_breaks))
    parts = _renamed(lines, part_columns, PART_FIELDS, ["codigo", *PART_EXPORT_FIELDS])
    sizes = parts.groupBy("_file").agg(F.max("_line").alias("lines"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_file", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    numbered = parts.join(before, "_file").withColumn("line_no", F.col("before") + F.col("_line")).drop("_file", "_line", "before")
    stored = stored_parts(wh).select(F.col("part_code").alias("codigo"))
    new = numbered.join(stored, "codigo", "left_anti").checkpoint()
    if not new.isEmpty():
        load_parts_frame(wh, new)
    lines = in_file_order(read_headered_csv(spark, sales_path, line_breaks=line_breaks))
    batches = file_digests(lines).withColumnRenamed("digest", "batch_id")
    sales = _renamed(lines, sale_columns, SALE_FIELDS, SALE_RAW_FIELDS).join(F.broadcast(batches), "_file")
    sale_export = sales.withColumn("line_no", F.col("_line").cast("int")).withColumn("export_date", F.lit(None).cast("date"))
    write_sales_segment(wh, sale_export, stored_parts(wh), date_format=date_format)
    return parts_with_sales(stored_parts(wh), stored_sales(wh))


def parts_with_sales(parts: DataFrame, sales: DataFrame) -> DataFrame:
    """Every stored part with its sale lines, quantity, revenue, first and last sale."""
    sold = sales.groupBy("part_id").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").alias("total_value"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    return parts.join(sold, "part_id", "left").select(
        *[c for c in PARTS_COLUMNS if c != "part_id"],
        F.coalesce("sale_lines", F.lit(0)).alias("sale_lines"),
        *[F.coalesce(c, F.lit(0)).cast("decimal(22,2)").alias(c) for c in ("total_quantity", "total_value")],
        "first_sale_date",
        "last_sale_date",
    )


def add_new_parts(spark: SparkSession, source: str, warehouse: str | Warehouse) -> DataFrame:
    """Store the parts whose codes are new in the parts file, with the sales they already had.

    Stored parts keep every value. The second step loads, from the nightly files loaded so
    far, the lines of all parts without any stored line; so a run stopped between the steps
    is completed by the next one, and a further run adds nothing. One row per part added.
    """
    wh = warehouse_for(spark, warehouse)
    part_export, stored = read_table(spark, source, "part_export"), stored_parts(wh)
    conformed = conform_parts(part_export, id_shift(stored, part_export))
    new = conformed.join(stored.select("part_code"), "part_code", "left_anti").select(*PARTS_COLUMNS).checkpoint()
    refuse_nameless(new)
    if not new.isEmpty():
        wh.publish(PARTS_TABLE, stored.unionByName(new))
    known = wh.read_segments(SALES_TABLE, "lines", LINES).where(F.col("status") != REPAIRED).select("part_id").distinct()
    idle = stored_parts(wh).join(known, "part_id", "left_anti").checkpoint()
    files = loaded_batches(wh).groupBy("batch_id").agg(F.min("file_no").alias("file_no"))
    codes = idle.select(F.col("part_code").alias("codigo_peca"))
    lines = read_table(spark, source, "sale_export").join(codes, "codigo_peca", "left_semi").join(files, "batch_id", "left_semi")
    lines = lines.join(repaired_keys(wh), ["batch_id", "line_no"], "left_anti")
    segment = write_lines(wh, lines, files, idle)
    per_part = spark.createDataFrame([], "part_id bigint, lines_written bigint, lines_quarantined bigint")
    if segment.written + segment.quarantined:
        per_part = spark.read.schema(LINES).parquet(segment.lines_path).groupBy("part_id").agg(
            F.count_if(F.col("status") == LOADED).alias("lines_written"),
            F.count_if(F.col("status") == QUARANTINED).alias("lines_quarantined"),
        )
    added = new.select("part_id").union(per_part.select("part_id")).distinct()
    return idle.join(added, "part_id").join(per_part, "part_id", "left").select(
        "part_code",
        "description",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines_written", "lines_quarantined")],
    )
