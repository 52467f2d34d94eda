"""Conforming the raw exports into the star schema.

The parts file may list a code several times; the first line in file order wins. Sale
lines are resolved to parts by exact code, their text fields parsed strictly, and their
line totals computed per line. A nightly file delivered twice repeats its lines exactly,
so a line is identified by ``(batch_id, line_no)`` and kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.parsing import ISO_FORMAT, date_text, plain_decimal, plain_integer
from stockwise.schemas import PARTS_COLUMNS, QUARANTINE_COLUMNS, SALES_COLUMNS

PART_EXPORT_FIELDS = ["descricao", "categoria", "fornecedor", "custo", "prazo_entrega", "ativo"]
SALE_RAW_FIELDS = ["codigo_peca", "data", "quantidade", "valor_unit", "num_os"]


def first_line_per_code(part_export: DataFrame) -> DataFrame:
    """One row per exact ``codigo``: every column of its lowest ``line_no``, plus ``copies``.

    A hash aggregate finds each code's first line number and count (with map-side
    partial aggregation, so a code repeated many times is combined before the shuffle);
    joining back on the unique ``line_no`` fetches that line. NULL codes form one group.
    """
    firsts = part_export.groupBy("codigo").agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies")
    )
    return part_export.join(firsts.select("line_no", "copies"), "line_no").select(
        "line_no", "codigo", *PART_EXPORT_FIELDS, "copies"
    )


def conform_parts(part_export: DataFrame, id_shift: int = 0) -> DataFrame:
    """The parts dimension from the raw parts file.

    part_id is the first line's ``line_no`` plus ``id_shift``, so ids are fixed by the file
    itself and a rerun assigns the same ones; a load into a non-empty table passes a shift
    that clears the stored ids. Texts are copied unchanged; cost and lead time are read
    strictly (NULL when not a plain number); only ``ativo = 'N'`` marks a part inactive.
    """
    firsts = first_line_per_code(part_export).where(F.col("codigo").isNotNull())
    return firsts.select(
        (F.col("line_no") + F.lit(id_shift)).cast("bigint").alias("part_id"),
        F.col("codigo").alias("part_code"),
        F.col("descricao").alias("description"),
        F.col("categoria").alias("category"),
        F.col("fornecedor").alias("supplier"),
        plain_decimal("custo").alias("unit_cost"),
        plain_integer("prazo_entrega").alias("lead_time_days"),
        F.coalesce(F.col("ativo") != F.lit("N"), F.lit(True)).alias("active"),
    ).select(*PARTS_COLUMNS)


LINE_COLUMNS = ["batch_id", "export_date", "line_no", "codigo_peca", "data", "quantidade", "valor_unit", "num_os"]


#: Groups in which repeated nightly files are looked up.
LOOKUP_GROUPS = 1024


def _in_repeated_file(sale_export: DataFrame) -> Column:
    """Whether a line's nightly file has a line number more than once, or its ``batch_id`` is NULL.

    The numbers of 64 lines in a row are marked in the bits of one value, so all files are checked
    by a small share of their rows, and none of their texts. Repeated files are held in groups by
    hash, so that a line is compared with a few of them, however many nights there are.
    """
    number = F.col("line_no").cast("bigint")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(number, F.lit(64)).cast("int"))
    stretches = sale_export.groupBy("batch_id", F.shiftright(number, 6)).agg(
        F.bit_count(F.bit_or(mark)).alias("numbers"), F.count(F.lit(1)).alias("lines")
    )

    def group(batch_id: Column) -> Column:
        return F.pmod(F.xxhash64(batch_id), F.lit(LOOKUP_GROUPS)).cast("int")

    repeated = stretches.where(~F.col("numbers").eqNullSafe(F.col("lines"))).select(F.collect_set("batch_id").alias("files"))
    groups = F.transform(F.sequence(F.lit(0), F.lit(LOOKUP_GROUPS - 1)), lambda g: F.filter("files", lambda f: group(f) == g))
    return F.coalesce(F.array_contains(F.get(repeated.select(groups).scalar(), group(F.col("batch_id"))), F.col("batch_id")), F.lit(True))


def distinct_lines(sale_export: DataFrame) -> DataFrame:
    """Sale lines with replayed copies removed: one row per ``(batch_id, line_no)``.

    A replayed nightly file repeats its lines identically in every column, so a plain
    ``distinct`` over the columns the load reads removes the copies. Only files that have a
    line number twice go through it; the lines of all others pass as they are, without a
    shuffle. The printed description and the salesperson code are not loaded.
    """
    lines, repeated = sale_export.select(*LINE_COLUMNS), _in_repeated_file(sale_export)
    return lines.where(~repeated).union(lines.where(repeated).distinct())


def counted_lines(sale_export: DataFrame) -> DataFrame:
    """``distinct_lines`` with ``copies``, how often each line was delivered."""
    return sale_export.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def number_files(sale_export: DataFrame, after: int = 0) -> DataFrame:
    """(batch_id, file_no): the nightly files numbered from ``after + 1`` in order of batch_id.

    The window orders one row per nightly file, not the lines.
    """
    files = sale_export.select("batch_id").distinct()
    number = F.row_number().over(Window.orderBy("batch_id")) + F.lit(after)
    return files.select("batch_id", number.cast("bigint").alias("file_no"))


def with_sale_ids(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``sale_id``: the number of the line's file in the high half, line_no in the low.

    Any batch_id and any line_no fit, and lines of the same numbered files always get the
    same ids. ``files`` has one row per nightly file, so it goes to the lines, which stay where they are.
    """
    low = F.col("line_no").cast("bigint") + F.lit(2**31)
    numbered = lines.join(F.broadcast(files.select("batch_id", "file_no")), "batch_id")
    return numbered.withColumn("sale_id", F.col("file_no") * F.lit(2**32) + low).drop("file_no")


def resolve_lines(
    lines: DataFrame, parts: DataFrame, how: str = "inner", date_format: str = ISO_FORMAT
) -> DataFrame:
    """Matched lines with their part and their fields parsed, plus the first failing reason.

    The code must equal a part code exactly; unmatched and NULL codes drop out of the inner
    join (``how="left"`` keeps them with a NULL part_id). ``reason`` is NULL for a well-formed line, otherwise the first of 'bad_date',
    'bad_quantity', 'bad_price' that applies. Parsing uses NULL-returning readers, so no
    row content can make the job fail, whatever Catalyst pushes below the join.
    """
    keys = parts.select(F.col("part_code"), F.col("part_id"))
    return read_fields(lines.join(keys, lines["codigo_peca"] == keys["part_code"], how), date_format)


def read_fields(lines: DataFrame, date_format: str = ISO_FORMAT) -> DataFrame:
    """The lines with their fields parsed and the first failing reason, see ``resolve_lines``."""
    parsed = lines.select(
        "*",
        date_text("data", date_format).alias("sale_date"),
        plain_decimal("quantidade").alias("quantity"),
        plain_decimal("valor_unit").alias("unit_price"),
    )
    line_total = (F.col("quantity") * F.col("unit_price")).try_cast("decimal(12,2)")
    with_total = parsed.withColumn("line_total", line_total)
    reason = (
        F.when(F.col("sale_date").isNull(), "bad_date")
        .when(F.col("quantity").isNull(), "bad_quantity")
        .when(F.col("unit_price").isNull() | F.col("line_total").isNull(), "bad_price")
    )
    return with_total.withColumn("reason", reason)


def well_formed_sales(resolved: DataFrame) -> DataFrame:
    """The sales rows of resolved lines without a failing reason; with ids if the lines have them."""
    sales = resolved.where(F.col("reason").isNull()).withColumnRenamed("num_os", "order_ref")
    return sales.select(*[c for c in SALES_COLUMNS if c in sales.columns])


def coded_sales(lines: DataFrame) -> DataFrame:
    """Well-formed lines as sales by the code typed (``part_code``), which may belong to no part."""
    return read_fields(lines).where(F.col("reason").isNull()).select(
        F.col("codigo_peca").alias("part_code"), "sale_date", "quantity", "unit_price", "line_total"
    )


def quarantined_lines(resolved: DataFrame) -> DataFrame:
    """Resolved lines that cannot be loaded, with their raw fields and the reason."""
    return resolved.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def conform_sales(sale_export: DataFrame, parts: DataFrame) -> DataFrame:
    """The sales fact from the raw nightly lines: replays once, exact code match, parsed."""
    return well_formed_sales(resolve_lines(distinct_lines(sale_export), parts))
