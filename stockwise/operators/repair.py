"""Reading sale lines that the strict load leaves out for a typing error.

Only errors with a single possible reading are mended: a code in other case or with white space
around it that fits one part alone, a date in day-first order, a comma in place of the decimal dot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.parsing import date_text, fold_code, iso_date, plain_decimal
from stockwise.operators.ingest import resolve_lines


def readable_lines(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Of lines that the strict load leaves out, those that can be read in full, with the values read.

    Returns the columns of ``lines`` with part_id, sale_date, quantity, unit_price and line_total.
    An exact code goes before a similar one; all else, such as limits and rounding, is as in the load.
    """
    left_out = resolve_lines(lines, parts, how="left").where("codigo_peca IS NOT NULL AND (part_id IS NULL OR reason IS NOT NULL)")
    similar = parts.groupBy(fold_code("part_code").alias("folded")).agg(
        F.min("part_id").alias("similar_id"), F.count(F.lit(1)).alias("parts")
    )
    only = similar.where("parts = 1").select("folded", "similar_id")
    known = left_out.select(*lines.columns, "part_id").join(only, fold_code("codigo_peca") == F.col("folded"), "left")
    read = known.select(
        *lines.columns,
        F.coalesce("part_id", "similar_id").alias("part_id"),
        F.coalesce(iso_date("data"), date_text("data", "dd/MM/yyyy")).alias("sale_date"),
        plain_decimal(F.translate("quantidade", ",", ".")).alias("quantity"),
        plain_decimal(F.translate("valor_unit", ",", ".")).alias("unit_price"),
    )
    total = (F.col("quantity") * F.col("unit_price")).try_cast("decimal(12,2)")
    return read.withColumn("line_total", total).dropna(subset=["part_id", "sale_date", "line_total"])
