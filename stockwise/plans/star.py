"""The star schema as the analysis jobs see it, built from a folder of raw exports.

The load jobs (``stockwise.plans.loads``) write ``parts`` and ``sales`` to a warehouse.
Analysis jobs read them there when their source is a ``Warehouse``. When it is a folder of
raw exports they build the same tables lazily with the same transforms, so one query plan
covers conform and analysis and Catalyst prunes the columns the analysis does not read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators.ingest import (
    coded_sales,
    conform_parts,
    distinct_lines,
    number_files,
    quarantined_lines,
    resolve_lines,
    well_formed_sales,
    with_sale_ids,
)
from stockwise.plans.loads import dated_sales, loaded_batches, stored_parts
from stockwise.plans.storage import Warehouse
from stockwise.sources.exports import read_table


#: What the jobs read: a folder of raw exports, or the stored tables.
Source = str | Warehouse


@dataclass(frozen=True)
class Star:
    """The conformed tables, and the raw exports they derive from if those are the source.

    ``nights`` has the ``export_date`` of every nightly file. ``sales`` from raw exports lack
    ``sale_id``, which few jobs report; ``numbered_lines`` are the resolved lines with it.
    """

    parts: DataFrame
    sales: DataFrame
    nights: DataFrame
    part_export: DataFrame | None = None
    sale_export: DataFrame | None = None
    lines: DataFrame | None = None
    quarantine: DataFrame | None = None

    @property
    def numbered_lines(self) -> DataFrame:
        lines = with_sale_ids(self.lines, number_files(self.sale_export))
        return resolve_lines(lines, self.parts)

    @property
    def numbered_sales(self) -> DataFrame:
        return self.sales if self.lines is None else well_formed_sales(self.numbered_lines)

    @property
    def sales_to_sum(self) -> DataFrame:
        """Sales for jobs that first sum up per part: by ``part_id`` if stored, else by ``part_code`` as typed.

        Codes without a part are among them. Matching the sums with the parts drops these, and spares
        shuffling every line to its part when there are too many parts to broadcast.
        """
        return self.sales if self.lines is None else coded_sales(self.lines)


def star_from_frames(part_export: DataFrame, sale_export: DataFrame) -> Star:
    parts = conform_parts(part_export)
    lines = distinct_lines(sale_export)
    resolved = resolve_lines(lines, parts)
    return Star(
        parts=parts,
        sales=well_formed_sales(resolved),
        nights=sale_export,
        part_export=part_export,
        sale_export=sale_export,
        lines=lines,
        quarantine=quarantined_lines(resolved),
    )


def star_of(spark: SparkSession, source: Source) -> Star:
    """Parts and sales as stored in a warehouse, or conformed from the exports of a folder (lazy)."""
    if isinstance(source, Warehouse):
        return Star(parts=stored_parts(source), sales=dated_sales(source), nights=loaded_batches(source))
    return star_from_frames(read_table(spark, source, "part_export"), read_table(spark, source, "sale_export"))


def latest_export_date(nights: DataFrame) -> dt.date:
    """The night of the newest nightly file: the analysis date when none is given."""
    value = nights.agg(F.max("export_date")).first()[0]
    if value is None:
        raise ValueError("there are no nightly files")
    return value


def resolve_as_of(nights: DataFrame, as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return latest_export_date(nights)
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of
