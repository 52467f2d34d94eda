"""Headered CSV, the legacy exchange format: every field text, bound by header name.

Reading never infers types, so codes like ``007`` and ``NA`` survive as text, and binds
columns by header, so a file with reordered columns reads the same. Quoted fields may hold
commas, doubled quotes and line breaks (``multiLine``). Only an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark trims leading and trailing spaces when writing unless told not to; legacy texts
# keep theirs, so both directions keep white space as it is.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_headered_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read a headered CSV with every field as a string; empty fields read as NULL.

    With ``columns``, select those header names in that order (missing ones fail). A file
    whose quoted fields may hold line breaks is read by one task; ``line_breaks=False`` lets
    Spark split large files that have none.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", str(line_breaks).lower())
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cleaned = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
    return cleaned.select(*columns) if columns else cleaned


def write_headered_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered UTF-8 CSV, replacing any earlier folder at ``path``.

    Fields holding a comma, quote or line break are quoted with inner quotes doubled;
    NULL is an empty unquoted field; every value is written as its text in Spark SQL.
    """
    texts = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    texts.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
