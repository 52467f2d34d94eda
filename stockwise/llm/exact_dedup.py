"""Exact deduplication by grace hashing.

Equal texts meet in three steps, and no step gathers the copies of one text:

1. Every task collapses the copies it reads itself, so a text that fills a third of the
   table reaches the next step once per task.
2. The rest is dealt out by digest. Each task keeps distinct texts in a hash table (a
   Python dict, which is an open-addressing table) and compares complete contents on every
   hit. When the table holds ``table_bytes`` of text, unseen texts go to spill files, dealt
   by the next digits of the digest, and each file is then settled the same way.
3. The group's size and the row that stays join back to all rows by digest.

Spill files are unnamed, belong to one task attempt and vanish with it; a lost task starts
again from its shuffle input.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BYTES = 48 << 20
SPILL_FILES = 16


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(digest, text, id, rows) of every row."""
    for batch in batches:
        yield from zip(*(batch.column(i).to_pylist() for i in range(4)))


def _absorb(table: dict, digest: bytes, text: bytes, ident, rows: int) -> bool:
    """Merge a record into the entry with the same complete text, if there is one."""
    entry = table.get(digest)
    if entry is None:
        return False
    if entry[0] != text:
        raise ValueError("two different texts share one SHA-256 digest")
    if entry[1] is None or (ident is not None and ident > entry[1]):
        entry[1] = ident
    entry[2] += rows
    return True


def _read_spill(file) -> Iterator[tuple]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def settle(records: Iterable[tuple], table_bytes: int = TABLE_BYTES, depth: int = 0) -> Iterator[tuple]:
    """(digest, largest id, rows) of each distinct text, in bounded memory."""
    table: dict[bytes, list] = {}
    held, spills = 0, None
    for digest, text, ident, rows in records:
        if _absorb(table, digest, text, ident, rows):
            continue
        if not table or held + len(text) <= table_bytes:
            table[digest] = [text, ident, rows]
            held += len(text)
            continue
        if spills is None:
            spills = [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
        spread = int(digest[2 * depth % 60 : 2 * depth % 60 + 2], 16) if digest else 0
        pickle.dump((digest, text, ident, rows), spills[spread % SPILL_FILES])
    for digest, (_, ident, rows) in table.items():
        yield digest, ident, rows
    table.clear()
    for file in spills or ():
        with file:
            yield from settle(_read_spill(file), table_bytes, depth + 1)


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """One row per input row: ``id_col``, keep_id, group_size, kept, text_sha256.

    Two texts are equal when all their bytes are; NULL counts as the empty text. Of equal
    texts the row with the largest id stays. Rows repeated with the same id and text count
    towards ``group_size`` and are all marked kept, since nothing tells them apart. A NULL
    id never wins over another. Other columns are ignored; an empty table gives no rows.
    """
    ident = docs.schema[id_col].dataType
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("ident"), text.alias("body"))
    keyed = rows.withColumn("digest", F.sha2("body", 256))

    small = pa.schema([("digest", pa.binary()), ("body", pa.binary()), ("ident", pa.null()), ("n", pa.int64())])

    def collapse(batches):
        """Distinct texts among the rows of this task, as far as the table holds them."""
        table: dict[bytes, list] = {}
        held = 0

        def flush():
            columns = [list(table), *map(list, zip(*table.values()))] if table else [[]] * 4
            fields = [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary())]
            fields += [pa.array(columns[2], kind), pa.array(columns[3], pa.int64())]
            return pa.RecordBatch.from_arrays(fields, names=small.names)

        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field(2).type
            for digest, body, key, n in _records([batch]):
                if _absorb(table, digest, body, key, n):
                    continue
                if table and held + len(body) > table_bytes // 4:
                    yield flush()
                    table.clear()
                    held = 0
                table[digest] = [body, key, n]
                held += len(body)
        if table:
            yield flush()

    def resolve(batches):
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        kind = first.schema.field(2).type

        def everything():
            yield first
            yield from batches

        found = settle(_records(everything()), table_bytes)
        while chunk := [x for _, x in zip(range(20_000), found)]:
            digests, idents, counts = zip(*chunk)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array(idents, kind), pa.array(counts, pa.int64())],
                names=["digest", "keep_id", "group_size"],
            )

    kind = ident.simpleString()
    candidates = keyed.select(F.col("digest").cast("binary"), "body", "ident", F.lit(1).cast("bigint").alias("n"))
    partial = candidates.mapInArrow(collapse, f"digest binary, body binary, ident {kind}, n bigint")
    groups = partial.repartition("digest").mapInArrow(resolve, f"digest binary, keep_id {kind}, group_size bigint")
    groups = groups.select(F.col("digest").cast("string").alias("group_digest"), "keep_id", "group_size")
    return keyed.select("ident", "digest").join(groups, F.col("digest") == F.col("group_digest")).select(
        F.col("ident").alias(id_col),
        "keep_id",
        "group_size",
        F.col("ident").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
