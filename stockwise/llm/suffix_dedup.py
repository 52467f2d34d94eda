"""Removing long byte strings that occur more than once, by prefix doubling.

Prefix doubling ranks all positions by their first 2, 4, 8, ... bytes: the rank of a longer
prefix is the pair of the ranks at a position and half the length further on. A position
leaves once its rank is unique, or once the prefix reaches the threshold. Here a rank is a
64-bit name made from such a pair, so names of equal strings agree without a sort of all
positions, and Spark groups names twice:

1. At half the threshold. Consecutive windows (strings of threshold length) share an anchor,
   the half-length string in them with the smallest name. Each such run of windows is one row.
   An anchor that occurs once rules out all its windows; a run whose whole stretch of text
   occurs again is repeated as a whole.
2. At the full threshold, window by window, for the few runs that are neither.

Each task merges the copies it reads before it deals out rows, so frequent passages reach the
grouping tasks once per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 200
#: Bytes whose names are computed at once; arrays of this length stay in the CPU's cache.
STEP = 1 << 16
#: Bytes of text whose rows are merged before they are dealt out.
MERGED = 32 << 20

ONCE, WITNESS, REPEATED = 0, 1, 2
ROWS = "rank bigint, stretch bigint, state int, ident bigint, first bigint, length bigint"
BYTE_NAMES = np.random.default_rng(2).integers(0, 2**64, 256, dtype=np.uint64)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Names of pairs of names."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x += b
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


def _names(data: np.ndarray, length: int) -> np.ndarray:
    """The name of the ``length`` bytes from each position on, by doubling."""
    names, known = BYTE_NAMES[data], 1
    while known < length:
        step = min(known, length - known)
        names, known = _pair(names[: len(names) - step], names[step:]), known + step
    return names


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring keys."""
    padded = np.append(keys, np.full(-len(keys) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    upto = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(keys) - width + 1], upto[width - 1 : len(keys)])


def _runs(texts: list[bytes], threshold: int):
    """(rank, stretch, text number, first window, windows) of each run of windows."""
    flat = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    half = (threshold + 1) // 2
    for start in range(0, len(flat) - threshold + 1, STEP):
        data = flat[start : start + STEP + threshold - 1]
        halves = _names(data, half)
        place = np.arange(len(halves), dtype=np.uint64)
        low = np.uint64(2 * STEP - 1)
        anchor = (_smallest((halves & ~low) | place, threshold - half + 1) & low).astype(np.int64)
        windows = _pair(halves[: len(anchor)], halves[threshold - half : threshold - half + len(anchor)])
        at = np.arange(start, start + len(anchor))
        text = np.searchsorted(ends, at, side="right")
        inside = at + threshold <= ends[text]
        new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(text) != 0) | (np.diff(inside) != 0)) + 1
        first, last = np.append(0, new), np.append(new - 1, len(anchor) - 1)
        first, last = first[inside[first]], last[inside[first]]
        shape = (anchor[first] - first) * threshold + last - first
        stretch = _pair(_pair(windows[first], windows[last]), shape.astype(np.uint64))
        number = text[first]
        offset = at[first] - (ends - lengths)[number]
        yield halves[anchor[first]], stretch, number, offset, last - first + 1


def _row_batch(rank, stretch, state, ident, first, length) -> pa.RecordBatch:
    columns = [np.asarray(c).view(np.int64) for c in (rank, stretch)]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip((*columns, state, ident, first, length), types)],
        names=[x.split(" ")[0] for x in ROWS.split(", ")],
    )


def _merge_copies(rank, stretch, ident, first, length):
    """Rows for the grouping tasks: each stretch once, and what is already known to repeat."""
    _, kept, member, count = np.unique(stretch, return_index=True, return_inverse=True, return_counts=True)
    state = np.where(count > 1, WITNESS, ONCE)
    yield _row_batch(rank[kept], stretch[kept], state, ident[kept], first[kept], length[kept])
    known = np.flatnonzero(count[member] > 1)
    known = known[np.lexsort((first[known], ident[known]))]
    if len(known):
        ident, first, length = ident[known], first[known], length[known]
        new = np.append(True, (np.diff(ident) != 0) | (first[1:] != (first + length)[:-1]))
        total = np.add.reduceat(length, np.flatnonzero(new))
        ident, first = ident[new], first[new]
        # These rows only pass through the grouping tasks; their text's id spreads them.
        yield _row_batch(ident, first, np.full(len(ident), REPEATED), ident, first, total)


def _grouped(rows: DataFrame) -> DataFrame:
    """(ident, first, length, state) from rows of all tasks.

    REPEATED: windows that occur elsewhere. ONCE: windows that may, with a rank that others
    share. WITNESS: one example of each repeated stretch with such a rank.
    """

    def group(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("rank", "ascending"), ("stretch", "ascending")])
        rank, stretch, state, ident, first, length = (table.column(i).to_numpy() for i in range(6))
        passing = state == REPEATED
        size = np.where(passing, 0, state + 1)
        ranks = np.flatnonzero(np.append(True, np.diff(rank) != 0))
        stretches = np.flatnonzero(np.append(True, (np.diff(rank) != 0) | (np.diff(stretch) != 0)))
        per_stretch = np.add.reduceat(size, stretches)
        rows_in = np.diff(np.append(stretches, len(rank)))
        copies = np.repeat(per_stretch, rows_in)
        rank_rows = np.diff(np.append(ranks, len(rank)))
        in_rank = np.repeat(np.add.reduceat(size, ranks), rank_rows)
        single = np.repeat(np.add.reduceat(copies == 1, ranks), rank_rows) > 0
        example = np.zeros(len(rank), bool)
        example[stretches] = True
        out = np.full(len(rank), -1)
        out[example & single & (in_rank > 1) & (copies > 1)] = WITNESS
        asked = (copies == 1) & (in_rank > 1)
        out[asked] = ONCE
        found = passing | ((state == ONCE) & (copies > 1))
        for rows_, label in ((found, REPEATED), (out >= 0, None)):
            labels = np.full(rows_.sum(), REPEATED) if label else out[rows_]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[rows_]) for c in (ident, first, length)] + [pa.array(labels, pa.int32())],
                names=["ident", "first", "length", "state"],
            )

    return rows.repartition("rank").mapInArrow(group, "ident bigint, first bigint, length bigint, state int")


def repeated_windows(texts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(ident, first, length): stretches of window starts in ``texts`` (ident, body) whose
    windows occur more than once. Stretches of a text may touch or overlap."""

    def runs(batches):
        held, size = [], 0
        for batch in batches:
            idents = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, batch.num_rows, 500):
                bodies = batch.column(1).slice(at, 500).to_pylist()
                for rank, stretch, number, first, length in _runs(bodies, threshold):
                    held.append((rank, stretch, idents[at:][number], first, length))
                size += sum(map(len, bodies))
                if size > MERGED:
                    yield from _merge_copies(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield from _merge_copies(*map(np.concatenate, zip(*held)))

    def windows(batches):
        """The names of single windows in the stretches that are still open."""
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                pieces, owners = [], []
                for ident, body, asked in zip(*(part.column(i).to_pylist() for i in range(3))):
                    for x in asked:
                        pieces.append(body[x["first"] : x["first"] + x["length"] - 1 + threshold])
                        owners.append((ident, x["first"], x["length"], x["state"]))
                if not pieces:
                    continue
                ident, first, length, state = np.array(owners).T
                names = _names(np.frombuffer(b"".join(pieces), np.uint8), threshold)
                inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                starts = np.cumsum([0, *map(len, pieces[:-1])])
                name = names[np.repeat(starts, length) + inner]
                place = np.repeat(first, length) + inner
                yield from _merge_copies(name, name, np.repeat(ident, length), place, np.ones(len(name), int))

    texts = texts.filter("ident IS NOT NULL")
    found = _grouped(texts.mapInArrow(runs, ROWS)).checkpoint()
    asked = found.filter(F.col("state") != REPEATED).groupBy(F.col("ident").alias("owner")).agg(
        F.collect_list(F.struct("first", "length", "state")).alias("asked")
    )
    opened = texts.join(asked, F.col("ident") == F.col("owner")).select("ident", "body", "asked")
    last = _grouped(opened.mapInArrow(windows, ROWS))
    return found.union(last).filter(F.col("state") == REPEATED).select("ident", "first", "length")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD
) -> DataFrame:
    """One row per input row: ``id_col``, n_bytes, n_removed, n_spans, kept.

    Every byte covered by a string of ``threshold`` bytes that also starts elsewhere, in this
    or another text, is removed; ``kept`` holds the other bytes in order, ``n_spans`` counts
    the maximal removed runs. Strings are judged on the input, overlaps count, and none spans
    two texts. NULL counts as the empty text. Ids are integers that identify a text; rows
    repeated with their id lose all of a text of ``threshold`` bytes or more. A row with a
    NULL id takes no part and keeps its text. Other columns are ignored; an empty table gives
    no rows.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("bigint").alias("ident"), body.alias("body"))
    spans = repeated_windows(texts, threshold).groupBy(F.col("ident").alias("owner")).agg(
        F.array_sort(F.collect_list(F.struct("first", "length"))).alias("spans")
    )

    def cut(batches):
        for batch in batches:
            rows = []
            for ident, body, found in zip(*(batch.column(i).to_pylist() for i in range(3))):
                kept, end, count = [], 0, 0
                for x in found or ():
                    if x["first"] > end or not count:
                        kept.append(body[end : x["first"]])
                        count += 1
                    end = max(end, x["first"] + x["length"] - 1 + threshold)
                kept = b"".join([*kept, body[end:]])
                rows.append((ident, len(body), len(body) - len(kept), count, kept))
            types = [pa.int64()] * 4 + [pa.binary()]
            names = [id_col, "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # With the same filter as in the search, Spark reads the texts it has dealt out there.
    known = texts.filter("ident IS NOT NULL").join(spans, F.col("ident") == F.col("owner"), "left")
    alone = texts.filter("ident IS NULL").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    joined = known.select("ident", "body", "spans").union(alone)
    return joined.mapInArrow(cut, f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
