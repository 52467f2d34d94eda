"""Near-duplicates by SimHash fingerprints and vantage-point trees.

A text's fingerprint is the bitwise majority of its shingles' hashes. Only distinct
fingerprints are compared, so copies cost nothing further. Pairs within ``max_bits`` are
found exactly:

1. A fingerprint is cut into ``max_bits + 1`` or more pieces; two fingerprints within
   ``max_bits`` agree on enough pieces to meet in at least one shard of equal pieces. Random
   64-bit fingerprints all lie about 32 bits apart, so a vantage point alone would send each
   of them to most shards.
2. In a shard a vantage-point tree splits the fingerprints at the median Hamming distance
   from one of them. By the triangle inequality only those within ``max_bits`` of the border
   can pair across it, and only they are searched again.

A shard returns a spanning forest of its pairs, never all pairs of a dense group, and the
forests are joined to connected components.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.components import connected_components

SEED = 42
LEAF = 128


def fingerprint(text: bytes, width: int = 3) -> int:
    """64-bit SimHash, as a signed integer, of the ``width``-word shingles of a text."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int = 3) -> DataFrame:
    """(ident, print) for each row."""

    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["ident", "print"])

    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    return texts.mapInArrow(run, f"ident {docs.schema[id_col].dataType.simpleString()}, print bigint")


class Shard:
    """The fingerprints of one shard and the forest of the links found so far."""

    def __init__(self, prints: np.ndarray, max_bits: int):
        self.prints, self.max_bits = prints, max_bits
        self.parent = np.arange(len(prints))
        self.links: list[tuple[int, int]] = []

    def _roots(self, points: np.ndarray) -> np.ndarray:
        root = self.parent[points]
        while (up := self.parent[root]).tolist() != root.tolist():
            root = up
        self.parent[points] = root
        return root

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link every close pair whose ends aren't connected yet."""
        for at in range(0, len(left), LEAF):
            part = left[at : at + LEAF]
            near = np.bitwise_count(self.prints[part][:, None] ^ self.prints[right]) <= self.max_bits
            while near.any():
                near &= self._roots(part)[:, None] != self._roots(right)
                rows = np.flatnonzero(near.any(axis=1))
                for i, j in zip(part[rows], right[near[rows].argmax(axis=1)]):
                    a, b = self._roots(np.array([i, j]))
                    if a != b:
                        self.parent[max(a, b)] = min(a, b)
                        self.links.append((i, j))

    def across(self, left: np.ndarray, right: np.ndarray) -> None:
        """Pairs of one point from each side."""
        if min(len(left), len(right)) <= LEAF:
            return self._compare(left, right)
        vantage = self.prints[left[len(left) // 2]]
        a, b = (np.bitwise_count(self.prints[x] ^ vantage).astype(int) for x in (left, right))
        border = int(np.median(a))
        if a.max() == border:
            return self._compare(left, right[b <= border + self.max_bits])
        self.across(left[a <= border], right[b <= border + self.max_bits])
        self.across(left[a > border], right[b > border - self.max_bits])

    def within(self, points: np.ndarray) -> None:
        """Pairs among the points, by the vantage-point tree."""
        if len(points) <= LEAF:
            return self._compare(points, points)
        far = np.bitwise_count(self.prints[points] ^ self.prints[points[len(points) // 2]]).astype(int)
        border = int(np.median(far))
        if far.max() == border:
            return self._compare(points, points)
        inside = far <= border
        self.within(points[inside])
        self.within(points[~inside])
        self.across(points[inside & (far > border - self.max_bits)], points[~inside & (far <= border + self.max_bits)])


def close_links(prints: DataFrame, max_bits: int = 3, pieces: int | None = None) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (node, print) within ``max_bits`` bits.

    Two fingerprints in reach agree on at least ``pieces - max_bits`` pieces, whose bits name
    the shard. More pieces make shards smaller and copies of each fingerprint more numerous:
    4 for 3 bits suit some ten million distinct fingerprints, 6 some ten billion.
    """
    pieces = pieces or max_bits + 1
    edges = [round(64 * i / pieces) for i in range(pieces + 1)]
    masks = []
    for chosen in combinations(range(pieces), pieces - max_bits):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shard = [F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]
    dealt = prints.withColumn("shard", F.explode(F.array(*shard))).select("shard.table", "shard.bits", "node", "print")

    def run(batches):
        columns = [[b.column(i).to_numpy() for b in batches] for batches in [list(batches)] for i in range(4)]
        if not columns[0]:
            return
        table, bits, node, prints_ = (np.concatenate(c) for c in columns)
        order = np.lexsort((prints_, bits, table))
        table, bits, node, prints_ = table[order], bits[order], node[order], prints_[order].view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (np.diff(table) != 0) | (np.diff(bits) != 0), True])
        found: list[tuple[int, int]] = []
        for i in np.flatnonzero(np.diff(starts) > 1):
            low, high = starts[i], starts[i + 1]
            shard = Shard(prints_[low:high], max_bits)
            shard.within(np.arange(high - low))
            found += [(low + a, low + b) for a, b in shard.links]
        pairs = node[np.array(found, int).reshape(-1, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return dealt.repartition("table", "bits").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 3,
    max_bits: int = 3,
    pieces: int | None = None,
) -> DataFrame:
    """One row per input row: ``id_col``, fingerprint, component_id.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words
    than ``width`` is one shingle; one without words, or NULL, has fingerprint 0 and links like
    any other. ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Ids are integers; rows with a NULL id take part only in their
    own result row. Repeated rows keep their rows; an empty table gives none; other columns are
    ignored.
    """
    prints = fingerprints(docs, id_col, text_col, width).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("ident").cast("bigint").alias("node")).checkpoint()
    found = connected_components(close_links(distinct.filter("node IS NOT NULL"), max_bits, pieces))
    named = distinct.join(found, "node", "left").select(
        F.col("print").alias("own"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, F.col("print") == F.col("own")).select(
        F.col("ident").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
