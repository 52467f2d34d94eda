"""Joining documents whose sets of word n-grams are nearly equal, by parity sketches.

Each n-gram's hash is XORed into one piece of a document's sketch, so equal pieces mean equal
n-grams there. Sets that reach the wanted Jaccard similarity differ in a share of their sizes at
most; a sketch with more pieces than that agrees in at least one. No pair is lost, and the steps
never hold more than a bounded part of a group:

1. Documents are sketched by bands of set size. Those that agree on a piece are joined to a
   star, first within each task, so a piece shared by very many documents is passed on once a task.
2. The stars' connected families are small or dense. Within a family, each document's parity
   bits are compared first: their Hamming distance never exceeds the number of n-grams in which
   two sets differ. What passes is verified on the whole sets. A large family is cut into
   blocks, and every two blocks meet in a task of their own.
3. A task returns a spanning forest of its links, and the forests are joined to components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.components import connected_components
from stockwise.llm.hashing import mixed, ngram_hashes

#: Keys that a task sorts at once before it passes them on.
HELD_KEYS = 1 << 21
#: A family's documents and n-grams that one task compares at most, times two.
BLOCK_DOCUMENTS = 8192
BLOCK_NGRAMS = 1 << 23
#: Parity bits of a document at most; fewer bits than n-grams only let more pairs be verified.
MOST_BITS = 1 << 15


def ngram_set(text: bytes, width: int = 3) -> np.ndarray:
    """The distinct hashes, in order, of a text's ``width``-word n-grams; fewer words are one n-gram."""
    words = text.lower().split()
    return np.unique(ngram_hashes(words, min(width, max(1, len(words)))))


def size_bands(percent: int) -> list[int]:
    """The largest set size of each band; a set's partners lie in its own band or the next."""
    bands = [1]
    while bands[-1] < 1 << 40:
        top = bands[-1]
        bands.append(max(top + 1, top * 3 // 2, -(-top * 100 // percent)))
    return bands


def piece_keys(ngrams: np.ndarray, percent: int, bands: list[int]) -> np.ndarray:
    """One key for each piece of the set's sketches; linked sets that aren't equal share one.

    A few pieces more than needed let each document leave out its emptiest ones, which
    unrelated documents have in common.
    """
    keys = [np.zeros(0, np.uint64)]
    band = int(np.searchsorted(bands, len(ngrams)))
    for level in range(band, band + 1 + (len(ngrams) * 100 // percent > bands[band])):
        differing = 2 * bands[level] * (100 - percent) // (100 + percent)
        if not differing:
            continue
        spare = (differing + 1) // 8
        pieces = differing + 1 + spare
        piece = (ngrams % np.uint64(pieces)).astype(np.int64)
        counts = np.bincount(piece, minlength=pieces)
        running = np.append(np.uint64(0), np.bitwise_xor.accumulate(ngrams[np.argsort(piece, kind="stable")]))
        ends = np.cumsum(counts)
        content = running[ends] ^ running[ends - counts]
        number = np.arange(pieces, dtype=np.uint64) + np.uint64(level << 40)
        keys.append(mixed(content, number)[counts >= np.partition(counts, spare)[spare]])
    return np.concatenate(keys)


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once with its smallest node, and links from that to the key's other nodes."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    hub = nodes[first][np.cumsum(first) - 1]
    links = np.unique(np.stack([hub, nodes], axis=1)[hub != nodes], axis=0)
    return keys[first], nodes[first], links


def _star_rows(keys, nodes, links) -> pa.RecordBatch:
    """Keys go to the task that joins them; links only pass through it."""
    columns = [np.concatenate(x) for x in ((keys, links[:, 0]), (nodes, links[:, 0]), (nodes, links[:, 1]))]
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["key", "a", "b"])


def sharing_links(sketched: DataFrame) -> DataFrame:
    """Links (a, b) that connect all nodes of ``sketched`` (node, keys) with a common key."""

    def within_task(batches):
        held, count = [], 0
        for batch in batches:
            for node, keys in zip(batch.column(0).to_numpy(), batch.column(1).to_pylist()):
                found = np.frombuffer(keys, np.int64)
                held.append((found, np.full(len(found), node)))
                count += len(found)
                if count > HELD_KEYS:
                    yield _star_rows(*_stars(*map(np.concatenate, zip(*held))))
                    held, count = [], 0
        if held:
            yield _star_rows(*_stars(*map(np.concatenate, zip(*held))))

    def between_tasks(batches):
        held = []
        for batch in batches:
            key, a, b = (batch.column(i).to_numpy() for i in range(3))
            passing = a != b
            if passing.any():
                yield pa.RecordBatch.from_arrays([pa.array(a[passing]), pa.array(b[passing])], names=["a", "b"])
            held.append((key[~passing], a[~passing]))
        if held:
            links = _stars(*map(np.concatenate, zip(*held)))[2]
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    stars = sketched.mapInArrow(within_task, "key bigint, a bigint, b bigint")
    return stars.repartition("key").mapInArrow(between_tasks, "a bigint, b bigint")


def _parity_bits(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits, in 64-bit words, for each set: each n-gram flips one."""
    bits = min(MOST_BITS, 64 * (max(map(len, sets)) // 32 + 1))
    rows = np.empty((len(sets), bits // 8), np.uint8)
    for row, ngrams in zip(rows, sets):
        flips = np.bincount(((ngrams >> np.uint64(20)) % np.uint64(bits)).astype(np.int64), minlength=bits)
        row[:] = np.packbits((flips & 1).astype(bool))
    return rows.view(np.uint64)


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of sets with a Jaccard similarity of ``percent`` or more."""
    sketches, sizes = _parity_bits(sets), np.array([len(s) for s in sets])
    waiting, found = np.arange(len(sets)), []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            x = reached.pop()
            differing = (sizes[waiting] + sizes[x]) * (100 - percent) // (100 + percent)
            near = np.bitwise_count(sketches[waiting] ^ sketches[x]).sum(axis=1, dtype=np.int64) <= differing
            for i in np.flatnonzero(near):
                y = waiting[i]
                place = np.minimum(np.searchsorted(sets[x], sets[y]), sizes[x] - 1)
                common = int((sets[x][place] == sets[y]).sum())
                near[i] = 100 * common >= percent * (sizes[x] + sizes[y] - common)
            new = waiting[near]
            found += [(x, y) for y in new]
            reached += new.tolist()
            waiting = waiting[~near]
    return found


def verified_links(families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) among the texts of each family, from (family, node, ngrams, body)."""
    total = families.groupBy(F.col("family").alias("of")).agg(
        F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("ngrams") / BLOCK_NGRAMS).alias("load")
    )
    dealt = families.join(total.select("of", F.ceil("load").cast("int").alias("blocks")), F.col("family") == F.col("of"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    dealt = dealt.withColumn("block", own).withColumn("other", F.explode(others))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")

    def compare(group: pa.Table) -> pa.Table:
        nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
        sets = [ngram_set(group["body"][int(i)].as_py(), width) for i in first]
        pairs = nodes[np.array(links_within(sets, percent), int).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    grouped = dealt.select("family", low, high, "node", "body").groupBy("family", "low", "high")
    return grouped.applyInArrow(compare, "a bigint, b bigint")


def similar_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90
) -> DataFrame:
    """One row per input row: ``id_col``, n_shingles, component_id.

    A document's set holds its distinct ``width``-word n-grams, where words are runs without
    ASCII white space and A-Z are in lower case; a text with fewer words is one n-gram. Two
    documents link when the sets have ``percent`` % or more of their union in common, compared
    exactly; ``component_id`` is the smallest id reachable over links. A text without words, or
    NULL, has an empty set and links with nothing. Ids are integers; rows with a NULL id take
    part only in their own result row. Repeated rows keep their rows; an empty table gives none;
    other columns are ignored. Equal sets are told by a 64-bit hash.
    """
    bands = size_bands(percent)
    ident = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("ident"), F.col(text_col).cast("binary").alias("body"))
    marked = texts.withColumn("mark", F.xxhash64("body"))

    def sketch(batches):
        for batch in batches:
            rows = []
            for body in batch.column(1):
                ngrams = ngram_set(body.as_py() or b"", width)
                node = int(np.uint64(xxhash.xxh3_64_intdigest(ngrams.tobytes())).view(np.int64)) if len(ngrams) else None
                rows.append((len(ngrams), node, piece_keys(ngrams, percent, bands).tobytes() if len(ngrams) else b""))
            types = [pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *columns], names=["ident", "mark", "ngrams", "node", "keys"]
            )

    sketched = marked.mapInArrow(
        sketch, f"ident {ident}, mark bigint, ngrams bigint, node bigint, keys binary"
    ).checkpoint()
    known = sketched.filter("node IS NOT NULL AND ident IS NOT NULL")
    families = connected_components(sharing_links(known.select("node", "keys")))
    # One row stands for all those with the same set.
    sets = known.groupBy("node").agg(
        F.min(F.struct("ident", "mark")).alias("row"), F.first("ngrams").alias("ngrams")
    ).select("node", "row.ident", "row.mark", "ngrams")
    chosen = sets.join(families, "node").select(
        F.col("component").alias("family"), "node", "ngrams", F.col("ident").alias("id"), F.col("mark").alias("same")
    )
    bodies = marked.join(chosen, (F.col("ident") == F.col("id")) & (F.col("mark") == F.col("same")))
    links = verified_links(bodies.select("family", "node", "ngrams", "body"), width, percent)
    linked = sets.join(connected_components(links), "node", "left").select(
        "node", F.coalesce("component", "node").alias("root"), F.col("ident").cast("bigint").alias("first_id")
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select(F.col("node").alias("own"), "component_id")
    alone = F.col("ident").cast("bigint")
    return sketched.join(named, (F.col("node") == F.col("own")) & F.col("ident").isNotNull(), "left").select(
        F.col("ident").alias(id_col),
        F.col("ngrams").alias("n_shingles"),
        F.coalesce("component_id", alone).alias("component_id"),
    )
