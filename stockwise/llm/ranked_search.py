"""Ranked lexical search for a set of items over all documents, by document tries.

Of each document only the terms that occur in the items are kept, rarest first. Every task
arranges the vectors it reads in a trie, where documents with the same leading terms share a
path. Each node knows, over the documents below it, the highest frequency of every term and the
smallest length factor, which bound the score that any of them can reach. An item's best
documents are found depth first, most promising branch first; a branch whose bound falls short of
the documents found already is left out. The tasks' best documents are then ranked together.

Items are taken in blocks, so that what the tasks hold of them has a fixed size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items searched in one pass over the documents.
BLOCK_ITEMS = 5000
#: Documents in one trie; branches with up to twice as many as a leaf aren't split further.
TRIE_DOCUMENTS = 30_000
LEAF = 16
#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
NO_ID = 2**63 - 1


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(TERM_BYTES).split()


def term_scores(frequency: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """How much a term counts in a document, before its weight: more with its frequency, less with the length factor."""
    return 1_000_000_000 * frequency // (1000 * frequency + 12 * factor)


class Trie:
    """Documents as rows of (rank of a term, its frequency), rarest terms first.

    Node 0 is the root. ``children`` of a node without branches are missing; its documents are
    those from ``low`` to ``high`` in the trie's order.
    """

    def __init__(self, idents: np.ndarray, factors: np.ndarray, ranks: list[np.ndarray], frequencies: list[np.ndarray]):
        vectors = [r.astype(">u4").tobytes() for r in ranks]
        order = sorted(range(len(vectors)), key=vectors.__getitem__)
        vectors = [vectors[i] for i in order]
        self.idents, self.factors = idents[order], factors[order]
        self.ranks = np.concatenate([ranks[i] for i in order])
        self.frequencies = np.concatenate([frequencies[i] for i in order])
        self.ends = np.append(0, np.cumsum([len(v) // 4 for v in vectors]))
        self.low, self.high, self.parent, self.children = [], [], [], {}
        self._grow(vectors)
        self._summarise()

    def _grow(self, vectors: list[bytes]) -> None:
        """Split the sorted documents at the first term in which they differ, down to small branches."""
        waiting = [(0, len(vectors), 0, -1)]
        while waiting:
            low, high, depth, parent = waiting.pop()
            node = len(self.low)
            self.low.append(low)
            self.high.append(high)
            self.parent.append(parent)
            if parent >= 0:
                self.children.setdefault(parent, []).append(node)
            first, last = vectors[low], vectors[high - 1]
            if high - low <= 2 * LEAF or first == last:
                continue
            while first[depth : depth + 4] == last[depth : depth + 4]:
                depth += 4
            heads = [vectors[i][depth : depth + 4] for i in range(low, high)]
            cuts = [low, *(low + i for i in range(1, len(heads)) if heads[i] != heads[i - 1]), high]
            # Neighbours with few documents stay together.
            start = low
            for i, cut in enumerate(cuts[1:], 1):
                if cut - start >= LEAF or cut == high or cuts[i + 1] - cut >= LEAF:
                    waiting.append((start, cut, depth, node))
                    start = cut

    def _summarise(self) -> None:
        """The highest frequency of each term below each node, by term; smallest factors and ids."""
        low = np.array(self.low)
        self.least_factor = np.array([self.factors[a:b].min() for a, b in zip(self.low, self.high)])
        self.least_ident = np.array([self.idents[a:b].min() for a, b in zip(self.low, self.high)])
        leaves = np.array([n for n in range(len(low)) if n not in self.children])
        leaves = leaves[np.argsort(low[leaves])]
        width = int(self.ranks.max(initial=0)) + 1
        of_document = np.repeat(leaves, np.array(self.high)[leaves] - low[leaves])
        node, rank, most = np.repeat(of_document, np.diff(self.ends)), self.ranks, self.frequencies
        parent, tables = np.array(self.parent), []
        while len(node):
            key = node * width + rank
            order = np.lexsort((-most, key))
            order = order[np.append(True, np.diff(key[order]) != 0)]
            node, rank, most = node[order], rank[order], most[order]
            tables.append((node, rank, most))
            node = parent[node]
            rank, most, node = rank[node >= 0], most[node >= 0], node[node >= 0]
        node, rank, most = map(np.concatenate, zip(*tables)) if tables else [np.zeros(0, np.int64)] * 3
        # Leaves lie at different depths, so a node may have several rows for a term.
        order = np.lexsort((-most, node, rank))
        order = order[np.append(True, (np.diff(rank[order]) != 0) | (np.diff(node[order]) != 0))[: len(order)]]
        self.nodes, self.most = node[order], most[order]
        self.by_rank = np.searchsorted(rank[order], np.arange(width + 1))

    def bounds(self, weights: dict[int, int]) -> np.ndarray:
        """The highest score that a document below each node can reach."""
        total = np.zeros(len(self.low), np.int64)
        for rank, weight in weights.items():
            if rank + 1 < len(self.by_rank):
                part = slice(self.by_rank[rank], self.by_rank[rank + 1])
                nodes = self.nodes[part]
                total[nodes] += weight * term_scores(self.most[part], self.least_factor[nodes])
        return total

    def search(self, weights: dict[int, int], weight_of: np.ndarray, best: list[tuple[int, int]], top: int) -> list:
        """The ``top`` best of ``best`` and the trie's documents, as (-score, id), in order."""
        bounds = self.bounds(weights)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            full = len(best) == top
            if bounds[node] <= 0 or full and (-bounds[node], self.least_ident[node]) >= best[-1]:
                continue
            if node in self.children:
                waiting += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.low[node], self.high[node]
            part, ends = slice(self.ends[low], self.ends[high]), self.ends[low : high + 1]
            factor = np.repeat(self.factors[low:high], np.diff(ends))
            counted = weight_of[self.ranks[part]] * term_scores(self.frequencies[part], factor)
            running = np.append(0, np.cumsum(counted))
            scores = np.diff(running[ends - ends[0]])
            idents = self.idents[low:high]
            order = np.lexsort((idents, -scores))[:top]
            new = [(-int(scores[i]), int(idents[i])) for i in order if scores[i] > 0]
            best = sorted(best + new)[:top]
        return best


def _vectors(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """(ident, length, places, counts): each document's number of terms, and those in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches):
        numbers = shared.value
        for batch in batches:
            lengths, places, counts = [], [], []
            for body in batch.column(1):
                found = terms(body.as_py() or b"")
                lengths.append(len(found))
                known = Counter(map(numbers.get, found))
                known.pop(None, None)
                places.append(list(known))
                counts.append(list(known.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (places, counts)]
            columns = [batch.column(0), pa.array(lengths, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["ident", "length", "places", "counts"])

    ident = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID))
    texts = docs.select(ident.alias("ident"), F.col(text_col).cast("binary").alias("body"))
    return texts.mapInArrow(restrict, "ident bigint, length bigint, places array<int>, counts array<int>")


def _search_block(docs: DataFrame, items: list[tuple], id_col: str, text_col: str, top: int) -> DataFrame:
    """(item, ident, score): each task's best documents for each item, by the item's place in the list."""
    queries = [Counter(terms(text)) for _, text in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    vectors = _vectors(docs, id_col, text_col, vocabulary).checkpoint()
    size = vectors.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("terms")).first()
    documents, total = size["documents"], size["terms"] or 1
    holding = np.zeros(len(vocabulary), np.int64)
    for place, count in vectors.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        holding[place] = count
    rank_of = np.argsort(np.argsort(holding, kind="stable"), kind="stable")
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding]
    weights = [{int(rank_of[vocabulary[t]]): n * weight[vocabulary[t]] for t, n in q.items()} for q in queries]
    shared = docs.sparkSession.sparkContext.broadcast((rank_of, weights))

    def search(batches):
        rank_of, weights = shared.value
        best: list[list] = [[] for _ in weights]
        weight_of = np.zeros(len(rank_of), np.int64)

        def look(held):
            trie = Trie(np.array([x[0] for x in held]), np.array([x[1] for x in held]), *zip(*[x[2:] for x in held]))
            for i, wanted in enumerate(weights):
                ranks = list(wanted)
                weight_of[ranks] = list(wanted.values())
                best[i] = trie.search(wanted, weight_of, best[i], top)
                weight_of[ranks] = 0

        for held in _blocks(_rows(batches, rank_of), TRIE_DOCUMENTS):
            look(held)
        rows = [(i, ident, -score) for i, found in enumerate(best) for score, ident in found]
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "ident", "score"])

    # The length factor in exact whole numbers, beyond what 64 bits hold in between.
    longer = F.expr(f"(CAST(25 * length AS DECIMAL(21, 0)) * {documents}) DIV {total}")
    scored = vectors.filter(F.size("places") > 0).select("ident", (75 + longer).alias("factor"), "places", "counts")
    return scored.mapInArrow(search, "item bigint, ident bigint, score bigint")


def _rows(batches, rank_of: np.ndarray) -> Iterator[tuple]:
    """(id, length factor, ranks in order, their frequencies) of each document."""
    for batch in batches:
        ends = batch.column(2).offsets.to_numpy()
        ranks = rank_of[batch.column(2).values.to_numpy()]
        counts = batch.column(3).values.to_numpy().astype(np.int64)
        for ident, factor, low, high in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), ends[:-1], ends[1:]):
            order = np.argsort(ranks[low:high])
            yield ident, factor, ranks[low:high][order], counts[low:high][order]


def _blocks(rows: Iterator, size: int) -> Iterator[list]:
    while block := list(islice(rows, size)):
        yield block


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    top: int = 20,
) -> DataFrame:
    """The ``top`` documents for each item: ``item_id_col``, rank from 1, ``id_col``, score.

    Terms are runs of letters and digits of ASCII, in lower case, and of all other characters. A
    term counts by its rarity among documents with any term, its frequency in the document and
    the document's length, in whole numbers; a term repeated in the item counts as often. Only
    scores above 0 are ranked; equal scores rank by id, NULL last. Repeated documents rank each
    on its own; items repeated with id and text count once, and items that share only the id
    are ranked separately. An item or document without terms, or NULL, has no rows; an empty
    table gives none; other columns are ignored. Ids of documents are integers.
    """
    texts = items.select(F.col(item_id_col).alias("id"), F.coalesce(F.col(item_text_col), F.lit("")).cast("binary").alias("text"))
    schema = f"item bigint, `{item_id_col}` {items.schema[item_id_col].dataType.simpleString()}"
    order = Window.partitionBy("item").orderBy(F.desc("score"), "ident")
    found = []
    for block in _blocks(((r["id"], bytes(r["text"])) for r in texts.distinct().toLocalIterator()), BLOCK_ITEMS):
        names = docs.sparkSession.createDataFrame([(i, ident) for i, (ident, _) in enumerate(block)], schema)
        ranked = _search_block(docs, block, id_col, text_col, top).withColumn("rank", F.row_number().over(order))
        found.append(ranked.filter(F.col("rank") <= top).join(F.broadcast(names), "item"))
    if not found:
        found = [docs.sparkSession.createDataFrame([], f"{schema}, rank int, ident bigint, score bigint")]
    return reduce(DataFrame.union, [x.select(item_id_col, "rank", "ident", "score") for x in found]).select(
        item_id_col, "rank", F.nullif("ident", F.lit(NO_ID)).alias(id_col), "score"
    )
