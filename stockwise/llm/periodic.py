"""Finding and collapsing stretches of text that repeat the same words over and over.

A run is a maximal stretch of words with a period: words that far apart are equal. All runs of a
text start from Lyndon roots: for each position, the longest word that is smaller than all its own
suffixes, once with the words in order and once in reverse order. The period of every run is the
length of such a root in it. Each root is extended in both directions as far as the text keeps
its period, by the longest common extensions of two positions. Those are the depths of lowest
common ancestors in two suffix trees, one of the text and one of its reversal, which a table over
the trees' tours gives in constant time.

In a run of three periods or more, every few words occur again. Trees are built only over stretches of
such words, so ordinary prose costs one pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.hashing import ngram_hashes

SHORTEST = 24
REPEATS = 3


def suffix_tree(text: list[int]) -> tuple[list[int], list[int], dict[int, int], list[int]]:
    """The suffix tree of positive numbers that end in a 0, built from left to right.

    Returns where each node's edge starts and ends in the text, each node's children by
    ``node * width + first number``, and the leaves of the suffixes from the longest to the shortest.
    """
    width, size = max(text) + 1, len(text)
    start, end, link, child, leaves = [0], [0], [0], {}, []
    node = edge = length = pending = 0
    for i, symbol in enumerate(text):
        unlinked = 0
        pending += 1
        while pending:
            if not length:
                edge = i
            key = node * width + text[edge]
            below = child.get(key)
            if below is None:
                inner = node
                child[key] = len(start)
            else:
                span = end[below] - start[below]
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                middle = start[below] + length
                if text[middle] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                # The new suffix leaves this edge half-way.
                inner = child[key] = len(start)
                start.append(start[below])
                end.append(middle)
                link.append(0)
                start[below] = middle
                child[inner * width + text[middle]] = below
                child[inner * width + symbol] = len(start)
            leaves.append(len(start))
            start.append(i)
            end.append(size)
            link.append(0)
            if unlinked:
                link[unlinked] = inner
            unlinked = inner
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return start, end, child, leaves


class Extensions:
    """The longest common extension of any two positions of a text."""

    def __init__(self, text: list[int]):
        text = [*text, 0]
        start, end, child, leaves = suffix_tree(text)
        width = max(text) + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(keys)
        below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        low, high = (np.searchsorted(keys[order] // width, np.arange(len(start)), x).tolist() for x in ("left", "right"))
        # The tour meets the leaves in the order of their suffixes; between two of them it climbs
        # to their lowest common ancestor.
        tour, climbed, lowest, waiting = [], [], 0, [(0, 0)]
        while waiting:
            node, above = waiting.pop()
            lowest = min(lowest, above)
            if low[node] == high[node]:
                tour.append(node)
                climbed.append(lowest)
                lowest = len(text)
                continue
            own = above + end[node] - start[node]
            waiting += [(x, own) for x in reversed(below[low[node] : high[node]])]
        place = np.empty(len(start), np.int64)
        place[tour] = np.arange(len(tour))
        self.rank = place[leaves]
        self.tables = [np.array(climbed)]
        while 2 << len(self.tables) - 1 <= len(text):
            last, step = self.tables[-1], 1 << len(self.tables) - 1
            self.tables.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from ``a`` and from ``b`` on are equal; ``a`` and ``b`` differ."""
        first, last = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((last - first).astype(float))[1] - 1
        out = np.empty(len(first), np.int64)
        for i in np.unique(level):
            at = level == i
            table = self.tables[i]
            out[at] = np.minimum(table[first[at]], table[last[at] - (1 << int(i))])
        return out


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each position the next one with a smaller rank, or the end."""
    found, open_ = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] > rank:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found)


def runs_of(text: list[int], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of ``repeats`` periods and ``shortest`` numbers or more."""
    size = len(text)
    forward, backward = Extensions(text), Extensions(text[::-1])
    found: dict[tuple[int, int], int] = {}
    ranks = forward.rank[:-1]
    for order in (ranks, -ranks):
        at = np.arange(size)
        period = _next_smaller(order.tolist()) - at
        at, period = at[repeats * period <= size], period[repeats * period <= size]
        after = forward(at, at + period)
        # Position i of the text is position size - 1 - i of the reversal; its suffix runs backwards from there.
        before = backward(size - at, size - at - period)
        length = before + period + after
        kept = length >= np.maximum(shortest, repeats * period)
        for run, q in zip(zip((at - before)[kept].tolist(), length[kept].tolist()), period[kept].tolist()):
            # Words that reach the end of the text need not be roots, but a multiple of one.
            found[run] = min(q, found.get(run, q))
    return [(*run, q) for run, q in found.items()]


def repeated_stretches(words: list[bytes], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int]]:
    """(start, end) of the stretches that can hold runs, in which every few words occur again.

    In a run of ``length`` words, ``length - 2 * period + 1`` consecutive words always have a copy
    a period before or after.
    """
    width = min(max(shortest, repeats * q) - 2 * q + 1 for q in range(1, shortest + 1))
    grams = ngram_hashes(words, width)
    ordered = np.sort(grams)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return []
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(grams, again))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    covered = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    bounds = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
    return [(a, b) for a, b in bounds.tolist() if b - a >= shortest]


def find_runs(words: list[bytes], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a text's words, by start and period."""
    found = []
    for low, high in repeated_stretches(words, shortest, repeats):
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words[low:high]), 1)}
        runs = runs_of([numbers[w] for w in words[low:high]], shortest, repeats)
        found += [(low + start, length, period) for start, length, period in runs]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shortest: int = SHORTEST,
    repeats: int = REPEATS,
) -> DataFrame:
    """One row per input row: ``id_col``, ``text_col`` without the repetitions, runs.

    Words are runs of characters without ASCII white space, compared exactly. ``runs`` holds
    (start, length, period) in words for each maximal run with at least ``repeats`` (2 or more) of its
    smallest period and ``shortest`` words, by start and period. Of each run the first period stays;
    the kept words are joined by one space. NULL and empty texts give an empty text without runs;
    repeated rows and NULL ids are kept; other columns are ignored; an empty table gives no rows.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches):
        for batch in batches:
            texts, runs = [], []
            for body in batch.column(1):
                words = (body.as_py() or b"").split()
                found = find_runs(words, shortest, repeats)
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                texts.append(b" ".join(words))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
            columns = [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(runs, pa.list_(run))]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, text_col, "runs"])

    ident = docs.schema[id_col].dataType.simpleString()
    bodies = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("body"))
    return bodies.mapInArrow(
        collapse, f"`{id_col}` {ident}, `{text_col}` string, runs array<struct<start: bigint, length: bigint, period: bigint>>"
    )
