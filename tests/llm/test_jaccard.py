import random

import numpy as np
import pytest

from stockwise.llm import jaccard


def words_of(text):
    return (text or "").encode().lower().split()


def shingles(text, width=3):
    words = words_of(text)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(width))))


def brute_force(rows, width=3, percent=90):
    """The smallest id in reach of each id, by comparing all pairs."""
    sets = {i: shingles(t, width) for i, t in rows}
    root = {i: i for i in sets}
    while True:
        before = dict(root)
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def near_copies(seed, originals=25, copies=8):
    """Made-up texts of 1 to 400 words, each with copies that differ in a few words."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(800)]
    texts = []
    for _ in range(originals):
        words = draw.choices(vocabulary, k=int(10 ** draw.uniform(0, 2.6)))
        texts.append(words)
        for _ in range(draw.randrange(copies)):
            changed = list(words)
            for _ in range(draw.randrange(1 + len(words) // 25 + 1)):
                changed[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(changed)
    draw.shuffle(texts)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 95)])
def test_components_equal_a_comparison_of_all_pairs(spark, width, percent):
    rows = near_copies(width)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = jaccard.similar_sets(docs, width=width, percent=percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_force(rows, width, percent)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(shingles(t, width)) for i, t in rows}


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(jaccard, "HELD_KEYS", 50)
    rows = near_copies(9, originals=3, copies=60)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = jaccard.similar_sets(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_force(rows)


def test_odd_rows(spark):
    long = "tail " * 50_000 + "end"
    rows = [(5, None, 1), (4, "", 1), (3, " \t\n", 1), (9, "One two", 1), (7, "one  TWO", 2), (8, "two one", 3)]
    rows += [(None, "one two", 1), (None, None, 1), (20, long, 1), (21, long + " x", 1), (6, "one two", 1), (6, "one two", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component bigint")
    found = sorted(jaccard.similar_sets(docs).collect(), key=str)
    assert len(found) == len(rows)
    components = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in found if r["doc_id"]}
    assert components == {(5, 0): 5, (4, 0): 4, (3, 0): 3, (9, 1): 6, (7, 1): 6, (8, 1): 8, (6, 1): 6, (20, 2): 20, (21, 3): 21}
    assert jaccard.similar_sets(docs.limit(0)).count() == 0


def test_linked_sets_share_a_piece():
    draw, bands = np.random.default_rng(4), jaccard.size_bands(90)
    for size in [*range(9, 60), 200, 1000]:
        base = draw.integers(0, 2**64, size, np.uint64)
        for kept in range(-(-9 * size // 10), size):
            smaller = np.unique(base[:kept])
            assert set(jaccard.piece_keys(np.unique(base), 90, bands)) & set(jaccard.piece_keys(smaller, 90, bands))
