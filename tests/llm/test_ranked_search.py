import math
import random
import re
from collections import Counter

from stockwise.llm import ranked_search
from tests.llm.samples import odd_documents, with_clashing_columns

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top=20):
    """(item, rank, document, score) by scoring every document."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    documents, total = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for (ident, found), n in zip(counts, lengths):
            score = 0
            for term in terms(text):
                if tf := found[term]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 12 * (100 - 25 + 25 * n * documents // total)))
            if score > 0:
                scored.append((-score, ident))
        rows += [(item, rank, ident, -score) for rank, (score, ident) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def made_up(seed, documents=1500, items=30):
    """Documents of skewed words, many of them copies, and items of such words."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    docs = []
    for _ in range(documents):
        docs.append(draw.choice(docs) if docs and draw.random() < 0.4 else " ".join(draw.choices(vocabulary, weights, k=draw.randrange(80))))
    return list(enumerate(docs)), [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(1, 30)))) for i in range(items)]


def found(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    ranked = ranked_search.best_documents(docs, spark.createDataFrame(items, "item_id bigint, text string"), **options)
    return sorted(map(tuple, ranked.collect()))


def test_ranks_equal_scoring_every_document(spark, monkeypatch):
    docs, items = made_up(1)
    expected = brute_force(docs, items)
    assert found(spark, docs, items) == expected
    monkeypatch.setattr(ranked_search, "TRIE_DOCUMENTS", 90)
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 17)
    assert found(spark, docs, items) == expected
    assert found(spark, docs, items, top=3) == [r for r in expected if r[1] <= 3]


def test_odd_rows(spark):
    docs = [(3, "One two-TWO"), (1, "two one two"), (2, None), (4, ""), (5, "--"), (6, "two " * 70_000), (6, "One two-TWO"), (7, "Äß ä")]
    items = [(1, "TWO one one"), (2, None), (3, "?!"), (4, "unknown"), (5, "äß Äß")]
    assert found(spark, docs, items) == brute_force(docs, items)
    assert [r[2] for r in found(spark, [(None, "a b"), (9, "a b"), (8, "c")], [(1, "a")])] == [9, None]
    assert found(spark, [], items) == found(spark, docs, []) == []
    # Repeated items count once.
    assert found(spark, docs, items * 2) == brute_force(docs, items)
    odd = with_clashing_columns(odd_documents(spark))
    ranked = ranked_search.best_documents(odd, odd.select("lang", "text"), item_id_col="lang")
    assert {r["doc_id"] for r in ranked.collect()} >= {1, 2, 3, 7, 8, 9, 10, 11, 12}


def test_a_bound_is_never_below_a_score(spark):
    """Branches without a chance are left out; all others are searched."""
    import numpy as np

    docs, items = made_up(5, documents=400, items=1)
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, x in docs for t in terms(x)}))}
    rows = [Counter(vocabulary[t] for t in terms(x)) for _, x in docs]
    ranks = [np.array(sorted(c), np.int64) for c in rows]
    trie = ranked_search.Trie(
        np.arange(len(rows)), np.array([75 + sum(c.values()) for c in rows]), ranks,
        [np.array([c[r] for r in x], np.int64) for c, x in zip(rows, ranks)],
    )
    weights = {r: 1 + r % 7 for r in range(0, len(vocabulary), 5)}
    bounds = trie.bounds(weights)
    leaves = [n for n in range(len(trie.low)) if n not in trie.children]
    assert sorted(i for n in leaves for i in range(trie.low[n], trie.high[n])) == list(range(len(rows)))
    for node, (low, high) in enumerate(zip(trie.low, trie.high)):
        for i in range(low, high):
            part = slice(trie.ends[i], trie.ends[i + 1])
            counted = ranked_search.term_scores(trie.frequencies[part], trie.factors[i])
            assert bounds[node] >= sum(weights.get(int(r), 0) * int(c) for r, c in zip(trie.ranks[part], counted))
