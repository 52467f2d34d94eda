"""Near matches against comparisons of all pairs, on small made-up tables."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter
from itertools import combinations, permutations

from pyspark.sql import functions as F

from stockwise.operators import matching, sales
from tests import builders


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        at = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        swapped = len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
        return len(at) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_typing_errors_equal_a_comparison_of_all_codes(spark):
    draw = random.Random(1)
    codes = {"".join(draw.choices("aAé0 ", k=draw.randrange(6))) for _ in range(300)}
    known, typed = {c for c in codes if draw.random() < 0.5}, sorted(codes)
    parts = builders.part_export(spark, [(i, c, "x", None, None, None, None, None) for i, c in enumerate(sorted(known))])
    lines = [(1, "2026-01-01", i, c, None, None, None, None) for i, c in enumerate([*typed, *typed, None])]
    found = matching.code_typo_matches(builders.sale_export(spark, lines), parts).collect()
    expected = {(a, b, 2) for a in codes - known for b in known if one_error(a, b)}
    assert len(found) == len(expected) > 100 and set(map(tuple, found)) == expected


def test_shortened_codes_are_not_sent_to_every_task(spark):
    parts = spark.range(1).select(F.lit("P1").alias("codigo"))
    lines = builders.sale_export(spark, [(1, "2026-01-01", 1, "P2", None, None, None, None)])
    plan = matching.code_typo_matches(lines, parts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [rest#" in plan


def test_similar_descriptions_equal_a_comparison_of_all_parts(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(30)]
    texts = [None, "", "  ", "Óleo  motor", "óleo MOTOR motor", "straße", "STRASSE"]
    for _ in range(40):
        base = draw.choices(words, k=draw.randrange(1, 25))
        texts += [" ".join(base), " ".join(draw.sample(base, len(base))).upper(), " ".join([*base, draw.choice(words)]), " ".join(base[1:])]
    parts = spark.createDataFrame(list(enumerate(texts)), "part_id bigint, description string")
    sets = {i: set((t or "").upper().replace("Ó", "Ó").split()) for i, t in enumerate(texts)}
    expected = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in permutations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    }
    found = matching.similar_descriptions(parts).collect()
    assert len(found) == len(expected) > 80
    assert {(r.part_id, r.other_id): r.similarity for r in found} == expected


def test_pairs_of_a_large_order_are_complete(spark):
    draw = random.Random(3)
    orders = {f"OS-{i}": draw.sample(range(400), draw.randrange(1, 9)) for i in range(200)}
    orders |= {f"OS-large-{i}": draw.sample(range(400), 250) for i in range(3)}
    rows = [(o, p) for o, parts in orders.items() for p in [*parts, parts[0]]] + [(None, 1), (None, 2)] * 3
    frame = spark.createDataFrame(rows, "order_ref string, part_id bigint")
    pairs = Counter(pair for parts in orders.values() for pair in combinations(sorted(set(parts)), 2))
    alone = Counter(p for parts in orders.values() for p in set(parts))
    expected = {(a, b, n, alone[a], alone[b]) for (a, b), n in pairs.items() if n >= 3}
    found = [tuple(r) for r in sales.co_sold_part_pairs(frame, 3).collect()]
    assert len(found) == len(expected) > 1000 and set(found) == expected
