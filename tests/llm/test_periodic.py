import random

import numpy as np
import pytest

from stockwise.llm import periodic
from tests.llm.samples import odd_documents, texts_of, with_clashing_columns


def brute_force(words, shortest=24, repeats=3):
    """All runs, by trying every period from the smallest on."""
    found = set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(shortest, repeats * period):
                inner = words[start : start + length]
                if not any(inner[q:] == inner[:-q] for q in range(1, period)):
                    found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(seed):
    """Words with repeated stretches in repeated stretches, of few or many different words."""
    draw = random.Random(seed)
    letters = "abcdefghijklmnop"[: draw.choice([1, 2, 3, 16])]
    words = []
    while len(words) < 300:
        part = [draw.choice(letters) for _ in range(draw.randrange(1, 15))]
        if words and draw.random() < 0.3:
            part = words[-draw.randrange(1, 40) :]
        words += part * draw.choice([1, 1, 2, 3, 4, 9])
    words = words[: draw.randrange(300)]
    return [w.encode() for w in words]


@pytest.mark.parametrize("shortest, repeats", [(24, 3), (5, 2), (1, 4)])
def test_runs_equal_a_trial_of_every_period(shortest, repeats):
    found = 0
    for seed in range(150):
        words = made_up(seed)
        expected = brute_force(words, shortest, repeats)
        assert periodic.find_runs(words, shortest, repeats) == expected
        found += len(expected)
    assert found > 150


def test_extensions_equal_a_comparison_of_suffixes():
    draw = random.Random(3)
    text = [draw.randrange(1, 4) for _ in range(90)] + [2] * 30
    common = periodic.Extensions(text)
    pairs = np.array([(a, b) for a in range(120) for b in range(121) if a != b]).T
    for a, b, length in zip(*pairs, common(*pairs)):
        assert text[a : a + length] == text[b : b + length]
        assert max(a, b) + length == 120 or text[a + length] != text[b + length]


def test_the_first_period_stays(spark):
    line = "please do not reply to this message "
    rows = [(1, "start " + line * 6 + "end"), (2, "no " * 30_000), (3, "one two"), (None, "a\n\tb " * 12), (3, "one two")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted(map(tuple, periodic.collapse_runs(docs).collect()), key=str)
    assert found == [
        (1, f"start {line}end", [(1, 42, 7)]), (2, "no", [(0, 30_000, 1)]), (3, "one two", []), (3, "one two", []), (None, "a b", [(0, 24, 2)])
    ]


def test_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark))
    found = {r["doc_id"]: r for r in periodic.collapse_runs(docs).collect()}
    texts = texts_of(docs)
    assert found.keys() == texts.keys()
    for ident, text in texts.items():
        if not found[ident]["runs"]:
            assert found[ident]["text"].split() == text.split()
    assert found[4]["text"] == found[5]["text"] == found[6]["text"] == ""
    assert periodic.collapse_runs(docs.limit(0)).count() == 0
