import random
from collections import Counter

import pytest

from stockwise.llm.suffix_dedup import remove_repeats
from tests.llm.samples import DOCUMENTS, odd_documents, texts_of, with_clashing_columns


def _removed(texts: dict, threshold: int) -> dict:
    """(bytes, removed, runs, kept) of each text, by counting all strings."""
    data = {k: t.encode() for k, t in texts.items()}
    count = Counter(t[i : i + threshold] for t in data.values() for i in range(len(t) - threshold + 1))
    out = {}
    for key, t in data.items():
        gone = bytearray(len(t))
        for i in range(len(t) - threshold + 1):
            if count[t[i : i + threshold]] > 1:
                gone[i : i + threshold] = b"\1" * threshold
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[key] = len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)
    return out


def _found(docs, threshold: int) -> dict:
    rows = remove_repeats(docs, threshold=threshold).collect()
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows}


@pytest.mark.parametrize("threshold, letters", [(8, "ab"), (9, "abcd"), (20, "abcdé"), (50, "abcdefgh")])
def test_equals_counting_all_strings(spark, threshold, letters):
    draw = random.Random(threshold)
    base = "".join(draw.choices(letters, k=500))
    texts = {}
    for i in range(150):
        start = draw.randrange(400)
        own = "".join(draw.choices(letters, k=draw.randrange(120)))
        text = base[start : start + draw.randrange(3 * threshold)] + own + base[60 : 60 + draw.randrange(2 * threshold)]
        texts[i] = draw.choice([text, text, own, "", "a" * draw.randrange(3 * threshold)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    assert _found(docs, threshold) == _removed(texts, threshold)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert _found(with_clashing_columns(docs), 200) == _removed(texts_of(docs), 200)
    assert remove_repeats(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(map(chr, range(65, 91)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "0123456789" * 2)], "doc_id bigint, text string")
    rows = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeats(docs, threshold=10).collect())
    assert rows == [(0, 0), (1, 26), (1, 26)]
