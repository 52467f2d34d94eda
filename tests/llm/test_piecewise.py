import pytest

from stockwise.llm.piecewise import fingerprint, fingerprint_likeness, likeness, signature, signature_likeness
from tests.llm.samples import odd_documents, words


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last if x == y else 1 + min(row[j], row[j - 1])
    return row[-1]


@pytest.mark.parametrize("a, b", [("abcdefgh", "abcdxxgh"), ("aaaa", "aaaaaaa"), ("abcdabcd", "dabcda"), ("abcd", "abcd")])
def test_likeness_follows_the_edit_distance(a, b):
    assert signature_likeness(a, b) == pytest.approx(1 - _edit_distance(a, b) / (len(a) + len(b)))
    assert signature_likeness("abc", "abc") == 0


@pytest.mark.parametrize("count", [40, 300, 3000])
def test_edits_keep_most_of_the_fingerprint(count):
    text = words(1, count)
    first = signature(text.encode())
    assert likeness(first, signature(text.encode())) == 1
    assert likeness(first, signature((text[: len(text) // 3] + "inserted" + text[len(text) // 3 :]).encode())) > 0.8
    half = text[: len(text) // 2] + words(2, count)[: len(text) // 2]
    assert 0.3 < likeness(first, signature(half.encode())) < 0.8
    assert likeness(first, signature(words(3, count).encode())) < 0.2


def test_odd_rows(spark):
    docs = odd_documents(spark).select("doc_id", "text", fingerprint("text").alias("print"))
    rows = {r["doc_id"]: r["print"] for r in docs.collect()}
    assert rows[4] == rows[5] == "4::" and rows[1] == rows[2] and len(rows) == 12
    assert docs.select(fingerprint_likeness("print", "print").alias("x")).distinct().collect()[0]["x"] == 1
    assert likeness(None, "4::") is None and likeness("4:a:a", "4096:a:a") == 0
    assert docs.filter("false").select(fingerprint_likeness("print", "print")).count() == 0
