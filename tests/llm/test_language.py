import os

import pytest
from pyspark.sql import functions as F

from stockwise.llm.language import code_lengths, fit, held_out, identify, train
from tests.llm.samples import DOCUMENTS, odd_documents, with_clashing_columns


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    models = train(docs.filter(~held_out("doc_id")))
    tested = identify(docs, models).join(docs, "doc_id").filter(held_out("doc_id") & F.col("lang").isNotNull())
    right, count = tested.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert count > 200 and right / count > 0.98


def test_code_length_is_the_sum_over_the_longest_known_contexts():
    models = fit({"x": ["abab", "abc"]})
    text = b"abz"
    stream = "  abab  abc"

    def probability(context: str, byte: str) -> float:
        followers = [stream[i + len(context)] for i in range(len(stream) - len(context)) if stream[i:].startswith(context)]
        shorter = probability(context[1:], byte) if context else 1 / 256
        if not followers:
            return shorter
        kinds = len(set(followers))
        hits = followers.count(byte)
        return hits / (len(followers) + kinds) if hits else kinds / (len(followers) + kinds) * shorter

    expected = 1.0
    for i, c in enumerate("abz"):
        expected *= probability(("  abz")[i : i + 2], c)
    assert 2 ** -code_lengths(models, [text])[0, 0] == pytest.approx(expected, rel=1e-4)


def test_long_texts_cost_what_their_pieces_cost(monkeypatch):
    models = fit({"x": ["some text, more text"], "y": ["einiger Text"]})
    texts = [b"some more text " * 50, b"", b"x"]
    whole = code_lengths(models, texts)
    monkeypatch.setattr("stockwise.llm.language.PIECE", 7)
    assert code_lengths(models, texts) == pytest.approx(whole)


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr("stockwise.llm.language.fit", lambda samples: samples)
    rows = [(f"text {i} of {lang}", lang) for lang in "abcdefgh" for i in range(2) for _ in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    assert train(docs, sample=3) == {lang: [f"text {i} of {lang}" for i in range(2)] for lang in "abcdefgh"}
    assert {len(texts) for texts in train(docs, sample=1).values()} == {1}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    models = train(docs)
    rows = {r["doc_id"]: r for r in identify(with_clashing_columns(docs), models).collect()}
    assert len(rows) == 12
    assert {i for i, r in rows.items() if r["lang_pred"] == "und"} == {4, 5, 6}
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    empty = spark.createDataFrame([], DOCUMENTS)
    assert identify(empty, models).count() == 0
    assert {r["lang_pred"] for r in identify(docs, train(empty)).collect()} == {"und"}
