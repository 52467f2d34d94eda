import re

import pytest
from pyspark.sql import functions as F

from stockwise.llm.mixing import mix_sources, source_targets
from tests.llm.samples import DOCUMENTS, odd_documents, texts_of, with_clashing_columns, words


def _targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Cap by cap: whoever exceeds the cap gets it, the rest is shared anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, capped = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in capped]
        left = budget - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize(
    "sizes", [{"a": 10, "b": 100, "c": 1000, None: 50}, {"a": 1, "b": 1, "c": 1000}, {"é": 7, "z": 7, None: 7}, {"a": 0, "b": 9}]
)
def test_targets_share_the_budget_up_to_their_caps(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size bigint")
    found = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert found == pytest.approx(_targets(sizes))


def test_sources_come_near_their_targets(spark):
    docs = spark.createDataFrame(
        [(i, words(i, 20 + i % 60), f"s{min(i % 10, 5)}") for i in range(3000)], "doc_id bigint, text string, source string"
    )
    mix = mix_sources(docs).checkpoint()
    assert mix.count() == 3000
    merged = mix.join(docs, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")
    )
    for r in merged.collect():
        assert abs(r["taken"] - r["target"]) <= 80 and r["most"] <= 3
    again = mix_sources(docs.repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mix.collect()))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = {r["doc_id"]: r for r in mix_sources(with_clashing_columns(docs)).collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts_of(docs).items()}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    assert all(r["taken"] == r["copies"] * r["size"] <= 3 * r["size"] for r in rows.values())
    assert mix_sources(spark.createDataFrame([], DOCUMENTS)).count() == 0
    repeated = docs.filter("doc_id = 1")
    assert mix_sources(repeated.union(repeated)).count() == 2
    assert mix_sources(docs.filter("doc_id IN (4, 5, 6)")).agg(F.sum("taken")).first()[0] == 0
