from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import DOCUMENTS, odd_documents


def test_each_stage_takes_effect(spark, tmp_path):
    odd = odd_documents(spark).withColumn("kept", F.lit("extra"))
    docs = odd.union(odd.filter("doc_id = 12"))
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, docs, "").write.parquet(path)
        found = spark.read.parquet(path)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.columns == docs.columns
        docs = found
        kept[name] = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
    assert kept["language"] == [1, 2, 3, 7, 8, 9, 10, 11, 12, 12]
    assert kept["exact duplicates"] == [3, 7, 8, 9, 10, 11, 12]
    assert set(kept["near duplicates"]) <= set(kept["exact duplicates"])
    assert set(kept["packing"]) == set(kept["source mix"]) <= set(kept["near duplicates"])


def test_texts_without_a_letter_are_dropped_without_labels_too(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 7, 8, 9, 10, 11, 12]


def test_missing_languages_are_filled_in(spark):
    texts = {"en": "the house is old and the garden is small ", "de": "das Haus ist alt und der Garten ist klein "}
    rows = [(i * 2 + j, text * 5, lang if i else None, "a", 9) for i in range(6) for j, (lang, text) in enumerate(texts.items())]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in found.collect()} == {i: list(texts)[i % 2] for i, *_ in rows}


def test_run_writes_every_stage(spark, tmp_path):
    odd_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
