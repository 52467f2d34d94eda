"""From raw documents to packed training sequences, one stage after another.

Each stage reads what its predecessor wrote, so a stage can be rerun on its own and a lost
executor costs no more than the tasks it ran. All stages but the last return the columns of the
documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import exact_dedup, language, mixing, packing, simhash
from stockwise.llm.warc import shared_folder


def _rows_of(docs: DataFrame, decisions: DataFrame, *keys) -> DataFrame:
    """Each row of ``docs``, as a struct ``row``, beside its decision.

    ``keys`` are expressions over ``docs``; they match the columns k0, k1, ... of ``decisions``.
    """
    rows = docs.select(F.struct("*").alias("row"), *[k.alias(f"own{i}") for i, k in enumerate(keys)])
    same = [F.col(f"own{i}").eqNullSafe(F.col(f"k{i}")) for i in range(len(keys))]
    return rows.join(decisions, same)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, those without text or without a letter, and name the
    language of those that come without one.

    The models learn from the labelled documents; the same documents are dropped without any.
    """
    models = language.train(docs)
    if not models.languages:
        return docs.filter(language.has_letter(F.col("text")))
    found = docs.select(F.struct("*").alias("row"), language.language_of(models, "text").alias("found"))
    named = F.col("row").withField("lang", F.coalesce("row.lang", "found.lang"))
    return found.filter(F.col("found.lang") != language.UNKNOWN).select(named.alias("row")).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the largest id, of repeated rows one."""
    groups = exact_dedup.duplicate_groups(docs)
    kept = groups.filter("kept").select(F.col("doc_id").alias("k0"), F.col("text_sha256").alias("k1")).distinct()
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return _rows_of(docs, kept, F.col("doc_id"), digest).dropDuplicates(["own0", "own1"]).select("row.*")


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, width=3, max_bits=3)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("k0")).distinct()
    return _rows_of(docs, kept, F.col("doc_id")).select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources' words approach their target shares."""
    mix = mixing.mix_sources(docs)
    copies = mix.filter("copies > 0").groupBy(F.col("doc_id").alias("k0")).agg(F.max("copies").alias("copies"))
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")
    return _rows_of(docs, copies, F.col("doc_id")).select("row", repeated).select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024, as pieces of documents with their ids and places."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_content),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written as Parquet."""
    folder = shared_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
