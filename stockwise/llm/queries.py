"""The operators of this package applied to the tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import (
    exact_dedup,
    html_text,
    jaccard,
    language,
    mixing,
    packing,
    ranked_search,
    simhash,
    suffix_dedup,
    surrogates,
    warc,
)


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe each page's payload."""
    path = warc.shared_folder(spark, "archives")
    warc.write_archives(_table(spark, source, "pages"), path)
    chunks = warc.read_archives(spark, path, with_data=False)
    return chunks.filter("is_last").select(
        F.col("record_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
        (F.col("chunk_no") + 1).alias("chunks"),
    )


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; each piece's ids as their CRC-32."""
    pieces = packing.pack_documents(_table(spark, source, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group all documents with equal texts; the largest doc_id of a group stays."""
    return exact_dedup.duplicate_groups(_table(spark, source, "documents"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix all documents so that sources share the words 5 : 2 : 1 in turn, at most 3 times each."""
    return mixing.mix_sources(_table(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove strings of 200 bytes that occur again anywhere in all documents' texts."""
    cut = suffix_dedup.remove_repeats(_table(spark, source, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints link at 3 or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, source, "documents"), width=3, max_bits=3)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language; a third of them, by id, is held out of training."""
    docs = _table(spark, source, "documents")
    models = language.train(docs.filter(~language.held_out("doc_id")))
    found = language.identify(docs, models)
    return found.select("doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_pages(_table(spark, source, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def pseudonymous_documents(spark: SparkSession, source: str, key: str = "rotate this key") -> DataFrame:
    """All documents with personal data replaced by surrogates; production jobs pass a secret key."""
    return surrogates.pseudonymize(_table(spark, source, "documents"), key)


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles have 90 % of their union in common."""
    return jaccard.similar_sets(_table(spark, source, "documents"), width=3, percent=90)


def documents_for_items(spark: SparkSession, source: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, among all documents."""
    return ranked_search.best_documents(_table(spark, source, "documents"), _table(spark, source, "benchmark"), top=20)
