"""Small tables that hold the odd rows every operator has to take."""

from __future__ import annotations

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Columns that operators use inside; as extra input columns they must not disturb.
CLASHING = ("ident", "body", "digest", "size", "rank", "print", "node", "row", "copies", "first", "hash", "k0", "own0")


def words(seed: int, count: int) -> str:
    """Made-up prose: ``count`` words that differ from seed to seed."""
    state, out = seed * 2654435761 % 2**32 or 1, []
    for _ in range(count):
        state = (state * 1103515245 + 12345) % 2**31
        out.append("".join("aeiou"[state >> s & 3] + "nrstlmdk"[state >> s + 2 & 7] for s in (3, 9, 15)))
    return " ".join(out)


def odd_documents(spark, partitions: int = 3):
    """NULLs in every column but the id, empty, blank and very long texts, copies and ties."""
    long = words(1, 40_000)
    rows = [
        (1, words(2, 300), "en", "a", 5),
        (2, words(2, 300), "en", "b", 5),
        (3, words(2, 300), None, None, None),
        (4, None, None, None, None),
        (5, "", "de", "a", 0),
        (6, " \n\t ", "de", "b", 4),
        (7, long, "en", "a", len(long)),
        (8, "é" * 700, "fr", "é", 700),
        (9, words(3, 250) + " end", "fr", "b", 1),
        (10, words(3, 250) + " fin", "fr", "b", 1),
        (11, " x", "en", "", 2),
        (12, "one", "en", "a", 3),
    ]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)


def with_clashing_columns(docs):
    from pyspark.sql import functions as F

    return docs.select("*", *[F.lit("x").alias(c) for c in CLASHING])


def texts_of(docs) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
