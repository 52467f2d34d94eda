"""Language identification by prediction by partial matching.

Each language has a context tree of bytes: how often each byte followed the last two, the last
one, and none. A byte's probability comes from the longest context that has seen it; each
context that hasn't costs an escape, whose probability grows with the number of different bytes
seen there. The language whose frozen statistics give the whole text the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 500
PIECE = 1 << 18
UNKNOWN = "und"


@dataclass
class Models:
    """Code lengths in bits: ``bits[row * 256 + byte]`` has one for each language, and
    ``rows`` the row of each pair of bytes; pairs never seen share the row of their last byte."""

    languages: list[str]
    rows: np.ndarray
    bits: np.ndarray


def _probabilities(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Of bytes after each context, escaping to ``shorter`` where a byte is new."""
    different = (counts > 0).sum(axis=-1, keepdims=True)
    total = np.maximum(counts.sum(axis=-1, keepdims=True) + different, 1)
    return np.where(counts > 0, counts / total, np.where(different > 0, different / total, 1.0) * shorter)


def fit(samples: dict[str, list[str]]) -> Models:
    """Context trees from texts by language."""
    data = {k: np.frombuffer("".join(f"  {t.lower()}" for t in v).encode(), np.uint8) for k, v in sorted(samples.items())}
    pairs = {k: d[:-2].astype(int) << 8 | d[1:-1] for k, d in data.items()}
    seen = np.unique(np.concatenate([*pairs.values(), np.zeros(0, int)]))
    rows = np.tile(np.arange(256), 256)
    rows[seen] = 256 + np.arange(len(seen))
    bits = np.zeros((256 + len(seen), 256, len(data)), np.float32)
    for i, (language, d) in enumerate(data.items()):
        none = _probabilities(np.bincount(d, minlength=256).astype(float), np.full(256, 1 / 256))
        one = np.bincount(d[:-1].astype(int) << 8 | d[1:], minlength=1 << 16).reshape(256, 256)
        one = _probabilities(one.astype(float), none)
        two = np.bincount((rows[pairs[language]] - 256) << 8 | d[2:], minlength=len(seen) << 8).reshape(-1, 256)
        two = _probabilities(two.astype(float), one[seen & 255])
        bits[:, :, i] = -np.log2(np.concatenate([one, two]))
    return Models(list(data), rows, bits.reshape(len(bits) * 256, len(data)))


def code_lengths(models: Models, texts: list[bytes]) -> np.ndarray:
    """Bits that each language needs for each text."""
    out = np.zeros((len(texts), len(models.languages)))
    pieces, owners, size = [], [], 0

    def add():
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        row = models.rows[flat[:-2].astype(int) << 8 | flat[1:-1]]
        bits = models.bits[row << 8 | flat[2:]]
        # Every piece starts with two bytes of context, which cost nothing.
        ends = np.cumsum([len(p) for p in pieces])
        bounds = np.stack([np.append(0, ends[:-1]), ends - 2], axis=1).ravel()
        sums = np.add.reduceat(np.append(bits, np.zeros((1, bits.shape[1]), np.float32), axis=0), bounds, axis=0, dtype=float)
        np.add.at(out, owners, sums[::2])

    for i, text in enumerate(texts):
        text = b"  " + text
        for at in range(0, len(text) - 2, PIECE):
            pieces.append(text[at : at + PIECE + 2])
            owners.append(i)
            size += len(pieces[-1])
            if size > PIECE:
                add()
                pieces, owners, size = [], [], 0
    if pieces:
        add()
    return out


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE
) -> Models:
    """Fit on up to ``sample`` different whole texts of each language, those with the smallest hashes.

    Copies of a text count once. Rows without text or language are left out. The driver holds the sample and the trees;
    both grow with the number of languages, not of documents.
    """
    known = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("body")
    )
    # Each task passes on only its own smallest hashes of a language.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = known.select("lang", "hash").distinct().withColumn("place", place).filter(F.col("place") <= sample)
    texts = known.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"])
    samples: dict[str, list[str]] = {}
    for row in texts.groupBy("lang", "hash").agg(F.min("body").alias("body")).collect():
        samples.setdefault(row["lang"], []).append(row["body"])
    return fit({k: sorted(v) for k, v in samples.items()})


def has_letter(text: Column) -> Column:
    """Whether a text can be in any language; NULL for NULL."""
    return text.rlike(r"\p{L}")


def language_of(models: Models, text: str | Column) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    ``score`` is the probability of the language given the text, if all learned ones are
    equally likely beforehand. A text that is NULL or has no letter is ``und`` with score 0, as
    is every text if no language was learned.
    """
    shared = SparkSession.active().sparkContext.broadcast((models.languages, models.rows, models.bits))

    @F.pandas_udf("lang string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        models = Models(*shared.value)
        known = texts.notna().to_numpy() & (len(models.languages) > 0)
        best, score = np.full(len(texts), len(models.languages)), np.zeros(len(texts))
        if known.any():
            bits = code_lengths(models, [t.lower().encode() for t in texts[known]])
            best[known] = bits.argmin(axis=1)
            score[known] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        return pd.DataFrame({"lang": np.array([*models.languages, UNKNOWN], object)[best], "score": score})

    text = F.col(text) if isinstance(text, str) else text
    # Spark repeats deterministic functions for a filter on their result; one call a text is enough.
    return run.asNondeterministic()(F.when(has_letter(text), text))


def identify(docs: DataFrame, models: Models, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, lang_pred, score; see ``language_of``.

    Repeated rows get equal results; other columns are ignored; an empty table gives no rows.
    """
    found = docs.select(F.col(id_col), language_of(models, text_col).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), "found.score")


def held_out(id_col: str | Column, folds: int = 3) -> Column:
    """True for the fold of ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 1
