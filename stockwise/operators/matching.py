"""Finding codes and descriptions that nearly agree, by equality joins on what they must share."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.operators.quality import unmatched_sales


def _shortened(text: Column) -> Column:
    """The text as it is (place 0), and without each of its characters."""
    return F.transform(
        F.sequence(F.lit(0), F.char_length(text)),
        lambda i: F.struct(
            i.alias("place"),
            F.when(i == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))).alias("rest"),
            F.when(i > 0, F.substring(text, i, F.lit(1))).alias("left_out"),
        ),
    )


def code_typo_matches(lines: DataFrame, part_export: DataFrame) -> DataFrame:
    """Unmatched codes one typing error away from a part code, with their lines.

    An error is a character inserted, left out or replaced, or two neighbours swapped. Two codes
    with one error between them become equal when at most one character is taken out of each,
    so shortened codes are joined, and where the characters stood tells the error. There are many
    more of these than codes, so both sides are shuffled; Spark would judge them by the size of the codes
    and send all of them to every task.
    """
    typed = unmatched_sales(lines, part_export).where(F.col("codigo_peca").isNotNull())
    codes = part_export.select(F.col("codigo").alias("part_code")).where("part_code IS NOT NULL").distinct()
    typed = typed.select("codigo_peca", "lines", F.inline(_shortened(F.col("codigo_peca"))))
    codes = codes.select("part_code", F.inline(_shortened(F.col("part_code")))).select(
        "part_code", F.col("rest").alias("code_rest"), F.col("place").alias("code_place"), F.col("left_out").alias("code_left_out")
    )
    place, code_place = F.col("place"), F.col("code_place")
    inserted_or_left_out = (place == 0) != (code_place == 0)
    swapped = (F.abs(place - code_place) == 1) & (F.col("left_out") == F.col("code_left_out"))
    one_error = inserted_or_left_out | (place == code_place) | swapped
    found = typed.join(codes.hint("merge"), (F.col("rest") == F.col("code_rest")) & one_error)
    return found.select("codigo_peca", "part_code", "lines").distinct()


def _composed(text: Column) -> Column:
    """Letters and their accents as single characters, which Spark has no function for."""

    @F.pandas_udf("string")
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return compose(text)


def description_words(description: Column) -> Column:
    """The distinct words of a description in upper case and composed form, in order."""
    words = F.split(_composed(F.upper(description)), r"(?U)\s+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def similar_descriptions(parts: DataFrame, percent: int = 85) -> DataFrame:
    """(part_id, other_id, similarity): ordered pairs of parts whose words are nearly the same.

    The similarity is the shared words over the words that either part has, and at least
    ``percent`` %. Parts with the same words are one row of the search. Two similar sets share one
    of their rarest words: no more of those than the sets may differ in, and one. Only sets that do are
    compared, so frequent words bring nobody together.
    """
    described = parts.select("part_id", description_words(F.col("description")).alias("words")).where(F.size("words") > 0)
    described = described.withColumn("same", F.sha2(F.array_join("words", " "), 256)).checkpoint()
    sets = described.groupBy("same").agg(F.first("words").alias("words"))
    word = sets.select("same", F.explode("words").alias("word"))
    rarity = word.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ordered = word.join(rarity, "word").groupBy("same").agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("by_rarity"))
    # A set of n words shares at least percent % of them with any similar one.
    size = F.size("by_rarity")
    leading = size - F.ceil(size * percent / 100) + 1
    ranked = ordered.withColumn("words", F.col("by_rarity.word")).checkpoint()
    keys = ranked.select("same", "words", F.explode(F.slice("words", F.lit(1), leading.cast("int"))).alias("word"))
    others = keys.select(F.col("same").alias("other"), F.col("words").alias("other_words"), "word")
    close = (F.col("same") < F.col("other")) & (
        F.least(F.size("words"), F.size("other_words")) * 100 >= F.greatest(F.size("words"), F.size("other_words")) * percent
    )
    shared = F.size(F.array_intersect("words", "other_words"))
    either = F.size("words") + F.size("other_words") - shared
    pairs = keys.join(others, "word").where(close).select("same", "other", shared.alias("shared"), either.alias("either"))
    pairs = pairs.where(F.col("shared") * 100 >= F.col("either") * percent).distinct()
    both_ways = F.array(F.struct("same", "other"), F.struct(F.col("other").alias("same"), F.col("same").alias("other")))
    links = pairs.select((F.col("shared") / F.col("either")).alias("similarity"), F.inline(both_ways))
    links = links.unionByName(sets.select(F.lit(1.0).alias("similarity"), "same", F.col("same").alias("other")))
    member = described.select("part_id", "same")
    twin = described.select(F.col("part_id").alias("other_id"), F.col("same").alias("other"))
    return member.join(links, "same").join(twin, "other").where("part_id != other_id").select("part_id", "other_id", "similarity")
