"""Supplier lead-time notices: the current quote per part, its type-2 history, supplier
statistics, and the merge of notices into the parts dimension.

A notice delivered twice (same ``notice_id``) counts once. A notice is kept when its
``prazo_dias`` is not NULL and not negative (0 is valid), and applies to the part whose
code equals ``codigo`` exactly. The latest ``informed_at`` wins, ties by the highest
``notice_id``; ``max`` over a struct led by those two fields finds it in one hash
aggregate, so even a part with a third of all notices is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.schemas import PARTS_COLUMNS


def kept_notices(updates: DataFrame) -> DataFrame:
    """Distinct notices with a valid quoted lead time."""
    valid = F.col("prazo_dias").isNotNull() & (F.col("prazo_dias") >= 0)
    return updates.dropDuplicates(["notice_id"]).where(valid)


def applicable_notices(updates: DataFrame, parts: DataFrame) -> DataFrame:
    """Kept notices for known parts, with the part's code and id."""
    keys = parts.select("part_code", "part_id")
    return kept_notices(updates).join(keys, F.col("codigo") == F.col("part_code"), "inner")


def current_lead_times(updates: DataFrame, parts: DataFrame) -> DataFrame:
    """Per known part with a kept notice: the latest quote and how many notices it has."""
    latest = F.max(F.struct("informed_at", "notice_id", "prazo_dias", "fornecedor")).alias("latest")
    per_part = applicable_notices(updates, parts).groupBy("part_code").agg(latest, F.count(F.lit(1)).alias("notices"))
    return per_part.select(
        "part_code",
        F.col("latest.prazo_dias").cast("int").alias("lead_time_days"),
        F.col("latest.fornecedor").alias("supplier"),
        F.col("latest.informed_at").alias("informed_at"),
        F.col("latest.notice_id").alias("notice_id"),
        "notices",
    )


def lead_time_history(updates: DataFrame, parts: DataFrame) -> DataFrame:
    """Validity intervals of each part's quoted lead time, in time order (type 2).

    Notices sharing an ``informed_at`` collapse to the highest ``notice_id`` first (a hash
    aggregate). A notice repeating the lead time in force starts no interval; each
    interval ends where the next begins, the current one is open (NULL ``valid_to``).

    The time order is cut into monthly buckets per part, so a part with a huge share of
    all notices is still spread over many tasks. What crosses a bucket boundary — the
    lead time in force before a bucket, the next interval's start after it — comes from a
    per-(part, month) summary whose windows hold one row per month.
    """
    one_per_instant = (
        applicable_notices(updates, parts)
        .groupBy("part_code", "informed_at")
        .agg(F.max(F.struct("notice_id", "prazo_dias")).alias("n"))
        .select(
            "part_code",
            "informed_at",
            F.col("n.notice_id").alias("notice_id"),
            F.col("n.prazo_dias").alias("lead"),
            F.date_trunc("month", "informed_at").alias("bucket"),
        )
    )
    by_month = Window.partitionBy("part_code").orderBy("bucket")
    summary = one_per_instant.groupBy("part_code", "bucket").agg(
        F.max(F.struct("informed_at", "lead")).alias("last")
    ).select("part_code", "bucket", F.lag("last.lead").over(by_month).alias("_carried"))
    in_bucket = Window.partitionBy("part_code", "bucket").orderBy("informed_at")
    prev = F.coalesce(F.lag("lead").over(in_bucket), F.col("_carried"))
    starts = (
        one_per_instant.join(summary, ["part_code", "bucket"])
        .withColumn("_prev", prev)
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("lead")))
    )
    firsts = starts.groupBy("part_code", "bucket").agg(F.min("informed_at").alias("_first"))
    following = firsts.select(
        "part_code", "bucket", F.lead("_first").over(by_month).alias("_next_bucket_start")
    )
    return starts.join(following, ["part_code", "bucket"]).select(
        "part_code",
        F.col("informed_at").alias("valid_from"),
        F.coalesce(F.lead("informed_at").over(in_bucket), F.col("_next_bucket_start")).alias("valid_to"),
        F.col("lead").cast("int").alias("lead_time_days"),
        "notice_id",
    )


def supplier_lead_time_stats(updates: DataFrame) -> DataFrame:
    """Per supplier (NULL its own group): kept notices, codes, min/max/mean lead time."""
    return kept_notices(updates).groupBy("fornecedor").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct("codigo").alias("codes"),
        F.min("prazo_dias").cast("int").alias("min_days"),
        F.max("prazo_dias").cast("int").alias("max_days"),
        F.avg("prazo_dias").alias("mean_days"),
        F.max("informed_at").alias("last_informed_at"),
    )


def merge_lead_times(parts: DataFrame, updates: DataFrame) -> DataFrame:
    """The parts table with each part's lead time replaced by its latest kept notice.

    Parts without an applicable notice, and every other column, are unchanged;
    re-applying the same notices changes nothing.
    """
    current = current_lead_times(updates, parts).select("part_code", F.col("lead_time_days").alias("_quoted"))
    merged = parts.join(current, "part_code", "left")
    return merged.withColumn("lead_time_days", F.coalesce("_quoted", "lead_time_days").cast("int")).select(*PARTS_COLUMNS)
