"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed shuffled order, repeated up to
``max_repeats`` times. A copy's virtual finish time is the words its source has served up to
and with it, divided by the source's target; half the document is taken off, so that a source
ends within half a document of its target. Taking copies in order of finish time serves
all sources in proportion to their targets; the mix ends where the total budget is used up.

Texts are read once, for their sizes. Running totals come from hash-range buckets with
offsets, so a source that holds a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
ORDER_BITS = 10
#: Finish times are cut into this many classes per unit of virtual time.
TIME_CLASSES = 1 << 14


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """source, source_size, target for rows of (source, size).

    Sources in code point order, NULL last, take ``weights`` in turn and share ``share`` of
    all sizes. No target exceeds ``max_repeats`` times its source's size; what is cut off
    goes to the others by weight. The work here is on one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    capped = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    # Sources reach their cap in order of cap / weight. The water level is the budget left
    # after the caps before a source, over the weights from it on, at the first source it leaves open.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    budget = F.sum("source_size").over(whole) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = capped.withColumn("level", level).withColumn("ratio", F.col("cap") / F.col("weight"))
    open_level = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(whole)
    target = F.least(F.col("cap"), F.coalesce(open_level * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights=WEIGHTS,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """One row per input row: ``id_col``, size, source_size, target, copies, taken.

    ``size`` counts words (runs without white space; NULL text: 0), ``copies`` says how often
    the mix takes the document (0 to ``max_repeats``), ``taken`` is ``copies * size``. The
    order within a source is a hash of the id, so reruns agree; repeated rows follow each
    other in it. NULL is a source of its own. Documents without words cost nothing and are
    taken as often as their place in the queue allows. An empty table gives no rows; other
    columns are ignored.
    """
    order_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)
    sizes = docs.select(
        F.col(id_col).alias("ident"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        order_key.alias("place"),
    ).withColumn("bucket", F.shiftright("place", 63 - ORDER_BITS)).checkpoint()

    targets = source_targets(sizes, weights, share, max_repeats)
    steps = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sizes.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .select("source", "bucket", F.coalesce(F.sum("bucket_size").over(steps), F.lit(0)).alias("before"))
    )
    start = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        F.col("o.source").alias("start_source"), F.col("o.bucket").alias("start_bucket"), "before", "source_size", "target"
    )
    within = Window.partitionBy("source", "bucket").orderBy("place", "ident", "size")
    queued = (
        sizes.withColumn("within", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .join(start, F.col("source").eqNullSafe(F.col("start_source")) & (F.col("bucket") == F.col("start_bucket")))
        .withColumn("served", F.col("before") + F.col("within"))
        .checkpoint()
    )

    def finish(repeat):
        """Virtual finish time of a copy; a source with no target never finishes."""
        words = F.col("served") - F.col("size") / 2 + repeat * F.col("source_size")
        return F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.lit(float("inf")))

    turns = queued.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).select(
        "size", F.struct(finish(F.col("repeat")).alias("time"), "place", "ident").alias("turn")
    )
    last_class = 4 * TIME_CLASSES
    in_class = turns.withColumn(
        "class", F.least(F.floor(F.col("turn.time") * TIME_CLASSES), F.lit(last_class)).cast("int")
    )
    budget = (sizes.agg(F.sum("size")).first()[0] or 0) * float(share)
    upto = Window.orderBy("class").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each class of finish times at most: find the class in which the budget ends.
    ending = (
        in_class.groupBy("class")
        .agg(F.sum("size").alias("class_size"))
        .withColumn("total", F.sum("class_size").over(upto))
        .filter(F.col("total") > budget)
        .orderBy("class")
        .first()
    )
    closing = None
    if ending is not None:
        left = budget - (ending["total"] - ending["class_size"])
        running = Window.partitionBy("class").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # The first copy that no longer fits ends the mix.
        closing = (
            in_class.filter(F.col("class") == ending["class"])
            .withColumn("running", F.sum("size").over(running))
            .filter(F.col("running") > left)
            .agg(F.min("turn").alias("turn"))
            .first()["turn"]
        )

    def is_taken(repeat: int):
        if closing is None:
            return F.lit(1)
        turn = F.struct(finish(F.lit(repeat)).alias("time"), "place", "ident")
        end = F.struct(*[F.lit(closing[k]).cast(t).alias(k) for k, t in closing_types.items()])
        return F.when(turn < end, 1).otherwise(0)

    closing_types = {"time": "double", "place": "bigint", "ident": docs.schema[id_col].dataType}
    copies = reduce(lambda a, b: a + b, [is_taken(r) for r in range(max_repeats)])
    return queued.withColumn("copies", copies).select(
        F.col("ident").alias(id_col),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).cast("bigint").alias("taken"),
    )
