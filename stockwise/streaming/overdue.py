"""Alerts for parts that stayed low for a whole lead time while nothing arrived.

Stock counts and deliveries are two streams that meet per part. A count at which a part becomes low
opens a wait until its lead time is over. A delivery in that time, or a count at which the part is no
longer low, ends it. Deliveries may come late and in any order, so Spark keeps the waits that are still
open and the days of all deliveries as state, and each change of a wait is written out; the last one
counts. Parts are dealt into groups that are followed together, because a call for each part costs far
more than its few events.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockwise.plans.storage import Warehouse
from stockwise.schemas import MONEY
from stockwise.streaming.alerts import STOCK_LEVELS

# These functions travel with the tasks, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPTS = "receipt_id bigint, codigo string, fornecedor string, pedido_em date, recebido_em date, quantidade double"
#: Groups that parts are dealt into. A checkpoint holds its state by group, so this number stays.
PART_GROUPS = 4096
CHANGES = "level_id bigint, part_code string, counted_on date, due_on date, on_hand double, is_open boolean"


def _events(counts: DataFrame, receipts: DataFrame, points: DataFrame, leads: DataFrame) -> DataFrame:
    """Counts of known parts and their deliveries in one form; deliveries have no ``level_id``."""
    low = F.col("saldo") <= F.col("reorder_point").cast("double")
    in_force = (F.col("of_part") == F.col("part_code")) & (F.col("data") >= F.col("first_day")) & (F.col("data") < F.col("end_day"))
    counted = counts.where("saldo IS NOT NULL").join(points, F.col("codigo") == F.col("part_code"))
    counted = counted.join(leads.withColumnRenamed("part_code", "of_part"), in_force, "left").select(
        "part_code", "level_id", F.col("data").alias("day"), F.date_add("data", F.coalesce("lead", "usual_lead")).alias("due_on"), "saldo", low.alias("low")
    )
    nothing = {"level_id": "bigint", "due_on": "date", "saldo": "double", "low": "boolean"}
    arrived = receipts.where("recebido_em IS NOT NULL").join(points.select("part_code"), F.col("codigo") == F.col("part_code"), "left_semi")
    arrived = arrived.select(F.col("codigo").alias("part_code"), F.col("recebido_em").alias("day"), *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()])
    return counted.unionByName(arrived)


def _follow_part(kept: tuple[bool, list, list], counts: list[tuple], delivered: set[int]) -> tuple[tuple, list[tuple]]:
    """What to keep of a part after its new counts and deliveries, and the last change of each wait."""
    was_low, waits, arrived = kept
    new = delivered.difference(arrived)
    changes = []

    def end(ended) -> list:
        changes.extend((*w, False) for w in waits if ended(w))
        return [w for w in waits if not ended(w)]

    waits = end(lambda w: any(w[1] < day <= w[2] for day in new))
    arrived = [*arrived, *sorted(new)]
    for level_id, day, due_on, saldo, low in sorted(counts):
        if not low:
            waits = end(lambda w: day <= w[2])
        elif not was_low:
            wait = [level_id, day, due_on, saldo]
            if not any(day < other <= due_on for other in arrived):
                waits.append(wait)
                changes.append((*wait, True))
        was_low = low
    # A wait that opens and ends in one batch is written once, as it is in the end.
    return (was_low, waits, arrived), list({c[0]: c for c in changes}.values())


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Open and end the waits of a group of parts; days are numbers in the state."""
    kept = json.loads(state.get[0]) if state.exists else {}
    events: dict[str, tuple[list, set]] = {}
    for rows in batches:
        columns = [rows[c] for c in ("part_code", "level_id", "day", "due_on", "saldo", "low")]
        for is_delivery, code, level_id, day, due_on, saldo, low in zip(rows["level_id"].isna(), *columns):
            counts, delivered = events.setdefault(code, ([], set()))
            if is_delivery:
                delivered.add(day.toordinal())
            else:
                counts.append((int(level_id), day.toordinal(), due_on.toordinal(), saldo, bool(low)))
    found = []
    for code, (counts, delivered) in events.items():
        kept[code], changes = _follow_part(kept.get(code, (False, [], [])), counts, delivered)
        found += [(c[0], code, dt.date.fromordinal(c[1]), dt.date.fromordinal(c[2]), c[3], c[4]) for c in changes]
    state.update((json.dumps(kept),))
    yield pd.DataFrame(found, columns=["level_id", "part_code", "counted_on", "due_on", "on_hand", "is_open"])


def overdue_until_drained(
    spark: SparkSession,
    counts_dir: str,
    receipts_dir: str,
    points: DataFrame,
    leads: DataFrame,
    as_of: dt.date,
    wh: Warehouse,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Process both folders, of which the counts arrive in order of ``level_id``; return the waits
    that were over before ``as_of`` without a delivery or a count that was no longer low.

    ``points`` has part_code, reorder_point and usual_lead; ``leads`` the quoted lead times (part_code,
    first_day, end_day, lead) that replace it from a day on, up to another. Both stay as they are while
    it runs. The checkpoint lives in the warehouse, so calling this again goes on where it stopped.
    """
    source = spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
    events = _events(source.schema(STOCK_LEVELS).parquet(counts_dir), source.schema(RECEIPTS).parquet(receipts_dir), points, leads)
    grouped = events.withColumn("part_group", F.pmod(F.xxhash64("part_code"), F.lit(PART_GROUPS))).groupBy("part_group")
    changes = grouped.applyInPandasWithState(_follow, CHANGES, "kept string", "update", GroupStateTimeout.NoTimeout)
    folder = f"{wh.root}/overdue"
    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(lambda rows, epoch: rows.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}"))
        .option("checkpointLocation", f"{wh.root}/_overdue_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"overdue deliveries failed: {query.exception()}")
    written = spark.read.schema(f"{CHANGES}, epoch bigint").parquet(folder)
    last = F.max(F.struct("epoch", "is_open", "part_code", "counted_on", "due_on", "on_hand")).alias("last")
    found = written.groupBy("level_id").agg(last).where(F.col("last.is_open") & (F.col("last.due_on") < F.lit(as_of)))
    return found.select("level_id", "last.part_code", "last.counted_on", "last.due_on", F.col("last.on_hand").cast(MONEY).alias("on_hand"))
