"""Choosing which orders to place when the money for the day is short.

Orders are taken in order of priority, and each one that the money left can pay is placed. That depends
on all orders before it, yet no task walks through them all. As long as everything affordable
fits together, a stretch of orders is settled by one comparison with the money at its start. Spark sums up
blocks of orders to find the first block in which the money runs short; only that block is walked
through, and each order there that no longer fits starts a new stretch.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Orders that are walked through at once.
BLOCK = 20_000


def ranked_by(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from 1 in an order of them all; each task numbers one stretch of it."""
    ranged = df.repartitionByRange(*order).withColumn("_stretch", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_rows"))
    shifts = counts.select("_stretch", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    number = F.col("_shift") + F.row_number().over(Window.partitionBy("_stretch").orderBy(*order))
    return ranged.join(F.broadcast(shifts), "_stretch").withColumn(name, number).drop("_stretch", "_shift")


def minimum_orders(terms: DataFrame, as_of: dt.date) -> dict[str, int]:
    """The least value of one order, in cents, of each supplier that asks for one on a day."""
    last = F.max(F.struct("vigente_desde", "term_id", "pedido_minimo")).alias("last")
    in_force = terms.where(F.col("vigente_desde") <= F.lit(as_of)).groupBy("fornecedor").agg(last)
    rows = in_force.where(F.col("last.pedido_minimo") > 0).select("fornecedor", F.round(F.col("last.pedido_minimo") * 100).cast("bigint"))
    return dict(map(tuple, rows.collect()))


@dataclass
class Choice:
    """The stretches: where each starts and the money left there; and the suppliers left out.

    An order is placed if its supplier isn't left out and it costs no more than that money.
    """

    starts: list[int] = field(default_factory=list)
    money: list[int] = field(default_factory=list)
    left_out: list[str] = field(default_factory=list)

    def open_orders(self, orders: DataFrame) -> DataFrame:
        known = orders.where("cents IS NOT NULL")
        return known.where(F.col("supplier").isNull() | ~F.col("supplier").isin(self.left_out)) if self.left_out else known

    def is_placed(self) -> Column:
        stretch = F.size(F.filter(F.lit(self.starts), lambda s: s <= F.col("priority")))
        allowed = F.lit(True) if not self.left_out else F.coalesce(~F.col("supplier").isin(self.left_out), F.lit(True))
        return allowed & F.coalesce(F.col("cents") <= F.element_at(F.lit(self.money), stretch), F.lit(False))

    def spend(self, orders: DataFrame, start: int, money: int) -> None:
        """Settle all orders from ``start`` on with the money left there."""
        while True:
            self.starts.append(start)
            self.money.append(money)
            affordable = self.open_orders(orders).where((F.col("priority") >= start) & (F.col("cents") <= money))
            block = F.floor(F.col("priority") / BLOCK).alias("block")
            for number, total in sorted(map(tuple, affordable.groupBy(block).agg(F.sum("cents")).collect())):
                if total > money:
                    break
                money -= total
            else:
                return
            inside = affordable.where(F.floor(F.col("priority") / BLOCK) == number).select("priority", "cents")
            for priority, cents in sorted(map(tuple, inside.collect())):
                if cents <= money:
                    money -= cents
                elif cents <= self.money[-1]:
                    self.starts.append(priority)
                    self.money.append(money)
            start = (number + 1) * BLOCK


def choose_orders(orders: DataFrame, minimums: dict[str, int], budget: int) -> DataFrame:
    """Add ``placed`` to orders with priority, supplier and cents (NULL: never placed).

    A supplier whose placed orders are worth less than its minimum is left out, and the choice is
    made again without it; of several, the one whose first placed order comes last. Nothing before
    that order changes, so the choice goes on from its stretch.
    """
    choice = Choice()
    choice.spend(orders, 0, budget)
    while minimums:
        placed = orders.where(choice.is_placed() & F.col("supplier").isin(list(minimums)))
        per_supplier = placed.groupBy("supplier").agg(F.min("priority").alias("first"), F.sum("cents").alias("total")).collect()
        short = [(r["first"], r["supplier"]) for r in per_supplier if r["total"] < minimums[r["supplier"]]]
        if not short:
            break
        first, supplier = max(short)
        choice.left_out.append(supplier)
        stretch = bisect_right(choice.starts, first) - 1
        start, money = choice.starts[stretch], choice.money[stretch]
        del choice.starts[stretch:], choice.money[stretch:]
        choice.spend(orders, start, money)
    return orders.withColumn("placed", choice.is_placed())
