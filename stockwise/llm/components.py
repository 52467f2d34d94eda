"""Connected components of a graph of links, for graphs that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink the neighbours ``b`` of each ``a`` to the smallest of ``a`` and its neighbours.

    ``larger_only`` moves the neighbours above ``a`` (a large star); otherwise ``links`` hold
    only smaller neighbours, and ``a`` itself moves with them (a small star).
    """
    lowest = links.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("lowest"))
    lowest = lowest.withColumn("lowest", F.least("centre", "lowest"))
    joined = links.join(lowest, F.col("a") == F.col("centre"))
    if larger_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct()
    own = lowest.select(F.col("centre").alias("a"), F.col("lowest").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("lowest").alias("b")).union(own).filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates large and small stars until nothing moves, which takes a number of rounds that
    grows with the logarithm of the graph's size. Links of a node to itself and links with
    NULL are ignored, so a node without others is missing from the result. Each round is
    checkpointed.
    """
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = current.filter("a > b").distinct().checkpoint()
    state = None
    while True:
        new = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if new == state:
            break
        state = new
        both = current.union(current.select("b", "a"))
        large = _towards_minimum(both, larger_only=True)
        current = _towards_minimum(large, larger_only=False).checkpoint()
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
