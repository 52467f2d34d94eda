"""Sales analyses beyond the ABC method: revenue over time, prices, returns, margins,
work orders, lifetime profiles and dead stock.

Inputs are the conformed ``sales`` and ``parts`` tables. Category and supplier compare as
exact stored text and NULL forms its own group. Joins to parts go through ``part_id``;
parts is a dimension, so Spark broadcasts it when it is small and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month(c: str = "sale_date"):
    return F.trunc(c, "month").alias("month")


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by their keys, for a following aggregate with nearly as many groups as rows.

    Summed up before the shuffle, such rows would fill the memory of the tasks that read them. There are
    as many tasks as the session has shuffle partitions: adaptive execution would make a few large ones.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def monthly_part_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("part_id", _month()).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("revenue"),
        F.count(F.lit(1)).alias("sale_lines"),
    )


def monthly_category_revenue(sales: DataFrame, parts: DataFrame) -> DataFrame:
    """Per category and month. Distinct parts are counted after a (category, month, part)
    pre-aggregate, so the hot part contributes one row per month to the final count."""
    per_part = (
        sales.groupBy("part_id", _month())
        .agg(
            F.sum("line_total").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.count(F.lit(1)).alias("sale_lines"),
        )
        .join(parts.select("part_id", "category"), "part_id", "left")
    )
    return per_part.groupBy("category", "month").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("quantity").cast("decimal(22,2)").alias("quantity"),
        F.sum("sale_lines").alias("sale_lines"),
        F.count(F.lit(1)).alias("parts"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Shop-wide figures per sale date; distinct counts come from per-date pre-aggregates."""
    lines = dealt_by(sales.select("sale_date", "part_id", "line_total", "quantity"), "sale_date", "part_id")
    per_part = lines.groupBy("sale_date", "part_id").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("sale_lines"),
    )
    totals = per_part.groupBy("sale_date").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("quantity").cast("decimal(22,2)").alias("quantity"),
        F.sum("sale_lines").alias("sale_lines"),
        F.count(F.lit(1)).alias("parts"),
    )
    ordered = sales.where(F.col("order_ref").isNotNull()).select("sale_date", "order_ref")
    orders = (
        dealt_by(ordered, "sale_date", "order_ref")
        .distinct()
        .groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("work_orders"))
    )
    return totals.join(orders, "sale_date", "left").select(
        "sale_date", "revenue", "quantity", "sale_lines", "parts",
        F.coalesce("work_orders", F.lit(0)).alias("work_orders"),
    )


def price_history_monthly(sales: DataFrame) -> DataFrame:
    grouped = sales.groupBy("part_id", _month()).agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.sum("line_total").alias("_v"),
        F.sum("quantity").alias("_q"),
        F.count(F.lit(1)).alias("sale_lines"),
    )
    return grouped.select(
        "part_id", "month", "min_price", "max_price",
        F.when(F.col("_q") != 0, F.col("_v").cast("double") / F.col("_q").cast("double")).alias("avg_price"),
        "sale_lines",
    )


def returns_by_part(sales: DataFrame) -> DataFrame:
    """Returned quantity and value per part (negative-quantity sales) and the return rate."""
    ret = F.col("quantity") < 0
    grouped = sales.groupBy("part_id").agg(
        F.count_if(ret).alias("return_lines"),
        (-F.sum(F.when(ret, F.col("quantity")))).alias("returned_quantity"),
        (-F.sum(F.when(ret, F.col("line_total")))).alias("returned_value"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).alias("sold_quantity"),
    )
    return grouped.where(F.col("return_lines") > 0).select(
        "part_id",
        "return_lines",
        F.col("returned_quantity").cast("decimal(22,2)").alias("returned_quantity"),
        F.col("returned_value").cast("decimal(22,2)").alias("returned_value"),
        F.col("sold_quantity").cast("decimal(22,2)").alias("sold_quantity"),
        F.when(
            F.col("sold_quantity") != 0,
            F.col("returned_quantity").cast("double") / F.col("sold_quantity").cast("double"),
        ).alias("return_rate"),
    )


def part_margin(totals: DataFrame, parts: DataFrame) -> DataFrame:
    """Gross margin per part from its window totals and its current unit cost."""
    joined = totals.join(parts.select("part_id", "unit_cost"), "part_id", "left")
    cost = (F.col("total_quantity") * F.col("unit_cost")).cast("decimal(22,2)")
    margin = (F.col("total_value") - F.col("cost_value")).cast("decimal(22,2)")
    out = joined.withColumn("cost_value", cost).withColumn("margin", margin)
    return out.select(
        "part_id", "total_quantity", "total_value", "cost_value", "margin",
        F.when(
            F.col("total_value") != 0,
            F.col("margin").cast("double") / F.col("total_value").cast("double") * F.lit(100.0),
        ).alias("margin_pct"),
    )


def below_cost_sales(sales: DataFrame, parts: DataFrame) -> DataFrame:
    """Sale lines priced below the part's unit cost, with the exact shortfall."""
    joined = sales.join(parts.select("part_id", "unit_cost"), "part_id")
    below = joined.where(F.col("unit_cost").isNotNull() & (F.col("unit_price") < F.col("unit_cost")))
    return below.select(
        "sale_id", "batch_id", "line_no", "part_id", "sale_date", "quantity", "unit_price", "unit_cost",
        ((F.col("unit_cost") - F.col("unit_price")) * F.col("quantity")).cast("decimal(22,2)").alias("shortfall"),
    )


def work_order_summary(sales: DataFrame) -> DataFrame:
    """One row per work order; distinct parts come from an (order, part) pre-aggregate.

    A part is seldom on an order twice, so lines are not summed up before the shuffle, which would
    hold nearly all of them in memory. One shuffle by order serves both aggregates.
    """
    ordered = sales.where(F.col("order_ref").isNotNull()).repartition("order_ref")
    per_part = ordered.groupBy("order_ref", "part_id").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("revenue"),
    )
    return per_part.groupBy("order_ref").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("parts"),
        F.sum("quantity").cast("decimal(22,2)").alias("quantity"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


def part_sales_summary(sales: DataFrame) -> DataFrame:
    """Lifetime profile per part; sale days come from a (part, day) pre-aggregate."""
    per_day = sales.groupBy("part_id", "sale_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("line_total").alias("v")
    )
    return per_day.groupBy("part_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.sum("n").alias("sale_lines"),
        F.count(F.lit(1)).alias("sale_days"),
        F.sum("q").cast("decimal(22,2)").alias("total_quantity"),
        F.sum("v").cast("decimal(22,2)").alias("total_value"),
    )


def days_since_last_sale(sales: DataFrame, parts: DataFrame, as_of: dt.date) -> DataFrame:
    """Every part: its last sale on or before ``as_of`` and how many days ago that was."""
    last = sales.where(F.col("sale_date") <= F.lit(as_of)).groupBy("part_id").agg(
        F.max("sale_date").alias("last_sale_date")
    )
    return parts.select("part_id").join(last, "part_id", "left").select(
        "part_id", "last_sale_date", F.datediff(F.lit(as_of), "last_sale_date").alias("days_since")
    )


def dead_stock_parts(sales: DataFrame, parts: DataFrame, cutoff: dt.date) -> DataFrame:
    """Active parts with no sale on or after ``cutoff``, with their last earlier sale."""
    last = sales.groupBy("part_id").agg(F.max("sale_date").alias("last_sale_date"))
    active = parts.where(F.col("active")).select("part_id", "part_code", "description")
    sold_lately = F.coalesce(F.col("last_sale_date") >= F.lit(cutoff), F.lit(False))
    return active.join(last, "part_id", "left").where(~sold_lately).select(
        "part_id", "part_code", "description", "last_sale_date"
    )


def top_parts_by_quantity(totals: DataFrame, parts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` parts with the most units, ties by part_id; a top-k, not a global sort."""
    top = totals.orderBy(F.col("total_quantity").desc(), F.col("part_id").asc()).limit(n)
    ranked = top.withColumn(
        "position",
        F.row_number().over(Window.orderBy(F.col("total_quantity").desc(), F.col("part_id").asc())).cast("int"),
    )
    return ranked.join(parts.select("part_id", "part_code", "description"), "part_id", "left").select(
        "position", "part_id", "part_code", "description", "total_quantity"
    )


def weekday_demand_profile(sales: DataFrame, parts: DataFrame) -> DataFrame:
    """Quantity, lines and revenue per category and ISO weekday (1 Monday … 7 Sunday)."""
    weekday = ((F.dayofweek("sale_date") + 5) % 7 + 1).alias("weekday")
    per_part = sales.groupBy("part_id", weekday).agg(
        F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n"), F.sum("line_total").alias("v")
    )
    joined = per_part.join(parts.select("part_id", "category"), "part_id", "left")
    return joined.groupBy("category", "weekday").agg(
        F.sum("q").cast("decimal(22,2)").alias("quantity"),
        F.sum("n").alias("sale_lines"),
        F.sum("v").cast("decimal(22,2)").alias("revenue"),
    ).select("category", F.col("weekday").cast("int"), "quantity", "sale_lines", "revenue")


def price_outliers(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Sale lines priced above ``factor`` times the part's lower median price.

    The lower median is the smallest price with at least half the part's sales at or
    below it. It is found from the per-(part, price) histogram, whose size is bounded by
    the distinct prices of a part, so even the hottest part's group stays small.
    """
    hist = sales.groupBy("part_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("part_id").orderBy("unit_price").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(
        "part_id", "unit_price",
        F.sum("n").over(w).alias("cum"),
        F.sum("n").over(Window.partitionBy("part_id")).alias("total"),
    )
    median = cum.where(F.col("cum") * 2 >= F.col("total")).groupBy("part_id").agg(
        F.min("unit_price").alias("median_price")
    )
    joined = sales.join(median, "part_id")
    flagged = joined.where(
        (F.col("median_price") > 0) & (F.col("unit_price") > F.col("median_price") * F.lit(factor))
    )
    return flagged.select(
        "sale_id", "batch_id", "line_no", "part_id", "unit_price", "median_price",
        (F.col("unit_price").cast("double") / F.col("median_price").cast("double")).alias("ratio"),
    )


#: Parts of a work order that are paired at once.
PAIRED_PARTS = 64


def co_sold_part_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of parts on at least ``min_orders`` common work orders, with the orders of each.

    A part on fewer orders can't reach that, so such parts are dropped before any are paired. A
    large order's parts are dealt into blocks and every two blocks are paired apart, so one
    order with very many parts is spread over many tasks.
    """
    used = dealt_by(sales.where(F.col("order_ref").isNotNull()).select("order_ref", "part_id"), "order_ref", "part_id").distinct()
    per_part = used.groupBy("part_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    kept = dealt_by(used.join(per_part.select("part_id"), "part_id", "left_semi"), "order_ref")
    sizes = kept.groupBy("order_ref").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1")
    blocks = F.ceil(F.col("parts") / PAIRED_PARTS).cast("int")
    dealt = kept.join(sizes.select("order_ref", blocks.alias("blocks")), "order_ref")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("part_id"), F.col("blocks")).cast("int")).select(
        "order_ref", "part_id", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    cells = dealt_by(dealt.drop("other"), "order_ref", "low", "high").groupBy("order_ref", "low", "high").agg(
        F.collect_list(F.struct("block", "part_id")).alias("parts")
    )
    pairs = cells.select("low", "high", "parts", F.explode("parts").alias("a")).select(
        F.col("a.part_id").alias("part_a"),
        F.explode(
            F.filter("parts", lambda b: (b["part_id"] > F.col("a.part_id")) & ((F.col("low") == F.col("high")) | (b["block"] != F.col("a.block"))))
        ).alias("b"),
    )
    counted = pairs.groupBy("part_a", F.col("b.part_id").alias("part_b")).agg(F.count(F.lit(1)).alias("orders"))
    alone = [per_part.select(F.col("part_id").alias(f"part_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab"]
    return counted.where(F.col("orders") >= min_orders).join(alone[0], "part_a").join(alone[1], "part_b").select(
        "part_a", "part_b", "orders", "orders_a", "orders_b"
    )
