"""Stock on the shelf against demand: orders, tied-up money, stock-outs, supplier reliability.

A stock count holds until the part's next one. Counts without a balance are ignored, and of
counts on one day the last, by ``level_id``, is right. Codes match a part exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.numeric import sample_stddev_from_moments
from stockwise.operators.leadtime import applicable_notices
from stockwise.operators.sales import dealt_by


def stock_on(levels: DataFrame, as_of: dt.date) -> DataFrame:
    """(codigo, on_hand, pack_size, counted_on) by each code's last count on or before ``as_of``."""
    counted = levels.where(F.col("saldo").isNotNull() & (F.col("data") <= F.lit(as_of)))
    last = F.max(F.struct("data", "level_id", "saldo", "embalagem")).alias("last")
    pack = F.when(F.col("last.embalagem") >= 1, F.col("last.embalagem")).otherwise(1)
    return counted.groupBy("codigo").agg(last).select(
        "codigo",
        F.col("last.saldo").cast("decimal(12,2)").alias("on_hand"),
        pack.cast("int").alias("pack_size"),
        F.col("last.data").alias("counted_on"),
    )


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def reorder_suggestions(policy: DataFrame, parts: DataFrame, stock: DataFrame) -> DataFrame:
    """Parts below their reorder point, with the least whole packs that refill them to it.

    A part that was never counted has nothing on hand and comes in single units.
    """
    held = policy.select("part_id", "reorder_point").join(parts, "part_id").join(
        stock, F.col("part_code") == F.col("codigo"), "left"
    )
    held = held.withColumn("on_hand", F.coalesce("on_hand", F.lit(0).cast("decimal(12,2)"))).withColumn(
        "pack_size", F.coalesce("pack_size", F.lit(1))
    )
    missing = _cents(F.col("reorder_point") - F.col("on_hand"))
    pack = F.col("pack_size").cast("bigint") * 100
    packs = F.call_function("div", missing + pack - 1, pack)
    return held.where(F.col("on_hand") < F.col("reorder_point")).select(
        "part_code", "supplier", "reorder_point", "on_hand", "pack_size", (packs * F.col("pack_size")).alias("order_quantity")
    )


def capital_in_stock(policy_unrounded: DataFrame, parts: DataFrame, stock: DataFrame) -> DataFrame:
    """Parts with stock on hand: its value at cost, revenue class and days of cover.

    Parts without a policy row, which is dead stock, have neither class nor cover.
    """
    demand = policy_unrounded.select("part_id", "abc_class", "daily_mean")
    held = stock.where(F.col("on_hand") > 0).join(parts, F.col("part_code") == F.col("codigo"))
    cover = F.when(F.col("daily_mean") > 0, F.col("on_hand").cast("double") / F.col("daily_mean"))
    return held.join(demand, "part_id", "left").select(
        "part_code",
        "description",
        "on_hand",
        (F.col("on_hand") * F.col("unit_cost")).cast("decimal(22,2)").alias("stock_value"),
        "abc_class",
        cover.alias("days_of_cover"),
    )


def lost_demand_days(sales: DataFrame, parts: DataFrame, levels: DataFrame) -> DataFrame:
    """Per part sold: days out of stock, and its daily demand over the other days.

    A day is lost when the balance in force is 0 or less and nothing was sold. Such days are
    counted as the length of the stretches without stock less the days with sales in them, so
    no row per part and day is made.
    """
    span = sales.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).first()
    lo, hi = F.lit(span["lo"]).cast("date"), F.lit(span["hi"]).cast("date")
    days = F.datediff(hi, lo) + 1
    daily = sales.groupBy("part_id", F.col("sale_date").alias("day")).agg(F.sum("quantity").alias("quantity"))
    counts = levels.where(F.col("saldo").isNotNull() & (F.col("data") <= hi)).groupBy("codigo", "data").agg(
        F.max(F.struct("level_id", "saldo")).alias("last")
    )
    counts = counts.join(parts.select("part_id", "part_code"), F.col("codigo") == F.col("part_code"))
    next_count = F.lead("data").over(Window.partitionBy("part_id").orderBy("data"))
    nothing = F.lit(None)
    events = counts.select(
        "part_id", F.col("data").alias("day"), F.col("last.saldo").cast("double").alias("balance"),
        next_count.alias("next_count"), nothing.cast("decimal(22,2)").alias("quantity"),
    ).unionByName(
        daily.select(
            "part_id", "day", nothing.cast("double").alias("balance"), nothing.cast("date").alias("next_count"),
            F.col("quantity").cast("decimal(22,2)"),
        )
    )
    # Of one day the count comes first: it holds on that day already.
    in_order = Window.partitionBy("part_id").orderBy("day", F.col("balance").isNull())
    in_force = F.last("balance", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    states = events.withColumn("in_force", in_force)
    end = F.least(F.date_sub(F.col("next_count"), 1), hi)
    length = F.greatest(F.datediff(end, F.greatest("day", lo)) + 1, F.lit(0))
    empty = F.when(F.col("balance") <= 0, length).when(F.col("balance").isNull() & (F.col("in_force") <= 0), -1).otherwise(0)
    per_part = states.groupBy("part_id").agg(
        F.sum(empty).alias("stockout_days"),
        F.sum("quantity").alias("total"),
        F.sum(F.col("quantity") * F.col("quantity")).alias("squares"),
    ).where(F.col("total").isNotNull())
    stocked = (days - F.col("stockout_days")).cast("int")
    total = F.col("total").cast("double")
    return per_part.join(parts.select("part_id", "part_code"), "part_id").select(
        "part_code",
        days.cast("int").alias("calendar_days"),
        F.col("stockout_days").cast("int").alias("stockout_days"),
        (total / days).alias("daily_mean"),
        (total / stocked).alias("in_stock_mean"),
        sample_stddev_from_moments(stocked, F.col("total"), F.col("squares")).alias("in_stock_stddev"),
    )


def stockout_days(sales: DataFrame, parts: DataFrame, levels: DataFrame) -> DataFrame:
    """(part_id, day): the days that ``lost_demand_days`` counts for each part sold."""
    span = sales.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).first()
    lo, hi = F.lit(span["lo"]).cast("date"), F.lit(span["hi"]).cast("date")
    counts = levels.where(F.col("saldo").isNotNull() & (F.col("data") <= hi)).groupBy("codigo", "data").agg(
        F.max(F.struct("level_id", "saldo")).alias("last")
    )
    next_count = F.lead("data").over(Window.partitionBy("codigo").orderBy("data"))
    ends = F.least(F.date_sub(next_count, 1), hi)
    empty = counts.select("codigo", "last.saldo", F.greatest("data", lo).alias("start"), ends.alias("end")).where("saldo <= 0 AND start <= end")
    sold = sales.select("part_id", F.col("sale_date").alias("day")).distinct()
    known = parts.join(sold, "part_id", "left_semi").select("part_id", "part_code")
    days = empty.join(known, F.col("codigo") == F.col("part_code")).select("part_id", F.explode(F.sequence("start", "end")).alias("day"))
    return days.join(sold, ["part_id", "day"], "left_anti")


def substitute_sales(similar: DataFrame, daily: DataFrame, parts: DataFrame, levels: DataFrame) -> DataFrame:
    """Each pair of similar parts with what the second sold while the first was out of stock, and otherwise.

    ``daily`` has one row per part and day with a sale. Days without stock are brought down to a few
    stretches per part, so a pair is one row throughout, never one per day.
    """
    money = "decimal(22,2)"
    in_order = Window.partitionBy("part_id").orderBy("day")
    days = stockout_days(daily, parts, levels).withColumn("run", F.date_sub("day", F.row_number().over(in_order)))
    stretches = days.groupBy("part_id", "run").agg(F.min("day").alias("start"), F.max("day").alias("end"), F.count(F.lit(1)).alias("days"))
    out = stretches.groupBy("part_id").agg(
        F.sum("days").cast("int").alias("stockout_days"), F.collect_list(F.struct("start", "end")).alias("out")
    )
    sold = daily.groupBy("part_id").agg(
        F.sum("quantity").cast(money).alias("total"), F.collect_list(F.struct("sale_date", F.col("quantity").cast(money).alias("quantity"))).alias("sold")
    )
    first = parts.select("part_id", "part_code").join(out, "part_id", "left")
    second = parts.select("part_id", F.col("part_code").alias("substitute_code")).join(sold, "part_id", "left").withColumnRenamed("part_id", "other_id")
    while_out = F.filter("sold", lambda s: F.exists("out", lambda o: s["sale_date"].between(o["start"], o["end"])))
    during = F.aggregate(while_out, F.lit(0).cast(money), lambda total, s: (total + s["quantity"]).cast(money))
    found = similar.join(first, "part_id").join(second, "other_id").withColumn("sold_during", F.coalesce(during, F.lit(0).cast(money)))
    return found.select(
        "part_code",
        "substitute_code",
        "similarity",
        F.coalesce("stockout_days", F.lit(0)).alias("stockout_days"),
        "sold_during",
        (F.coalesce("total", F.lit(0)) - F.col("sold_during")).cast(money).alias("sold_otherwise"),
    )


def stock_age(stock: DataFrame, parts: DataFrame, receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """The receipts that the units on each shelf come from, first in, first out.

    What is left came last, so a receipt has units left if later ones don't fill the shelf. Whole
    months are summed up first: only months that reach the shelf are looked at receipt by receipt,
    each on its own. Units beyond all receipts have no receipt and no age.
    """
    held = stock.where("on_hand > 0").join(parts, F.col("part_code") == F.col("codigo")).select(
        "part_code", "supplier", "unit_cost", "on_hand", "counted_on"
    )
    arrived = receipts.dropDuplicates(["receipt_id"]).where("quantidade > 0").select(
        F.col("codigo").alias("part_code"), "receipt_id", F.col("fornecedor").alias("from_supplier"),
        F.col("recebido_em").alias("received_on"), F.col("quantidade").cast("decimal(12,2)").alias("units"),
        F.trunc("recebido_em", "month").alias("month"),
    )
    arrived = arrived.join(held, "part_code").where("received_on <= counted_on")
    later = Window.partitionBy("part_code").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = arrived.groupBy("part_code", "month").agg(F.sum("units").alias("month_units")).select(
        "part_code", "month", F.coalesce(F.sum("month_units").over(later), F.lit(0)).alias("later_units")
    )
    in_month = Window.partitionBy("part_code", "month").orderBy(F.desc("received_on"), F.desc("receipt_id"))
    since = F.coalesce(F.sum("units").over(in_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = arrived.join(months, ["part_code", "month"]).where("later_units < on_hand")
    left = reached.withColumn("quantity", F.least(F.col("units"), F.col("on_hand") - F.col("later_units") - since)).where("quantity > 0")
    known = left.select("part_code", "receipt_id", F.col("from_supplier").alias("supplier"), "received_on", "quantity", "unit_cost")
    total = arrived.groupBy("part_code").agg(F.sum("units").alias("total"))
    unknown = held.join(total, "part_code", "left").withColumn("quantity", F.col("on_hand") - F.coalesce("total", F.lit(0)))
    unknown = unknown.where("quantity > 0").select(
        "part_code", F.lit(None).cast("bigint").alias("receipt_id"), "supplier", F.lit(None).cast("date").alias("received_on"), "quantity", "unit_cost"
    )
    return known.unionByName(unknown).select(
        "part_code", "receipt_id", "supplier", "received_on",
        F.datediff(F.lit(as_of), "received_on").alias("age_days"),
        F.col("quantity").cast("decimal(12,2)").alias("quantity"),
        (F.col("quantity").cast("decimal(12,2)") * F.col("unit_cost")).cast("decimal(22,2)").alias("stock_value"),
    )


def stock_discrepancies(levels: DataFrame, receipts: DataFrame, sales: DataFrame, parts: DataFrame) -> DataFrame:
    """Counts that differ from the previous count plus receipts minus sales since then.

    Receipts, sales and counts are first brought down to one row per part and day; running totals
    over these days then give what moved between two counts.
    """
    money, nothing = "decimal(22,2)", F.lit(None)
    arrived = receipts.dropDuplicates(["receipt_id"]).select(
        F.col("codigo").alias("part_code"), F.col("recebido_em").alias("day"),
        F.col("quantidade").cast("decimal(12,2)").alias("received"), nothing.cast("decimal(12,2)").alias("sold"), nothing.alias("last"),
    )
    sold = sales.join(parts.select("part_id", "part_code"), "part_id").select(
        "part_code", F.col("sale_date").alias("day"), nothing.cast("decimal(12,2)").alias("received"), F.col("quantity").alias("sold"), nothing.alias("last")
    )
    counts = levels.where("saldo IS NOT NULL").select(
        F.col("codigo").alias("part_code"), F.col("data").alias("day"), *[nothing.cast("decimal(12,2)").alias(c) for c in ("received", "sold")],
        F.struct("level_id", F.col("saldo").cast("decimal(12,2)").alias("counted")).alias("last"),
    )
    moves = dealt_by(counts.union(arrived).union(sold).where("day IS NOT NULL"), "part_code", "day")
    days = moves.groupBy("part_code", "day").agg(
        F.sum("received").alias("received"), F.sum("sold").alias("sold"), F.max("last").alias("last")
    )
    by_day = Window.partitionBy("part_code").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.coalesce(F.sum(c).over(upto), F.lit(0)).cast(money).alias(c) for c in ("received", "sold")]
    counted = days.select("part_code", "day", F.col("last.counted").alias("counted"), *totals).where("counted IS NOT NULL")
    previous = [F.lag(c).over(by_day).alias(f"previous_{c}") for c in ("day", "counted", "received", "sold")]
    between = counted.select("*", *previous).where("previous_day IS NOT NULL").select(
        "part_code", F.col("day").alias("counted_on"), F.col("previous_day").alias("previous_on"), "counted", "previous_counted",
        *[(F.col(c) - F.col(f"previous_{c}")).cast(money).alias(c) for c in ("received", "sold")],
    )
    compared = between.withColumn("expected", (F.col("previous_counted") + F.col("received") - F.col("sold")).cast(money))
    compared = compared.withColumn("difference", (F.col("counted") - F.col("expected")).cast(money)).where("difference != 0")
    return compared.join(parts.select("part_code", "unit_cost"), "part_code").select(
        "part_code", "counted_on", "previous_on", "received", "sold", "expected", "counted", "difference",
        (F.col("difference") * F.col("unit_cost")).cast(money).alias("difference_value"),
    )


def slow_moving_returns(capital: DataFrame, aged: DataFrame, parts: DataFrame, terms: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Units of slow parts that their suppliers take back on a day, and what they pay for them.

    Slow parts have more than ``days`` days of cover, or no demand at all. A supplier's last terms up
    to the day hold; units of unknown age go back only where there is no limit of days.
    """
    last = F.max(F.struct("vigente_desde", "term_id", "devolucao", "devolucao_dias", "devolucao_pct")).alias("last")
    takes_back = terms.where(F.col("vigente_desde") <= F.lit(as_of)).groupBy(F.col("fornecedor").alias("supplier")).agg(last).where("last.devolucao = 'S'")
    slow = capital.where(F.col("days_of_cover").isNull() | (F.col("days_of_cover") > days)).select("part_code", "days_of_cover")
    limit = F.col("last.devolucao_dias")
    units = aged.join(slow, "part_code").join(takes_back, "supplier").where(limit.isNull() | (limit >= F.col("age_days")))
    grouped = units.groupBy("part_code", "supplier").agg(
        F.first("days_of_cover").alias("days_of_cover"), F.sum("quantity").alias("units"), F.first("last.devolucao_pct").alias("pct")
    )
    value = F.col("units") * F.col("unit_cost")
    refund = value * F.coalesce("pct", F.lit(100)) / 100
    return grouped.join(parts.select("part_code", "unit_cost"), "part_code").select(
        "part_code", "supplier", "days_of_cover", F.col("units").cast("decimal(12,2)").alias("quantity"),
        value.cast("decimal(22,2)").alias("stock_value"), refund.cast("decimal(22,2)").alias("refund_value"),
    )


def reorder_point_coverage(policy: DataFrame, sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How often the reorder point covered the demand of a whole lead time in later sales.

    ``policy`` has part_code, part_id, lead_time_days (at least 1) and reorder_point. Each
    run of lead-time days from ``first`` to ``last`` is a trial. A day's sales count in the
    trials that start up to a lead time earlier, so the demand of a trial changes only at a
    few starts; the days between them are counted, not made.
    """
    lead = F.col("lead_time_days")
    final_start = F.date_sub(F.lit(last), lead - 1)
    sold = sales.where(F.col("sale_date").between(first, last)).groupBy("part_id", "sale_date").agg(
        F.sum("quantity").cast("decimal(22,2)").alias("quantity")
    )
    joined = sold.join(policy.select("part_id", "lead_time_days"), "part_id")
    enters = F.struct(
        F.greatest(F.date_sub("sale_date", lead - 1), F.lit(first)).alias("start"), F.col("quantity").alias("change")
    )
    leaves = F.struct(F.date_add("sale_date", 1).alias("start"), (-F.col("quantity")).alias("change"))
    zero = F.lit(0).cast("decimal(22,2)").alias("change")
    changes = joined.select("part_id", F.inline(F.array(enters, leaves))).unionByName(
        policy.select("part_id", F.lit(first).alias("start"), zero)
    )
    in_order = Window.partitionBy("part_id").orderBy("start")
    steps = changes.groupBy("part_id", "start").agg(F.sum("change").alias("change")).select(
        "part_id",
        "start",
        F.sum("change").over(in_order).alias("demand"),
        F.lead("start").over(in_order).alias("next_start"),
    )
    end = F.least(F.date_sub("next_start", 1), final_start)
    length = F.greatest(F.datediff(end, "start") + 1, F.lit(0)).cast("bigint")
    trials = F.greatest(F.datediff(final_start, F.lit(first)) + 1, F.lit(0)).cast("bigint")
    counted = steps.join(policy, "part_id").groupBy("part_code", "lead_time_days", "reorder_point").agg(
        F.sum(F.when(F.col("demand") <= F.col("reorder_point"), length).otherwise(0)).alias("covered")
    )
    return counted.withColumn("trials", trials).select(
        "part_code", "lead_time_days", "reorder_point", "trials", "covered",
        F.when(F.col("trials") > 0, F.col("covered") / F.col("trials")).alias("service_level"),
    )


def supplier_reliability(receipts: DataFrame, notices: DataFrame, parts: DataFrame) -> DataFrame:
    """Observed delivery times per supplier beside those quoted when the parts were ordered.

    A receipt's quote is the part's last notice up to the start of its order day. It is looked up
    once per part and order day, among the last notices of each day, so no task gets more rows of
    a part than there are days.
    """
    kept = receipts.dropDuplicates(["receipt_id"]).where(F.col("recebido_em") >= F.col("pedido_em"))
    ordered = kept.select("codigo", F.col("pedido_em").alias("day")).distinct()
    # The first day whose start isn't before the notice.
    holds_from = F.date_add(F.to_date(F.col("informed_at") - F.expr("INTERVAL 1 MICROSECOND")), 1)
    quotes = applicable_notices(notices, parts).groupBy("codigo", holds_from.alias("day")).agg(
        F.max(F.struct("informed_at", "notice_id", "prazo_dias")).alias("last")
    )
    in_order = Window.partitionBy("codigo").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = ordered.join(quotes, ["codigo", "day"], "full").select(
        "codigo", F.col("day").alias("pedido_em"), F.last("last.prazo_dias", ignorenulls=True).over(in_order).cast("int").alias("quoted")
    )
    observed = F.datediff("recebido_em", "pedido_em").alias("observed")
    rows = kept.select("codigo", "pedido_em", "fornecedor", observed).join(days, ["codigo", "pedido_em"], "left")
    with_quote = F.col("quoted").isNotNull()
    late = F.when(with_quote, (F.col("observed") > F.col("quoted")).cast("double"))
    per_supplier = rows.groupBy("fornecedor").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("observed").alias("observed_mean_days"),
        F.coalesce(F.stddev_samp("observed"), F.lit(0.0)).alias("observed_stddev_days"),
        F.sum("observed").alias("days"),
        F.count("quoted").alias("quoted_receipts"),
        F.avg("quoted").alias("quoted_mean_days"),
        F.avg(F.col("observed") - F.col("quoted")).alias("mean_delay_days"),
        F.avg(late).alias("late_share"),
    )
    # Rounded on whole numbers, halves up.
    measured = F.call_function("div", 2 * F.col("days") + F.col("receipts"), 2 * F.col("receipts")).cast("int")
    return per_supplier.select(
        "fornecedor", "receipts", "observed_mean_days", "observed_stddev_days", measured.alias("measured_lead_time_days"),
        "quoted_receipts", "quoted_mean_days", "mean_delay_days", "late_share",
    )
