"""What a part's daily quantities tell beyond mean and deviation: the distribution of its demand
over a lead time, and the date on which its level changed most.

Spark sums sales up to one number per part and day on which it sold. What then remains of a part has
at most one entry per day of the calendar, and is worked out in whole hundredths of a unit.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.sales import dealt_by

# These functions travel with the tasks, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Longest table of all totals that is filled; totals spread wider are kept as a list.
TABLE = 1 << 21
#: Most pairs of totals that are added up at once when a list is extended.
PAIRS = 1 << 22
#: Totals that are worked out at once when there are too many for a table or a list.
STRETCH = 1 << 20
#: Chances that a list of totals may lose altogether each time it is extended.
NEGLIGIBLE = 1e-14


def daily_hundredths(sales: DataFrame, part: str = "part_id") -> DataFrame:
    """(part, day, hundredths): summed quantities of the days with a sale."""
    hundredths = (F.col("quantity") * 100).cast("bigint")
    return sales.groupBy(part, F.col("sale_date").alias("day")).agg(F.sum(hundredths).alias("hundredths"))


def _sums(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Totals and their chances for a draw from each of two lists."""
    totals, place = np.unique(np.add.outer(a[0], b[0]).ravel(), return_inverse=True)
    chances = np.bincount(place, np.multiply.outer(a[1], b[1]).ravel())
    order = np.argsort(chances)
    kept = np.sort(order[np.cumsum(chances[order]) > NEGLIGIBLE])
    return totals[kept], chances[kept]


def total_of_days(quantities: np.ndarray, chances: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Every total of ``days`` independent draws, in order, with its chance."""
    low = int(quantities.min())
    step = math.gcd(*(quantities - low).tolist()) or 1
    width = int(quantities.max() - low) // step * days + 1
    if width <= TABLE:
        one = np.zeros(width)
        one[(quantities - low) // step] = chances
        # A transform turns the sum of draws into a power.
        size = 1 << (2 * width - 1).bit_length() - 1
        table = np.fft.irfft(np.fft.rfft(one, size) ** days, size)[:width]
        return low * days + step * np.arange(width), np.maximum(table, 0.0)
    total, doubled = None, (quantities, chances)
    while days:
        if days & 1:
            total = doubled if total is None else _sums(total, doubled)
        days >>= 1
        if days:
            doubled = _sums(doubled, doubled)
    return total


def _wide_coverage(quantities: np.ndarray, chances: np.ndarray, days: int, limit: float | None, target: float) -> tuple[float | None, int]:
    """``coverage_of_days`` for any number of totals, in the memory of a few stretches of them.

    The transform of all totals is taken a stretch of frequencies at a time. A first pass gives the
    chance of every stretch of totals, a second the single totals of the two stretches asked for.
    """
    low = int(quantities.min())
    step = math.gcd(*(quantities - low).tolist()) or 1
    places = [int(q) // step for q in quantities - low]
    last = max(places) * days
    stretches = last // STRETCH + 1
    size = stretches * STRETCH
    spots, within = np.array([p % STRETCH for p in places]), np.arange(STRETCH)

    def frequencies() -> Iterator[np.ndarray]:
        # The other half mirrors these, as chances are real numbers.
        for r in range(stretches // 2 + 1):
            turned = chances * np.exp(-2j * np.pi * np.array([p * r % size / size for p in places]))
            one = np.bincount(spots, turned.real, STRETCH) + 1j * np.bincount(spots, turned.imag, STRETCH)
            yield np.fft.ifft(np.fft.fft(one) ** days) * np.exp(2j * np.pi * (within * r / size))

    upto = np.cumsum(np.fft.irfft([f.sum() for f in frequencies()], stretches)) if stretches > 1 else np.ones(1)
    top = min(int(np.searchsorted(upto, target)), stretches - 1)
    place = None if limit is None else math.floor((limit - low * days) / step)
    inside = place is not None and 0 <= place < last
    single = {n: np.zeros(STRETCH) for n in {top, place // STRETCH if inside else top}}
    for r, found in enumerate(frequencies()):
        mirrored = 1 if r in (0, stretches / 2) else 2
        for n, table in single.items():
            table += mirrored / stretches * (found * np.exp(2j * np.pi * (n * r % stretches / stretches))).real
    sums = {n: np.cumsum(table) + (upto[n - 1] if n else 0.0) for n, table in single.items()}
    exact = low * days + step * min(top * STRETCH + int(np.searchsorted(sums[top], target)), last)
    if inside:
        return min(1.0, max(0.0, float(sums[place // STRETCH][place % STRETCH]))), exact
    return None if place is None else float(place >= last), exact


def coverage_of_days(quantities: np.ndarray, chances: np.ndarray, days: int, limit: float | None, target: float) -> tuple[float | None, int]:
    """The chance that ``days`` independent draws add up to ``limit`` at most, and the least total
    that they don't exceed with a chance of ``target``."""
    half = (days + 1) // 2
    wide = int(quantities.max() - quantities.min()) // (math.gcd(*(quantities - quantities.min()).tolist()) or 1) * days >= TABLE
    if wide and math.comb(len(quantities) + half - 1, half) ** 2 > PAIRS:
        return _wide_coverage(quantities, chances, days, limit, target)
    totals, chances = total_of_days(quantities, chances, days)
    upto = np.cumsum(chances)
    exact = int(totals[min(int(np.searchsorted(upto, target)), len(totals) - 1)])
    if limit is None:
        return None, exact
    below = int(np.searchsorted(totals, limit, side="right"))
    return min(1.0, float(upto[below - 1])) if below else 0.0, exact


def lead_time_demand(points: DataFrame, sales: DataFrame, service: float = 0.95) -> DataFrame:
    """How well each reorder point covers the demand of a lead time, and the least one that does.

    ``points`` has part_id, part_code, lead_time_days (at least 1) and reorder_point. Every day of the
    lead time draws one of the calendar's daily quantities of the part, days without a sale among
    them, so no shape of the demand is assumed.
    """
    days = sales.agg(F.datediff(F.max("sale_date"), F.min("sale_date")) + 1).first()[0] or 1
    counted = daily_hundredths(sales).groupBy("part_id", "hundredths").agg(F.count(F.lit(1)).alias("days"))
    histogram = counted.groupBy("part_id").agg(F.collect_list(F.struct("hundredths", "days")).alias("sold"))

    @F.pandas_udf("coverage double, exact bigint")
    def cover(sold: pd.Series, on_days: pd.Series, lead: pd.Series, point: pd.Series) -> pd.DataFrame:
        rows = []
        for hundredths, counts, length, limit in zip(sold, on_days, lead, point):
            quantities, place = np.unique(np.append(hundredths, 0), return_inverse=True)
            chances = np.bincount(place, np.append(counts, days - counts.sum())) / days
            drawn = chances > 0
            limit = float(limit) if pd.notna(limit) else None
            rows.append(coverage_of_days(quantities[drawn], chances[drawn], int(length), limit, service - 1e-9))
        return pd.DataFrame(rows, columns=["coverage", "exact"])

    limit = (F.col("reorder_point") * 100).cast("double")
    found = points.join(histogram, "part_id").withColumn("found", cover("sold.hundredths", "sold.days", "lead_time_days", limit))
    exact = (F.col("found.exact").cast("decimal(22,0)") / 100).cast("decimal(22,2)")
    return found.select("part_code", "lead_time_days", "reorder_point", "found.coverage", exact.alias("exact_reorder_point"))


def best_split(places: list[int], amounts: list[int], days: int, least: int) -> tuple[int, int]:
    """The first day of the second part, and the sum of the first, of the split with the least squared error.

    Between two days with a sale the error is smallest next to one of them, so only those splits
    are compared. Floating point finds the candidates, whole numbers decide among them.
    """
    sums = np.append(0, np.cumsum(amounts))
    splits = np.unique(np.clip([least, days - least, *places, *(p + 1 for p in places)], least, days - least))
    before = sums[np.searchsorted(places, splits)]
    total = int(sums[-1])
    gain = before.astype(float) ** 2 / splits + (total - before).astype(float) ** 2 / (days - splits)
    best = None
    for i in np.flatnonzero(gain >= gain.max() * (1 - 1e-9)):
        n, s = int(splits[i]), int(before[i])
        exact = s * s * (days - n) + (total - s) ** 2 * n, n * (days - n)
        if best is None or exact[0] * best[0][1] > best[0][0] * exact[1]:
            best = exact, n, s
    return best[1:]


def demand_shifts(sales: DataFrame, parts: DataFrame, least_days: int = 28) -> DataFrame:
    """The date that best splits each part's daily demand into two levels, and both levels.

    Both sides have ``least_days`` days of the shared calendar or more; without room for that
    there are no rows. ``explained`` is the share of the squared deviation that the split removes.

    Sales name their part by ``part_id`` or ``part_code``. They are summed up before they meet the parts,
    so single lines are not shuffled; those without a part count for nothing.
    """
    part = "part_id" if "part_id" in sales.columns else "part_code"
    ends = sales.groupBy(part).agg(F.min("sale_date").alias("low"), F.max("sale_date").alias("high"))
    span = ends.join(parts.select(part), part).agg(F.min("low").alias("low"), F.max("high").alias("high")).first()
    low = span["low"] or dt.date(1970, 1, 1)
    days = (span["high"] - low).days + 1 if span["high"] else 0
    entry = F.struct(F.datediff("day", F.lit(low)).alias("place"), "hundredths")
    daily = dealt_by(daily_hundredths(sales, part), part)
    collected = daily.groupBy(part).agg(F.array_sort(F.collect_list(entry)).alias("sold"))
    series = collected.join(parts.select(*{part, "part_code"}), part).select("part_code", "sold")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part_code, sold in zip(batch["part_code"], batch["sold"]):
                amounts = [int(x["hundredths"]) for x in sold]
                first, before = best_split([int(x["place"]) for x in sold], amounts, days, least_days)
                total, squares = sum(amounts), sum(a * a for a in amounts)
                after = total - before
                # Both over the whole calendar's days and the two sides' days, as whole numbers.
                gain = (before * before * (days - first) + after * after * first) * days - total * total * first * (days - first)
                spread = (squares * days - total * total) * first * (days - first)
                means = before / (100 * first), after / (100 * (days - first))
                rows.append((part_code, low + dt.timedelta(days=first), *means, gain / spread if spread else None))
            yield pd.DataFrame(rows, columns=["part_code", "shift_date", "mean_before", "mean_after", "explained"])

    if days < 2 * least_days:
        series = series.limit(0)
    return series.mapInPandas(split, "part_code string, shift_date date, mean_before double, mean_after double, explained double")
