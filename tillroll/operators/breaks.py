"""Days on which a store's level of sales shifts for good."""

from __future__ import annotations

from bisect import insort
from datetime import date
from itertools import pairwise
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_date
from tillroll.functions.money import MONEY_PARTS, merged_money_sums, money_parts, rounded_total

FIRST_DAY, LAST_DAY = "2010-12-01", "2011-12-31"
LEAST_DAYS = 14
CUT_COST = 5


def _spreads(values: list[int]) -> list[int]:
    """For each length from 1 on, the sum of absolute differences of the first values to their median."""
    ordered, spread, found = [], 0, []
    for count, value in enumerate(values):
        if count:
            # A further value adds its distance to the middle of those before it.
            low, high = ordered[(count - 1) // 2], ordered[count // 2]
            if value < low:
                spread += low - value
            elif value > high:
                spread += value - high
        insort(ordered, value)
        found.append(spread)
    return found


def level_breaks(values: list[int], least_days: int = LEAST_DAYS, cut_cost: int = CUT_COST) -> list[int]:
    """Where to cut daily ``values`` so that segments of at least ``least_days`` cost least.

    A segment costs the sum of its absolute differences to its median, a cut ``cut_cost`` times
    the mean absolute difference between successive days. Ties: fewest cuts, then the earliest.
    """
    days = len(values)
    if days < 2 * least_days:
        return []
    # Costs are multiplied by the number of differences, so that they stay whole numbers, and by ``days``
    # to leave room for the number of cuts: the least sum then has the least cost and the fewest cuts.
    scale = (days - 1) * days
    cut = cut_cost * sum(abs(b - a) for a, b in pairwise(values)) * days + 1
    last = days - least_days
    after, ends = [0] * (days + 1), [days] * (days + 1)  # by start: cost of the rest with the cut before it, end of the first segment
    for start in range(last, -1, -1):
        spreads = _spreads(values[start:])
        least = spreads[-1] * scale
        options = [spread * scale + rest for spread, rest in zip(spreads[least_days - 1:], after[start + least_days:last + 1])]
        if options and min(options) < least:
            least = min(options)
            ends[start] = start + least_days + options.index(least)
        after[start] = least + cut
    cuts, at = [], ends[0]
    while at < days:
        cuts.append(at)
        at = ends[at]
    return cuts


def store_sales_breaks(transactions: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """``store_id, break_date, level_before, level_after``: the first day of each new level, and the median
    daily net spend in pounds on both sides.

    Days without sales count as 0 and re-sent till lines once. Each store with a row in the period
    is searched by itself, on one value per day, so a task never holds more than the period's days
    of a store.
    """
    parts = [part.alias(name) for part, name in zip(money_parts("net_spend_amt"), MONEY_PARTS)]
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    daily = (transactions.select("transaction_id", "store_id", sale_date("date_id").alias("day"), *parts)
             .where(F.col("day").between(first, last)).dropDuplicates(["transaction_id"])
             .groupBy("store_id", "day").agg(*merged_money_sums())
             .select("store_id", F.datediff("day", first).alias("day"),
                     F.round(F.coalesce(rounded_total(), F.lit(0.0)) * 100).cast("decimal(38,0)").cast("string").alias("pence")))
    length = (date.fromisoformat(last_day) - date.fromisoformat(first_day)).days + 1

    def search(store: tuple, sold: pd.DataFrame) -> pd.DataFrame:
        values = [0] * length
        for day, pence in zip(sold["day"], sold["pence"]):
            values[day] = int(pence)
        cuts = level_breaks(values)
        levels = [median(values[a:b]) / 100 for a, b in pairwise([0, *cuts, length])]
        return pd.DataFrame({"store_id": [store[0]] * len(cuts), "days": cuts,
                             "level_before": levels[:-1], "level_after": levels[1:]})

    id_type = transactions.schema["store_id"].dataType.simpleString()
    # Little data but much work per store, so the stores are dealt out whatever their size.
    tasks = int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = daily.repartition(tasks, "store_id").groupBy("store_id").applyInPandas(search, f"store_id {id_type}, days int, level_before double, level_after double")
    return found.select("store_id", F.date_add(first, "days").alias("break_date"), "level_before", "level_after")
