"""Basket values per store, from small daily summaries that merge into any period.

A summary is a quantile sketch of fixed size. It costs a few kilobytes per store and day,
however many baskets there were, so a question about a year reads no sales at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_date
from tillroll.functions.money import MONEY_PARTS, merged_money_sums, money_parts, rounded_total

# Sketches of this size are off by less than half a percent of the baskets.
SKETCH_SIZE = 1024

# One task sorts out about so many till lines, so its memory stays the same however many there are.
LINES_PER_TASK = 500_000


def daily_basket_summaries(transactions: DataFrame) -> DataFrame:
    """``store_id, sale_date, basket_count, basket_values`` (a sketch), to be stored.

    A basket is what one card bought in one store on one day; its value is rounded to pence.
    Re-sent till lines count once, rows lacking a store, card or sale date don't count, and
    baskets whose value is no number are left out.
    """
    parts = [part.alias(name) for part, name in zip(money_parts("net_spend_amt"), MONEY_PARTS)]
    tasks = max(1, -(-transactions.count() // LINES_PER_TASK))
    lines = (transactions.select("transaction_id", "store_id", "card_id", sale_date("date_id").alias("sale_date"), *parts)
             .dropna(subset=["store_id", "card_id", "sale_date"])
             .repartition(tasks, "transaction_id").dropDuplicates(["transaction_id"]))
    # A store's day stays together, for its baskets as well as for its summary.
    baskets = (lines.repartition(tasks, "store_id", "sale_date")
               .groupBy("store_id", "card_id", "sale_date").agg(*merged_money_sums())
               .withColumn("value", F.coalesce(rounded_total(), F.lit(0.0))).where(~F.isnan("value")))
    return baskets.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("basket_count"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("basket_values"))


def basket_value_spread(summaries: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """``store_id, basket_count, median_value, p90_value`` of a period (``yyyy-mm-dd``, both days included).

    Reads only stored daily summaries. The count is exact; at most one percent of the baskets
    lie between a given value and the true one.
    """
    if first_day is not None:
        summaries = summaries.where(F.col("sale_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        summaries = summaries.where(F.col("sale_date") <= F.lit(last_day).cast("date"))
    merged = summaries.groupBy("store_id").agg(
        F.sum("basket_count").alias("basket_count"), F.kll_merge_agg_double("basket_values", SKETCH_SIZE).alias("merged"))
    return merged.select("store_id", "basket_count", F.kll_sketch_get_quantile_double("merged", F.lit(0.5)).alias("median_value"),
                         F.kll_sketch_get_quantile_double("merged", F.lit(0.9)).alias("p90_value"))
