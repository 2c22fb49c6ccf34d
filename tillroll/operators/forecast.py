"""Forecasting each store's daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_date
from tillroll.functions.money import MONEY_PARTS, merged_money_sums, money_parts, rounded_total

LAST_DAY = "2011-12-03"
DAYS_AHEAD = 28
WEEKS_BACK = 12


def store_sales_forecast(transactions: DataFrame, last_day: str = LAST_DAY, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Net spend to expect per store on each day after ``last_day``: ``store_id, sale_date, forecast``.

    A day's forecast is the median of the store's net spend on the same weekday in the twelve
    weeks up to ``last_day``, days without sales counting as 0. A median is not moved by the
    rare bulk orders that dominate a mean. Later sales are not looked at, re-sent till lines
    count once, and amounts that are no usable number are skipped. Every store that has sold
    anything by then gets a forecast.
    """
    last = F.lit(last_day).cast("date")
    amount = F.when(F.abs("net_spend_amt") < 1e18, F.col("net_spend_amt"))
    parts = [part.alias(name) for part, name in zip(money_parts(amount), MONEY_PARTS)]
    days = (transactions.select("transaction_id", "store_id", sale_date("date_id").alias("day"), *parts)
            .where(F.col("day") <= last).distinct()
            .groupBy("store_id", "day").agg(*merged_money_sums())
            .select("store_id", "day", F.coalesce(rounded_total(), F.lit(0.0)).alias("amount")))
    # At most 84 days per store.
    recent = F.when(F.col("day") > F.date_sub(last, 7 * WEEKS_BACK), F.struct("day", "amount"))
    stores = days.groupBy("store_id").agg(F.collect_list(recent).alias("days"))
    ahead = stores.select("store_id", "days", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days_ahead))).alias("sale_date"))
    same_weekday = F.transform(F.filter("days", lambda d: F.datediff("sale_date", d["day"]) % 7 == 0), lambda d: d["amount"])
    amounts = ahead.select("store_id", "sale_date", same_weekday.alias("sold"))
    filled = F.array_sort(F.concat("sold", F.array_repeat(F.lit(0.0), F.lit(WEEKS_BACK) - F.size("sold"))))
    return (amounts.withColumn("sold", filled)
            .select("store_id", "sale_date", ((F.col("sold")[WEEKS_BACK // 2 - 1] + F.col("sold")[WEEKS_BACK // 2]) / 2).alias("forecast")))
