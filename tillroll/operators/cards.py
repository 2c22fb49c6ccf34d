"""Loyalty-card activity: how card holders and guests spend, by card tier.

Card registrations repeat: a card may be registered twice as an exact copy, or
re-issued later under another tier. A card's tier is the one of its latest
registration (latest ``issued_on``; unknown dates count as oldest; ties go to
the greatest tier name), with tier names compared in lower case without
surrounding spaces.

Plan: transactions are reduced to one row per card id first (map-side
combined; the guests, a quarter of all rows, form a single NULL group), so the
join with the registrations sees card-sized inputs on both sides, keyed by a
unique card id, whatever the sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_date
from tillroll.functions.money import merged_money_sums, money_sums, rounded_total

GUEST = "guest"
UNREGISTERED = "unregistered"
UNKNOWN_TIER = "unknown"


def card_tiers(cards: DataFrame) -> DataFrame:
    """One row per card id with the tier of its latest registration: ``card_id, tier``."""
    tier = F.coalesce(F.lower(F.trim("card_tier")), F.lit(UNKNOWN_TIER))
    latest = F.max(F.struct(F.col("issued_on").alias("issued_on"), tier.alias("tier")))
    return (cards.where(F.col("card_id").isNotNull())
            .groupBy("card_id").agg(latest.alias("_latest"))
            .select("card_id", F.col("_latest.tier").alias("tier")))


def card_activity(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Sales by card tier: ``card_tier, cards, transaction_count, net_spend_amt``.

    Guests (no card) form the ``guest`` row with ``cards`` 0; card ids missing
    from the registrations form the ``unregistered`` row. ``cards`` counts the
    distinct cards with sales; amounts are exact sums rounded to pence.
    """
    per_card = (transactions.groupBy("card_id")
                .agg(F.count(F.lit(1)).alias("_rows"), *money_sums("net_spend_amt")))
    tiers = card_tiers(cards).withColumnRenamed("card_id", "_registered_id")
    joined = per_card.join(tiers, per_card["card_id"] == tiers["_registered_id"], "left")
    label = (F.when(F.col("card_id").isNull(), F.lit(GUEST))
             .otherwise(F.coalesce(F.col("tier"), F.lit(UNREGISTERED))))
    return (joined.groupBy(label.alias("card_tier"))
            .agg(F.count("card_id").alias("cards"),
                 F.sum("_rows").alias("transaction_count"),
                 *merged_money_sums())
            .select("card_tier", "cards", "transaction_count",
                    rounded_total().alias("net_spend_amt")))


def tier_histories(cards: DataFrame) -> DataFrame:
    """One row per card with the tiers it was given, oldest first: ``card_id, history`` (``issued_on, card_tier``).

    A registration without a date comes before all dated ones. Of several tiers given on one
    day the first by code point counts, so a history is no longer than the days it covers.
    """
    days = (cards.where("card_id IS NOT NULL").groupBy("card_id", "issued_on")
            .agg(F.min(F.lower(F.trim("card_tier"))).alias("card_tier")))
    return days.groupBy("card_id").agg(F.sort_array(F.collect_list(F.struct("issued_on", "card_tier"))).alias("history"))


def sales_with_card_tier(transactions: DataFrame, histories: DataFrame) -> DataFrame:
    """Each sale once, with the tier its card had on that day.

    Columns ``transaction_id, card_id, sale_date, net_spend_amt, card_tier``. The tier is NULL for
    guests, for sales without a date and for cards that had not been issued yet. ``histories``
    comes from :func:`tier_histories`; pass it as a stored table, so that adaptive execution may
    broadcast it, or split the sales of a very busy card over several tasks.
    """
    sales = (transactions.select("transaction_id", "card_id", sale_date("date_id").alias("sale_date"), "net_spend_amt")
             .dropDuplicates(["transaction_id"]))
    given = F.filter("history", lambda tier: tier["issued_on"].isNull() | (tier["issued_on"] <= F.col("sale_date")))
    return sales.join(histories, "card_id", "left").select(
        "transaction_id", "card_id", "sale_date", "net_spend_amt",
        F.when(F.col("sale_date").isNotNull(), F.try_element_at(given, F.lit(-1))["card_tier"]).alias("card_tier"))
