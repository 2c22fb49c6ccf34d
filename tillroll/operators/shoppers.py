"""How loyalty cards are used: scores for campaigns, returning cards, products bought together.

Rows without a card or a sale date say nothing about a shopper and are left out. Each job
reduces the sales to one row per card and day, month or basket before anything is compared,
with repeats combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_date
from tillroll.functions.money import MONEY_PARTS, merged_money_sums, money_parts, rounded_total

MIN_BASKETS = 2


def _card_sales(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    return (transactions.where("card_id IS NOT NULL")
            .select("card_id", sale_date("date_id").alias("sale_date"), *columns)
            .where("sale_date IS NOT NULL"))


def _score(cards: DataFrame, column: str, name: str, band: Column) -> DataFrame:
    """Add a score from 1 to 5 by the share of cards with a lower value in ``column``.

    Ranking all cards would take one task. Instead the cards are counted per value, and the
    values per ``band``, a coarser number that never falls as the value grows: only bands,
    which are few, are ranked as a whole, and values are ranked within their band.
    """
    values = cards.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_cards")).withColumn("_band", band)
    earlier = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = (values.groupBy("_band").agg(F.sum("_cards").alias("_held"))
             .select("_band", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_below"), F.sum("_held").over(every).alias("_all")))
    lower = Window.partitionBy("_band").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("_below") + F.coalesce(F.sum("_cards").over(lower), F.lit(0))
    scores = values.join(bands, "_band").select("_value", (1 + F.floor(5 * worse / F.col("_all"))).cast("int").alias(name))
    return cards.join(scores, F.col(column) == F.col("_value")).drop("_value")


def card_segments(transactions: DataFrame, as_of: str | None = None) -> DataFrame:
    """Every card's recency, frequency and spend, each with a score from 1 (worst) to 5.

    Columns ``card_id, last_sale_date, recency_days, visit_days, net_spend, recency_score,
    frequency_score, spend_score``. ``as_of`` (``yyyy-mm-dd``) is the day to look back from, by
    default the latest sale date; later sales don't count. Re-sent till lines count once. A
    score is 1 plus the number of whole fifths of all cards that do worse, so cards with
    equal values score alike.
    """
    latest = transactions.select(F.max(sale_date("date_id"))).scalar() if as_of is None else F.lit(as_of).cast("date")
    parts = [part.alias(name) for part, name in zip(money_parts("net_spend_amt"), MONEY_PARTS)]
    # Copies of a line agree in all these columns, which are narrower than the whole row.
    lines = _card_sales(transactions, "transaction_id", *parts).where(F.col("sale_date") <= latest).distinct()
    cards = (lines.groupBy("card_id", "sale_date").agg(*merged_money_sums())
             .groupBy("card_id").agg(F.max("sale_date").alias("last_sale_date"), F.count(F.lit(1)).alias("visit_days"), *merged_money_sums())
             .select("card_id", "last_sale_date", F.datediff(latest, "last_sale_date").alias("recency_days"), "visit_days",
                     F.coalesce(rounded_total(), F.lit(0.0)).alias("net_spend"))
             # One row per card, kept: each score reads all cards again, but not their sales.
             .checkpoint())
    value = F.col("_value")
    cards = _score(cards, "last_sale_date", "recency_score", value)
    cards = _score(cards, "visit_days", "frequency_score", value)
    # Amounts have too many values for one task; their logarithm in steps has a few thousand.
    size = F.signum(value) * F.floor(F.log1p(F.abs(value)) * 256)
    return _score(cards, "net_spend", "spend_score", size).select(
        "card_id", "last_sale_date", "recency_days", "visit_days", "net_spend", "recency_score", "frequency_score", "spend_score")


def card_retention(transactions: DataFrame) -> DataFrame:
    """How many cards come back, by month of first sale and calendar months since.

    Columns ``cohort_month`` (its first day), ``months_since, cohort_size, active_cards,
    retention``. Months in which no card of the cohort was used are absent.
    """
    months = _card_sales(transactions).select("card_id", F.trunc("sale_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("card_id"))
    number = F.year("month") * 12 + F.month("month") - F.year("cohort_month") * 12 - F.month("cohort_month")
    active = (months.withColumn("cohort_month", first).groupBy("cohort_month", number.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_cards")))
    # All cards of a cohort are active in its first month.
    size = F.max("active_cards").over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "active_cards",
                         (F.col("active_cards") / size).alias("retention"))


def products_bought_together(transactions: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Pairs of products that shoppers buy together, in both directions.

    A basket is what one card bought on one day; refunds and rows without a product or a
    quantity don't count. Columns ``product, other_product, basket_count, support, confidence,
    lift`` for pairs found together in at least ``min_baskets`` baskets. A lift above 1 means
    more often than by chance. Pairs are made inside a basket, so their number follows the
    length of baskets, and are counted before they are shuffled.
    """
    baskets = (_card_sales(transactions.where("Product_Code IS NOT NULL AND quantity > 0"), F.col("Product_Code").alias("product"))
               .groupBy("card_id", "sale_date").agg(F.sort_array(F.collect_set("product")).alias("products")))
    all_baskets = baskets.select(F.count(F.lit(1))).scalar()
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("held"))
    pairs = (baskets.select("products", F.posexplode("products").alias("place", "first"))
             .select("first", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("second"))
             .groupBy("first", "second").agg(F.count(F.lit(1)).alias("basket_count")).where(F.col("basket_count") >= min_baskets))
    both = pairs.select("basket_count", F.explode(F.array(
        F.struct(F.col("first").alias("product"), F.col("second").alias("other_product")),
        F.struct(F.col("second").alias("product"), F.col("first").alias("other_product")))).alias("pair")).select("pair.*", "basket_count")
    others = held.select(F.col("product").alias("other_product"), F.col("held").alias("other_held"))
    count = F.col("basket_count")
    return both.join(held, "product").join(others, "other_product").select(
        "product", "other_product", "basket_count", (count / all_baskets).alias("support"), (count / F.col("held")).alias("confidence"),
        (count.cast("double") * all_baskets / (F.col("held").cast("double") * F.col("other_held"))).alias("lift"))
