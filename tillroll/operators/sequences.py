"""Products that shoppers buy one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_date

MIN_SHARE = 0.05
_SCHEMA = "products array<string>, card_count bigint, support double, next_share double"


def purchase_sequences(transactions: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Sequences of two or more products that at least ``min_share`` of all cards bought in that order.

    Each product is bought on a later day than the one before; other purchases may lie between,
    and products may recur. Columns ``products, card_count, support`` (share of all cards) and
    ``next_share`` (share of the cards that bought all but the last product). Refunds and rows
    without a card, date, product or quantity don't count.

    Only products that enough cards bought can be part of a sequence. The others are dropped
    first, so what is kept of one card is bounded by the days and those few products. Sequences
    are then grown by prefix projection.
    """
    spark = transactions.sparkSession
    bought = (transactions.where("card_id IS NOT NULL AND Product_Code IS NOT NULL AND quantity > 0")
              .select("card_id", sale_date("date_id").alias("day"), F.col("Product_Code").alias("product"))
              .where("day IS NOT NULL").distinct())
    cards = bought.agg(F.count_distinct("card_id")).first()[0]
    known = bought.select("card_id", "product").distinct().groupBy("product").count().where(F.col("count") / max(cards, 1) >= min_share)
    visits = bought.join(known.select("product"), "product").groupBy("card_id", "day").agg(F.sort_array(F.collect_set("product")).alias("items"))
    sequences = (visits.groupBy("card_id").agg(F.sort_array(F.collect_list(F.struct("day", "items"))).alias("visits"))
                 .select(F.col("visits.items").alias("sequence")).persist())
    try:
        held = sequences.count()
        if not held:
            return spark.createDataFrame([], _SCHEMA)
        # The search takes a share of the cards it is given; the exact limit is applied below.
        share = min(1.0, min_share * cards / held * (1 - 1e-9))
        search = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1, sequenceCol="sequence")
        found = search.findFrequentSequentialPatterns(sequences).where(F.forall("sequence", lambda items: F.size(items) == 1))
        patterns = found.select(F.flatten("sequence").alias("products"), F.col("freq").alias("card_count"))
        before = patterns.select(F.col("products").alias("start"), F.col("card_count").alias("start_count"))
        longer = patterns.where(F.size("products") > 1).withColumn("start", F.expr("slice(products, 1, size(products) - 1)"))
        return (longer.join(before, "start").withColumn("support", F.col("card_count") / cards).where(F.col("support") >= min_share)
                .select("products", "card_count", "support", (F.col("card_count") / F.col("start_count")).alias("next_share")))
    finally:
        sequences.unpersist()
