"""Refunds held against what the same card had bought before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_date


def refund_matching(transactions: DataFrame) -> DataFrame:
    """Each refund with the units that earlier purchases of the product on the same card account for.

    Columns ``transaction_id, card_id, Product_Code, sale_date, returned_units, matched_units,
    unmatched_units, net_spend_amt``. Purchases add to a card's stock of a product, refunds take
    from it as far as it reaches, in order of the sale date; on one day purchases come first, then
    refunds by transaction_id. Units that the stock couldn't cover stay unmatched, whatever is
    bought later. Refunds without a card, product or sale date can't be held against anything:
    their ``matched_units`` and ``unmatched_units`` are NULL. Re-sent till lines count once.

    The stock never falls below 0, so the units missing so far are how far the plain running sum
    of all units has ever been below 0. Two running aggregates thus give what looks like a
    step-by-step computation. Purchases are first added up by day, which keeps the history of a busy card short.
    """
    complete = F.col("card_id").isNotNull() & F.col("Product_Code").isNotNull() & F.col("sale_date").isNotNull()
    lines = (transactions.select("transaction_id", "card_id", "Product_Code", sale_date("date_id").alias("sale_date"),
                                 F.col("quantity").cast("bigint").alias("units"), "net_spend_amt")
             .where((F.col("units") < 0) | ((F.col("units") > 0) & complete))
             .dropDuplicates(["transaction_id"]))
    # Refunds stay apart, purchases of a day become one row without a transaction_id.
    refund = F.when(F.col("units") < 0, F.col("transaction_id"))
    moves = (lines.groupBy("card_id", "Product_Code", "sale_date", refund.alias("transaction_id"))
             .agg(F.sum("units").alias("units"), F.first("net_spend_amt").alias("net_spend_amt")))
    # Incomplete refunds would meet in few large groups; each is one of its own.
    history = Window.partitionBy("card_id", "Product_Code", F.when(~complete, F.col("transaction_id"))).orderBy(
        "sale_date", F.col("transaction_id").asc_nulls_first())
    missing = F.greatest(F.lit(0), -F.min("balance").over(history))
    return (moves.withColumn("balance", F.sum("units").over(history))
            .withColumn("missing", missing)
            .withColumn("unmatched", F.col("missing") - F.lag("missing", 1, 0).over(history))
            .where("units < 0")
            .select("transaction_id", "card_id", "Product_Code", "sale_date", (-F.col("units")).alias("returned_units"),
                    F.when(complete, -F.col("units") - F.col("unmatched")).alias("matched_units"),
                    F.when(complete, F.col("unmatched")).alias("unmatched_units"), "net_spend_amt"))
