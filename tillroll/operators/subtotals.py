"""Net spend by several categories at once, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import merged_money_sums, money_sums, rounded_total


def sales_subtotals(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Transactions and net spend by shopper country, store format and product, in all eight groupings.

    Columns ``Country, store_format, Product_Code, all_countries, all_formats, all_products,
    transaction_count, net_spend``. A flag is true where the row covers all values of that
    category, which tells a subtotal from the group of NULL values. Sales are added up per store
    before the format is looked up and before the groupings multiply the rows.
    """
    sums = (transactions.groupBy("Country", "store_id", "Product_Code")
            .agg(F.count(F.lit(1)).alias("rows"), *money_sums("net_spend_amt")))
    formats = stores.select("store_id", "store_format")
    return (sums.join(formats, "store_id", "left").cube("Country", "store_format", "Product_Code")
            .agg(F.grouping("Country").alias("no_country"), F.grouping("store_format").alias("no_format"),
                 F.grouping("Product_Code").alias("no_product"), F.sum("rows").alias("transaction_count"), *merged_money_sums())
            .select("Country", "store_format", "Product_Code", (F.col("no_country") == 1).alias("all_countries"),
                    (F.col("no_format") == 1).alias("all_formats"), (F.col("no_product") == 1).alias("all_products"),
                    "transaction_count", rounded_total().alias("net_spend")))
