"""The five headline counts kept current while transactions stream in.

Structured Streaming has no distinct count over a stream, so the stream is
turned into (kind, value) pairs: one ``row`` pair per transaction, one
``product`` and one ``country`` pair per value. A streaming aggregation by
(kind, value) keeps one state row per distinct product code and country (a
bounded set, the product range) plus one row counter. Its complete output gives
exact counts after every batch: the row counter's total, and the number of
product and country groups. NULL is one group, so it counts as one value.

Stores and cards are counted at each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.kpis import KPI_COLUMNS, row_count
from tillroll.streaming.publish import latest_snapshot, snapshot_writer, start_with_trigger

KPI_SCHEMA = StructType([StructField(name, LongType(), True) for name in KPI_COLUMNS])

_ROW, _PRODUCT, _COUNTRY = "row", "product", "country"


def kpi_pairs_stream(transactions: DataFrame, product_col: str = "Product_Code",
                     country_col: str = "Country") -> DataFrame:
    """The streaming aggregation: row count per (kind, value) pair."""
    pairs = F.array(
        F.struct(F.lit(_ROW).alias("kind"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit(_PRODUCT).alias("kind"), F.col(product_col).cast("string").alias("value")),
        F.struct(F.lit(_COUNTRY).alias("kind"), F.col(country_col).cast("string").alias("value")))
    return (transactions.select(F.explode(pairs).alias("pair"))
            .select("pair.kind", "pair.value")
            .groupBy("kind", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def counts_from_pairs(pairs: DataFrame, store_count: int, user_count: int) -> DataFrame:
    """One KPI row from the (kind, value, rows) state."""
    kind = F.col("kind")
    return pairs.agg(
        F.coalesce(F.sum(F.when(kind == _ROW, F.col("rows"))), F.lit(0)).cast("bigint").alias("transaction_count"),
        F.lit(store_count).cast("bigint").alias("store_count"),
        F.count_if(kind == _PRODUCT).alias("product_count"),
        F.count_if(kind == _COUNTRY).alias("country_count"),
        F.lit(user_count).cast("bigint").alias("user_count"))


def start_kpi_summary(transactions: DataFrame, stores: DataFrame, cards: DataFrame, published: str,
                      checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the five counts of a transactions stream published under ``published``.

    Stores and cards are counted again for every batch (a row count reads no
    columns of a Parquet table). A DataFrame read from files keeps the file list
    it was created with; pass catalog tables (``spark.table``) to see rows added
    to them while the stream runs.
    """
    def counts(pairs: DataFrame) -> DataFrame:
        store_total = row_count(stores, "n").first()["n"]
        user_total = row_count(cards, "n").first()["n"]
        return counts_from_pairs(pairs, store_total, user_total)

    writer = (kpi_pairs_stream(transactions)
              .writeStream.outputMode("complete")
              .foreachBatch(snapshot_writer(published, counts))
              .option("checkpointLocation", checkpoint))
    return start_with_trigger(writer, available_now, processing_time)


def published_kpis(spark: SparkSession, published: str) -> DataFrame:
    """The latest published counts."""
    return latest_snapshot(spark, published, KPI_SCHEMA)
