"""Each day's sales, published once, when no more late rows are expected.

A sale date closes when a row arrives that was loaded more than ``wait_days`` days after it.
Until then its till lines are carried from batch to batch, so a line that is sent again counts
once. Rows loaded too late for their day, and rows without a sale date, go to a table of their
own. Rows must arrive in the order in which they were loaded; only copies may come later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from tillroll.functions.dates import sale_date
from tillroll.functions.money import money_sums, rounded_total
from tillroll.streaming.carry import all_rows, batch_rows, write_batch
from tillroll.streaming.publish import start_with_trigger

WAIT_DAYS = 7
DAILY_SCHEMA = StructType([StructField("sale_date", DateType()), StructField("transaction_count", LongType()),
                           StructField("net_spend", DoubleType())])
# A row without a transaction_id holds the latest day on which anything was loaded.
_OPEN_SCHEMA = StructType([StructField("transaction_id", LongType()), StructField("sale_date", DateType()),
                           StructField("net_spend_amt", DoubleType()), StructField("loaded_on", DateType())])


def _loaded_on() -> Column:
    """The UTC date of ``loaded_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))


def start_final_daily_sales(transactions: DataFrame, published: str, checkpoint: str, wait_days: int = WAIT_DAYS,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start publishing final daily sales of a transactions stream under ``published``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("_day", sale_date("date_id")).withColumn("_loaded_on", _loaded_on()).persist()
        carried = batch_rows(spark, f"{published}/open", batch_id - 1, _OPEN_SCHEMA).persist()
        late = F.col("_day").isNull() | (F.datediff("_loaded_on", "_day") > wait_days)
        before = carried.agg(F.max("loaded_on")).first()[0]
        newest = rows.agg(F.max("_loaded_on")).first()[0]
        newest = max((day for day in (before, newest) if day), default=None)

        def closed(day: str, latest) -> Column:
            return F.coalesce(F.datediff(F.lit(latest).cast("date"), day) > wait_days, F.lit(False))

        # What still arrives for a day closed by an earlier batch can only be a copy.
        fresh = (rows.where(~late & ~closed("_day", before))
                 .select("transaction_id", F.col("_day").alias("sale_date"), "net_spend_amt", F.lit(None).cast("date").alias("loaded_on")))
        lines = carried.where("transaction_id IS NOT NULL").unionByName(fresh)
        # Copies share their sale date, so the lines of closed and of open days are each compared among themselves.
        closing, staying = (lines.where(part).dropDuplicates(["transaction_id"])
                            for part in (closed("sale_date", newest), ~closed("sale_date", newest)))
        days = (closing.groupBy("sale_date")
                .agg(F.count(F.lit(1)).alias("transaction_count"), *money_sums("net_spend_amt"))
                .select("sale_date", "transaction_count", F.coalesce(rounded_total(), F.lit(0.0)).alias("net_spend")))
        write_batch(days, f"{published}/days", batch_id)
        write_batch(rows.where(late).select(batch.columns), f"{published}/late", batch_id)
        latest = spark.createDataFrame([(None, None, None, newest)], _OPEN_SCHEMA)
        write_batch(staying.unionByName(latest), f"{published}/open", batch_id)
        rows.unpersist()
        carried.unpersist()

    return start_with_trigger(transactions.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint),
                              available_now, processing_time)


def published_daily_sales(spark: SparkSession, published: str) -> DataFrame:
    """``sale_date, transaction_count, net_spend`` of every closed day."""
    return all_rows(spark, f"{published}/days", DAILY_SCHEMA)


def late_rows(spark: SparkSession, published: str, schema: StructType) -> DataFrame:
    """Rows loaded too late for their day or without a sale date, once each; ``schema`` is that of the transactions."""
    return all_rows(spark, f"{published}/late", schema).dropDuplicates(["transaction_id"])
