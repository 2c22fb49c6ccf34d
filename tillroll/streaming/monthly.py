"""Monthly net spend kept current while transaction files keep arriving.

The stream is aggregated by (month, year) of the sale date with no watermark:
rows that arrive months after their sale still land in their month, and the
state holds one row per month, so it stays small however long the stream runs.
The state keeps exact part sums (whole pence and fine pounds), so the totals do
not depend on how rows were split into batches. Progress and state live in the
checkpoint folder: a stopped query resumes where it left off, with no row lost
or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tillroll.functions.dates import sale_date
from tillroll.operators.sales import finish_totals, month_year_parts, order_by_month
from tillroll.streaming.publish import latest_snapshot, snapshot_writer, start_with_trigger

MONTHLY_SCHEMA = StructType([
    StructField("month", IntegerType(), True),
    StructField("year", IntegerType(), True),
    StructField("net_spend_amt", DoubleType(), True),
])


def monthly_parts_stream(transactions: DataFrame, date_col: str = "date_id",
                         amount_col: str = "net_spend_amt") -> DataFrame:
    """The streaming aggregation: exact part sums per (month, year)."""
    return month_year_parts(transactions, sale_date(date_col), amount_col)


def start_monthly_sales(transactions: DataFrame, published: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        date_col: str = "date_id", amount_col: str = "net_spend_amt") -> StreamingQuery:
    """Start keeping monthly totals of a transactions stream published under ``published``.

    ``available_now``: process what has arrived, in as many batches as the
    source allows, then stop (run it again later to take in new files).
    Otherwise a trigger every ``processing_time`` keeps the query running.
    """
    writer = (monthly_parts_stream(transactions, date_col, amount_col)
              .writeStream.outputMode("complete")
              .foreachBatch(snapshot_writer(published, finish_totals))
              .option("checkpointLocation", checkpoint))
    return start_with_trigger(writer, available_now, processing_time)


def published_monthly_sales(spark: SparkSession, published: str) -> DataFrame:
    """The latest published monthly totals, ordered by month then year."""
    return order_by_month(latest_snapshot(spark, published, MONTHLY_SCHEMA))
