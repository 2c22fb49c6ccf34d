"""Incremental refresh of a stored monthly-totals table.

Instead of re-reading all history, each newly loaded batch of transactions is
aggregated on its own and merged into the stored totals. The store keeps exact
part sums (whole pence, fine pounds) per (month, year), so merging is a plain
re-sum: late rows fold into months already stored, new months are added, and
the result equals the totals over all rows whatever the batch cut points.

Layout: every refresh appends a complete new version under
``version=<n>/`` holding the totals and the ledger of applied batch ids. A
version is one file, which appears when it is complete, so an interrupted refresh
leaves the version before it in force; older versions stay as they are. Re-applying a batch id already in the ledger
changes nothing. One writer at a time per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillroll.functions.dates import sale_date
from tillroll.functions.money import FAR_POUNDS, FINE_POUNDS, MONEY_PARTS, WHOLE_PENCE
from tillroll.operators.sales import finish_totals, merge_parts, month_year_row_parts, order_by_month
from tillroll.streaming.publish import newest_number, read_folder

VERSION_COLUMN = "version"
_TOTAL, _BATCH = "total", "batch"

STORE_SCHEMA = StructType([
    StructField("kind", StringType(), False),
    StructField("month", IntegerType(), True),
    StructField("year", IntegerType(), True),
    StructField(WHOLE_PENCE, LongType(), True),
    StructField(FINE_POUNDS, DecimalType(38, 8), True),
    StructField(FAR_POUNDS, DoubleType(), True),
    StructField("batch_id", StringType(), True),
])


def _read_store(spark: SparkSession, store: str) -> tuple[DataFrame | None, int]:
    newest = newest_number(spark, store, VERSION_COLUMN, 1)
    if newest is None:
        return None, 0
    return read_folder(spark, f"{store}/{VERSION_COLUMN}={newest}", STORE_SCHEMA), newest


def applied_batches(spark: SparkSession, store: str) -> DataFrame:
    """The batch ids folded into the newest version (one ``batch_id`` column)."""
    state, _ = _read_store(spark, store)
    if state is None:
        return spark.createDataFrame([], "batch_id string")
    return state.where(F.col("kind") == _BATCH).select("batch_id")


def apply_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: str,
                date_col: str = "date_id", amount_col: str = "net_spend_amt") -> bool:
    """Fold one batch of transaction rows into the store; False if ``batch_id`` was applied before.

    Only the batch is scanned; the stored part sums are a few hundred rows.
    """
    state, version = _read_store(spark, store)
    if state is not None:
        seen = state.where((F.col("kind") == _BATCH) & (F.col("batch_id") == batch_id))
        if not seen.isEmpty():
            return False
    # One aggregation folds the batch's rows into the stored part sums; the
    # batch is combined map-side, so the shuffle carries a few rows per month.
    new_rows = month_year_row_parts(batch, sale_date(date_col), amount_col)
    if state is not None:
        old_parts = state.where(F.col("kind") == _TOTAL).select("month", "year", *MONEY_PARTS)
        new_rows = old_parts.unionByName(new_rows)
    new_parts = merge_parts(new_rows)
    totals = new_parts.select(F.lit(_TOTAL).alias("kind"), "month", "year", *MONEY_PARTS,
                              F.lit(None).cast("string").alias("batch_id"))
    ledger = spark.createDataFrame([(_BATCH, None, None, None, None, None, batch_id)], STORE_SCHEMA)
    if state is not None:
        ledger = state.where(F.col("kind") == _BATCH).unionByName(ledger)
    version_rows = totals.unionByName(ledger)
    # A few hundred rows and the ledger: one file, so that a version is never seen in part.
    (version_rows.repartition(1).withColumn(VERSION_COLUMN, F.lit(version + 1).cast("bigint"))
     .write.mode("append").partitionBy(VERSION_COLUMN).parquet(store))
    return True


def stored_monthly_totals(spark: SparkSession, store: str) -> DataFrame:
    """The published monthly totals of the newest version, ordered by month then year."""
    state, _ = _read_store(spark, store)
    if state is None:
        return spark.createDataFrame([], "month int, year int, net_spend_amt double")
    parts = state.where(F.col("kind") == _TOTAL).select("month", "year", *MONEY_PARTS)
    return order_by_month(finish_totals(parts))
