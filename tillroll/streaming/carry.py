"""Streams that hand unfinished rows from one batch to the next.

Each micro-batch is put together with the rows its predecessor left open. What is finished
goes to a result table for good; the rest is written as the batch's own open rows. A batch
that is replayed after a failure is written again, and only its last writing is read, so no
row is lost or counted twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.streaming.publish import BATCH_COLUMN, WRITTEN_COLUMN, newest_number, read_folder

_WRITTEN = StructField(WRITTEN_COLUMN, LongType())


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append ``rows`` to the table ``path`` as those of one batch."""
    (rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).withColumn(WRITTEN_COLUMN, F.lit(time.time_ns()))
     .write.mode("append").partitionBy(BATCH_COLUMN).parquet(path))


def batch_rows(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """What was last written for one batch; empty if nothing was."""
    rows = read_folder(spark, f"{path}/{BATCH_COLUMN}={batch_id}", StructType([*schema.fields, _WRITTEN]))
    if rows is None:
        return spark.createDataFrame([], schema)
    last = rows.agg(F.max(WRITTEN_COLUMN)).first()[0]
    return rows.where(F.col(WRITTEN_COLUMN) == last).drop(WRITTEN_COLUMN)


def newest_batch_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What the newest batch wrote; every batch must have written something."""
    newest = newest_number(spark, path, BATCH_COLUMN, 0)
    return spark.createDataFrame([], schema) if newest is None else batch_rows(spark, path, newest, schema)


def all_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches, each as last written."""
    rows = read_folder(spark, path, StructType([*schema.fields, _WRITTEN, StructField(BATCH_COLUMN, LongType())]))
    if rows is None:
        return spark.createDataFrame([], schema)
    last = rows.groupBy(BATCH_COLUMN).agg(F.max(WRITTEN_COLUMN).alias(WRITTEN_COLUMN))
    return rows.join(last, [BATCH_COLUMN, WRITTEN_COLUMN], "left_semi").drop(BATCH_COLUMN, WRITTEN_COLUMN)
