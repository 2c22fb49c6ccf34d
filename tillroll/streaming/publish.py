"""Publishing a small, fully recomputed result from each micro-batch.

Stateful streaming queries here run in ``complete`` mode: after each batch the
whole (small) result is handed to ``foreachBatch``, which appends it as a
snapshot tagged with the batch id under ``batch_id=<n>/``. Appending never
removes earlier output. Each snapshot is one file, complete when it appears, and
carries the time of its writing: a batch replayed after a failure is written
again, and :func:`latest_snapshot` reads only the last writing of the newest batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

BATCH_COLUMN = "batch_id"
WRITTEN_COLUMN = "written_ns"
MARKER_COLUMN = "is_marker"


def snapshot_writer(path: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending ``finish(batch)`` as the snapshot of that batch."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        # The marker leaves a folder behind for a batch without rows, so that numbers have no gaps.
        marker = batch.sparkSession.createDataFrame([(True,)], f"{MARKER_COLUMN} boolean")
        (finish(batch).unionByName(marker, allowMissingColumns=True).repartition(1).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .withColumn(WRITTEN_COLUMN, F.lit(time.time_ns()))
         .write.mode("append").partitionBy(BATCH_COLUMN).parquet(path))
    return publish


def read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame | None:
    """The Parquet rows in ``folder``, or None if it doesn't exist."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_number(spark: SparkSession, path: str, column: str, first: int) -> int | None:
    """The highest ``<column>=<n>`` folder under ``path``; None if there is none.

    Numbers rise one by one from ``first``. So the search looks 1, 2, 4, … ahead and then halves
    the gap: however many folders there are, only a few are looked at and none are listed.
    """
    def exists(number: int) -> bool:
        rows = read_folder(spark, f"{path}/{column}={number}", StructType([StructField(WRITTEN_COLUMN, LongType())]))
        return rows is not None and bool(rows.inputFiles())

    if not exists(first):
        return None
    found, step = first, 1
    while exists(found + step):
        found, step = found + step, 2 * step
    missing = found + step
    while missing - found > 1:
        middle = (found + missing) // 2
        found, missing = (middle, missing) if exists(middle) else (found, middle)
    return found


def latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest published snapshot (empty before the first batch)."""
    newest = newest_number(spark, path, BATCH_COLUMN, 0)
    if newest is None:
        return spark.createDataFrame([], schema)
    snapshot = read_folder(spark, f"{path}/{BATCH_COLUMN}={newest}", StructType([
        *schema.fields, StructField(WRITTEN_COLUMN, LongType()), StructField(MARKER_COLUMN, BooleanType())]))
    last = snapshot.agg(F.max(WRITTEN_COLUMN)).first()[0]
    return snapshot.where((F.col(WRITTEN_COLUMN) == last) & F.col(MARKER_COLUMN).isNull()).drop(WRITTEN_COLUMN, MARKER_COLUMN)


def start_with_trigger(writer: DataStreamWriter, available_now: bool,
                       processing_time: str | None) -> StreamingQuery:
    """Start ``writer``: drain what has arrived and stop, or run every ``processing_time``."""
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=processing_time or "1 minute").start()

