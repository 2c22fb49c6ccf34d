"""Visits: runs of one user's events with no long pause, from events that arrive partly out of order.

An event may arrive after others that are up to ``disorder_hours`` later. A visit is finished
when nothing that may still arrive can join it; only the events of unfinished visits are
carried from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tillroll.streaming.carry import all_rows, batch_rows, newest_batch_rows, write_batch
from tillroll.streaming.publish import start_with_trigger

GAP_MINUTES = 30
DISORDER_HOURS = 24
VISIT_SCHEMA = StructType([StructField("user_id", LongType()), StructField("visit_start", TimestampNTZType()),
                           StructField("visit_end", TimestampNTZType()), StructField("event_count", LongType())])
# A row without a user only marks that the batch was written.
_EVENT_SCHEMA = StructType([StructField("user_id", LongType()), StructField("ts", TimestampNTZType()), StructField("event_id", LongType())])


def with_visits(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Add ``visit_start`` and ``visit_end`` to ``user_id, ts, event_id``; a pause of ``gap_minutes`` or more ends a visit."""
    in_order = Window.partitionBy("user_id").orderBy("ts")
    pause = F.col("ts") - F.lag("ts").over(in_order) >= F.expr(f"make_dt_interval(0, 0, {int(gap_minutes)}, 0)")
    started = events.withColumn("_start", F.when(F.coalesce(pause, F.lit(True)), F.col("ts")))
    numbered = started.withColumn("visit_start", F.last("_start", ignorenulls=True).over(in_order))
    return (numbered.withColumn("visit_end", F.max("ts").over(Window.partitionBy("user_id", "visit_start"))).drop("_start"))


def _summed(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "visit_start", "visit_end").agg(F.count_distinct("event_id").alias("event_count"))


def start_visits(events: DataFrame, published: str, checkpoint: str, gap_minutes: int = GAP_MINUTES,
                 disorder_hours: int = DISORDER_HOURS, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start grouping a stream of events (``user_id, ts, event_id``) into visits under ``published``.

    Events without a user or a time don't count, and copies of an event change nothing.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
            F.col("user_id").cast("bigint"), F.col("ts").cast("timestamp_ntz"), F.col("event_id").cast("bigint"))
        carried = batch_rows(spark, f"{published}/open", batch_id - 1, _EVENT_SCHEMA).where("user_id IS NOT NULL")
        grouped = with_visits(carried.unionByName(new).distinct(), gap_minutes).persist()
        # The latest event of all always belongs to an unfinished visit, so it is among these.
        latest = grouped.agg(F.max("ts")).first()[0]
        slack = F.expr(f"make_dt_interval(0, {int(disorder_hours)}, {int(gap_minutes)}, 0)")
        finished = F.col("visit_end") + slack < F.lit(latest).cast("timestamp_ntz")
        write_batch(_summed(grouped.where(finished)), f"{published}/visits", batch_id)
        marker = spark.createDataFrame([(None, None, None)], _EVENT_SCHEMA)
        write_batch(grouped.where(~finished).select("user_id", "ts", "event_id").unionByName(marker), f"{published}/open", batch_id)
        grouped.unpersist()

    return start_with_trigger(events.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint),
                              available_now, processing_time)


def published_visits(spark: SparkSession, published: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``user_id, visit_start, visit_end, event_count`` of all visits so far, unfinished ones included."""
    unfinished = newest_batch_rows(spark, f"{published}/open", _EVENT_SCHEMA).where("user_id IS NOT NULL")
    return all_rows(spark, f"{published}/visits", VISIT_SCHEMA).unionByName(_summed(with_visits(unfinished, gap_minutes)))
