"""The file catalog kept current while new listing entries keep arriving.

Cataloguing a file entry needs nothing but the entry itself, so the stream is a
stateless projection written by Spark's file sink: its commit log makes each
batch's output visible exactly once, and a restarted query continues from its
checkpoint without losing or repeating entries. ``dedupe`` additionally drops
an entry path already catalogued, at the cost of state that keeps every path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.catalog import file_catalog
from tillroll.streaming.publish import start_with_trigger


def file_catalog_stream(listing: DataFrame, dedupe: bool = False) -> DataFrame:
    """Catalog rows (``parent_path, name, size_bytes, size_text, entry_path``) of a listing stream."""
    entries = listing.dropDuplicates(["entry_path"]) if dedupe else listing
    return file_catalog(entries)


def start_file_catalog(listing: DataFrame, published: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None, dedupe: bool = False) -> StreamingQuery:
    """Start appending catalog rows of a listing stream to the Parquet folder ``published``."""
    writer = (file_catalog_stream(listing, dedupe)
              .writeStream.outputMode("append").format("parquet")
              .option("path", published)
              .option("checkpointLocation", checkpoint))
    return start_with_trigger(writer, available_now, processing_time)


def published_file_catalog(spark: SparkSession, published: str) -> DataFrame:
    """The catalogued files so far (only batches the sink has committed)."""
    return spark.read.parquet(published).select(
        "parent_path", "name", F.col("size_bytes").cast("bigint"), "size_text", "entry_path")
