"""JSON output: one object per result row.

A NULL field is left out of its object, the way the dashboard's records looked.
Records are built on the executors (``to_json``) and written by them; nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_JSON_OPTIONS = {"ignoreNullFields": "true"}


def json_records(df: DataFrame, column: str = "record") -> DataFrame:
    """Each row as one JSON object text, keys in column order, NULL fields omitted."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS).alias(column))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines (one object per row, NULL fields omitted) into a new folder.

    Row order is kept: a sorted DataFrame is written as range partitions whose
    files follow the sort. The folder must not exist yet.
    """
    df.write.options(**_JSON_OPTIONS).mode("errorifexists").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON lines written by :func:`write_json_lines` back with a known schema."""
    return spark.read.schema(schema).json(path)


def read_json_text(spark: SparkSession, path: str, column: str = "record") -> DataFrame:
    """The written JSON lines as text, one record per row, exactly as stored."""
    return spark.read.text(path).select(F.col("value").alias(column))
