"""Reading the retail tables from a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(``transactions``, ``cards``, ``stores``, ``file_listing``). Reads are lazy:
only the columns a query selects are read, and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("transactions", "cards", "stores", "file_listing")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
