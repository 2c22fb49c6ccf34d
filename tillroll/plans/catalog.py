"""Export-folder catalog jobs over a data folder's ``file_listing`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sizes import human_bytes as size_text_of
from tillroll.functions.sizes import path_name
from tillroll.operators import catalog as ops
from tillroll.plans.sql import ENTRY_NAME, PARENT_PATH, SIZE_TEXT
from tillroll.sources.tables import read_table

HUMAN_BYTES_SQL = f"SELECT entry_path, {SIZE_TEXT} AS size_text FROM file_listing"

PATH_BASENAME_SQL = f"SELECT entry_path, {ENTRY_NAME} AS name FROM file_listing"

_ENTRIES = f"SELECT *, {PARENT_PATH} AS parent_path, {ENTRY_NAME} AS name FROM file_listing"

FILE_CATALOG_SQL = f"""
SELECT parent_path, name, size_bytes, {SIZE_TEXT} AS size_text, entry_path
FROM ({_ENTRIES}) WHERE entry_kind = 'file'
"""

DIRECTORY_CATALOG_SQL = f"""
WITH folders AS ({_ENTRIES} WHERE entry_kind = 'dir')
SELECT c.parent_path, regexp_extract(c.parent_path, '[^/\\\\]*$') AS parent_name, c.name, c.entry_path
FROM folders c WHERE c.parent_path IN (SELECT entry_path FROM folders)
"""

DATA_FOLDER_BROWSER_SQL = f"""
WITH entries AS ({_ENTRIES}),
     roots AS (SELECT entry_path FROM entries
               WHERE entry_kind = 'dir'
                 AND (parent_path IS NULL OR parent_path NOT IN (SELECT entry_path FROM file_listing)))
SELECT parent_path AS root_path, regexp_extract(parent_path, '[^/\\\\]*$') AS root_name,
       entry_kind AS kind, name, entry_path,
       CASE WHEN entry_kind = 'file' THEN size_bytes END AS size_bytes,
       CASE WHEN entry_kind = 'file' THEN {SIZE_TEXT} END AS size_text
FROM entries WHERE parent_path IN (SELECT entry_path FROM roots)
"""

FOLDER_SIZES_SQL = f"""
SELECT entry_path, file_count, folder_count, size_bytes, {SIZE_TEXT} AS size_text
FROM (SELECT f.entry_path, count(*) FILTER (e.entry_kind = 'file') AS file_count, count(*) FILTER (e.entry_kind = 'dir') AS folder_count,
             CAST(coalesce(sum(e.size_bytes) FILTER (e.entry_kind = 'file'), 0) AS BIGINT) AS size_bytes
      FROM file_listing f LEFT JOIN file_listing e
        ON starts_with(e.entry_path, f.entry_path || '/') OR starts_with(e.entry_path, f.entry_path || '\\')
      WHERE f.entry_kind = 'dir' GROUP BY f.entry_path)
"""


def human_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entry_path, size_text``: each listed size as readable text."""
    listing = read_table(spark, data_dir, "file_listing")
    return listing.select("entry_path", size_text_of("size_bytes").alias("size_text"))


def path_basename(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entry_path, name``: the last segment of each listed path."""
    listing = read_table(spark, data_dir, "file_listing")
    return listing.select("entry_path", path_name("entry_path").alias("name"))


def file_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Files directly inside each listed folder (or inside ``root``), with readable sizes."""
    return ops.file_catalog(read_table(spark, data_dir, "file_listing"), root)


def directory_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each listed folder's immediate subfolders (or those of ``root``)."""
    return ops.directory_catalog(read_table(spark, data_dir, "file_listing"), root)


def data_folder_browser(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The entries directly inside ``root`` (by default inside every top folder)."""
    return ops.folder_browser(read_table(spark, data_dir, "file_listing"), root)


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, subfolders and bytes that each folder holds at any depth."""
    return ops.folder_sizes(read_table(spark, data_dir, "file_listing"))
