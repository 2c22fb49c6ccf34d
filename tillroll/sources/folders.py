"""A listing table built from a real folder tree, so the catalogs can browse it.

Spark's ``binaryFile`` source lists the files under a root through its file
index (in parallel for large trees); only the ``path``, ``length`` and
``modificationTime`` columns are selected, so no file content is read. Folders
are derived from the file paths: every ancestor folder between the root and a
file gets one ``dir`` row. As with all Spark readers, names starting with ``_``
or ``.`` are skipped; the ``binaryFile`` source also skips empty files, and
folders holding no files do not appear. For a complete picture of such files,
build the listing with a file-system walk and use the catalogs on that table.

Paths in the result start with the root exactly as given, followed by the
path below it, so ``file_catalog(listing, root)`` and friends match on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.csv import path_below


def listing_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """``entry_path, entry_kind, size_bytes, modified_at`` for the files and folders under ``root``."""
    root = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    relative = path_below(F.col("path"), root)
    below = files.select(relative.alias("relative"), "length", "modificationTime")
    file_rows = below.select(F.concat(F.lit(root + "/"), "relative").alias("entry_path"),
                             F.lit("file").alias("entry_kind"),
                             F.col("length").cast("bigint").alias("size_bytes"),
                             F.col("modificationTime").alias("modified_at"))
    parts = F.split("relative", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                            lambda depth: F.when(depth == 0, F.lit(root)).otherwise(
                                F.concat(F.lit(root + "/"), F.array_join(F.slice(parts, 1, depth), "/"))))
    folder_rows = (below.select(F.explode(ancestors).alias("entry_path")).distinct()
                   .select("entry_path", F.lit("dir").alias("entry_kind"),
                           F.lit(None).cast("bigint").alias("size_bytes"),
                           F.lit(None).cast("timestamp").alias("modified_at")))
    return file_rows.unionByName(folder_rows)
