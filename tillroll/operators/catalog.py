"""Catalogs of the export folders, built from a listing table.

A listing has one row per file or folder: ``entry_path``, ``entry_kind``
(``file`` or ``dir``), ``size_bytes``. Paths may be POSIX or Windows style; an
entry's parent is its path up to the last ``/`` or ``\\`` and its name the text
after it. Paths compare exactly, case included.

Filtering by a given root is a narrow, shuffle-free scan. Finding folders whose
parent is (or is not) listed is a semi or anti join on path strings. In each of
those joins one side is a set of folder paths. The length of all folder paths is
summed first (a scan of one column with the filter pushed down); up to
:data:`BROADCAST_PATH_BYTES` that side is broadcast, so the listing itself is
never shuffled and a hot parent folder (a tree's top folder can hold most of the
files) cannot skew anything. Above the limit the joins shuffle both sides, and
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sizes import human_bytes, path_name, path_parent

# Folder-path sets up to this size are broadcast.
BROADCAST_PATH_BYTES = 64 << 20
# What a row of a broadcast table takes besides its text.
_ROW_BYTES = 32


def folder_path_bytes(listing: DataFrame) -> int:
    """Size of all folder paths: the bound on every folder-path set joined here."""
    size = F.sum(F.coalesce(F.octet_length("entry_path"), F.lit(0)) + _ROW_BYTES)
    return listing.where(F.col("entry_kind") == "dir").agg(size).first()[0] or 0


def _small_side(paths: DataFrame, path_bytes: int) -> DataFrame:
    """Broadcast a folder-path set when the size of all folder paths shows it is small."""
    return F.broadcast(paths) if path_bytes <= BROADCAST_PATH_BYTES else paths


def _inside(root: str):
    """Entries whose parent is ``root``. The prefix test is implied by it and is
    pushed into the Parquet scan, where it skips row groups of other folders."""
    return F.col("entry_path").startswith(root) & (F.col("parent_path") == F.lit(root))


def with_path_parts(listing: DataFrame, path_col: str = "entry_path") -> DataFrame:
    """Add ``parent_path`` and ``name`` derived from the entry path."""
    return listing.withColumn("parent_path", path_parent(path_col)).withColumn("name", path_name(path_col))


def file_catalog(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Files directly inside ``root`` (or every file without a root).

    Columns ``parent_path, name, size_bytes, size_text, entry_path``. Hidden,
    marker and empty files are listed; folders are not.
    """
    entries = with_path_parts(listing.where(F.col("entry_kind") == "file"))
    if root is not None:
        entries = entries.where(_inside(root))
    return entries.select("parent_path", "name",
                          F.col("size_bytes").cast("bigint").alias("size_bytes"),
                          human_bytes("size_bytes").alias("size_text"),
                          "entry_path")


def directory_catalog(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Folders and their immediate subfolders.

    With ``root``: the folders whose parent is ``root``. Without: every folder
    whose parent is itself a listed folder (their paths are measured first, one
    small job, to choose the join). Columns ``parent_path, parent_name, name,
    entry_path``. ``key=value`` folders are ordinary folders here.
    """
    folders = with_path_parts(listing.where(F.col("entry_kind") == "dir"))
    if root is not None:
        children = folders.where(_inside(root))
    else:
        listed = _small_side(folders.select(F.col("entry_path").alias("_folder")), folder_path_bytes(listing))
        children = folders.join(listed, folders["parent_path"] == listed["_folder"], "left_semi")
    return children.select("parent_path",
                           path_name("parent_path").alias("parent_name"),
                           "name", "entry_path")


def top_folders(listing: DataFrame, path_bytes: int | None = None) -> DataFrame:
    """Folders whose parent is not in the listing (one ``entry_path`` column).

    Only listed paths that are some folder's parent matter, so the listing is
    first reduced to those by a semi join against the folders' parents (a set
    no larger than the folders' own paths); the anti join then runs between two
    folder-sized sides instead of shuffling every entry path.
    """
    size = folder_path_bytes(listing) if path_bytes is None else path_bytes
    folders = with_path_parts(listing.where(F.col("entry_kind") == "dir"))
    parents = folders.select(F.col("parent_path").alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    listed = listing.select(F.col("entry_path").alias("_listed"))
    parents = _small_side(parents, size)
    listed_parents = _small_side(listed.join(parents, listed["_listed"] == parents["_parent"], "left_semi").distinct(), size)
    return (folders.join(listed_parents, folders["parent_path"] == listed_parents["_listed"], "left_anti")
            .select("entry_path"))


def folder_browser(listing: DataFrame, root: str | None = None) -> DataFrame:
    """What a folder view shows: the entries directly inside a root folder.

    With ``root``: that folder. Without: every top folder (see :func:`top_folders`;
    their paths are measured first, one small job, to choose the joins).
    Columns ``root_path, root_name, kind, name, entry_path, size_bytes,
    size_text``; folders have NULL sizes. Deeper entries do not appear.
    """
    entries = with_path_parts(listing)
    if root is not None:
        inside = entries.where(_inside(root))
    else:
        path_bytes = folder_path_bytes(listing)
        roots = _small_side(top_folders(listing, path_bytes).select(F.col("entry_path").alias("_root")), path_bytes)
        inside = entries.join(roots, entries["parent_path"] == roots["_root"], "left_semi")
    is_file = F.col("entry_kind") == "file"
    size = F.when(is_file, F.col("size_bytes").cast("bigint"))
    return inside.select(F.col("parent_path").alias("root_path"),
                         path_name("parent_path").alias("root_name"),
                         F.col("entry_kind").alias("kind"),
                         "name", "entry_path",
                         size.alias("size_bytes"),
                         human_bytes(size).alias("size_text"))


def folder_sizes(listing: DataFrame) -> DataFrame:
    """What each folder holds at any depth: ``entry_path, file_count, folder_count, size_bytes, size_text``.

    Entries are first added up per parent folder, and each of these sums then goes to all folders
    above it, so a tree is never brought together in one task. Sizes that are NULL count as 0; a
    total beyond 64 bits is NULL.
    """
    is_file, is_folder = F.col("entry_kind") == "file", F.col("entry_kind") == "dir"
    size = F.when(is_file, F.col("size_bytes")).cast("decimal(20,0)")
    inside = (listing.groupBy(path_parent("entry_path").alias("parent")).agg(
        F.count_if(is_file).alias("files"), F.count_if(is_folder).alias("folders"), F.sum(size).alias("bytes"))
        .where("parent IS NOT NULL"))
    # A folder above is the path up to any of its separators.
    above = F.expr(r"""concat(array(parent), transform(
        filter(sequence(1, length(parent) + 1), place -> substring(parent, place, 1) IN ('/', '\\')),
        place -> left(parent, place - 1)))""")
    totals = (inside.withColumn("folder", F.explode(above)).groupBy("folder")
              .agg(F.sum("files").alias("files"), F.sum("folders").alias("folders"), F.sum("bytes").alias("bytes")))
    folders = listing.where(is_folder).select("entry_path")
    held = F.coalesce("bytes", F.lit(0)).try_cast("bigint")
    return folders.join(totals, folders["entry_path"] == totals["folder"], "left").select(
        "entry_path", F.coalesce("files", F.lit(0)).alias("file_count"), F.coalesce("folders", F.lit(0)).alias("folder_count"),
        held.alias("size_bytes"), human_bytes(held).alias("size_text"))
