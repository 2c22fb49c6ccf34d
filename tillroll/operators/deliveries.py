"""What changed between two deliveries of the same export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_changes(older: DataFrame, newer: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows added, removed and changed per ``key``: ``<key>, added_rows, removed_rows, changed_rows, changed_columns``.

    Equal rows (NULL equals NULL) cancel out one for one, so a row present three times and then
    twice is one removed row. Of the rows left under a key, as many as both deliveries have are
    changed. ``changed_columns`` names the columns whose values differ between them, in table
    order. Keys without a difference are absent. Both deliveries need the same columns.
    """
    columns = older.columns
    counted = (older.withColumn("_side", F.lit(1)).unionByName(newer.withColumn("_side", F.lit(-1)))
               .groupBy(*columns).agg(F.sum("_side").alias("_left")).where("_left != 0"))
    was, now = F.col("_left") > 0, F.col("_left") < 0
    others = [name for name in columns if name != key]

    def span(side, name):
        """Between which values a column lies on one side; a struct, so that NULLs take part."""
        value = F.when(side, F.struct(F.col(name).alias("value")))
        return F.struct(F.min(value).alias("least"), F.max(value).alias("most"))

    found = counted.groupBy(key).agg(
        F.coalesce(F.sum(F.when(was, F.col("_left"))), F.lit(0)).alias("_was"),
        F.coalesce(F.sum(F.when(now, -F.col("_left"))), F.lit(0)).alias("_now"),
        *[F.struct(span(was, name).alias("was"), span(now, name).alias("now")).alias(f"_{k}") for k, name in enumerate(others)])
    changed = F.least("_was", "_now")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_{k}.was").eqNullSafe(F.col(f"_{k}.now")), F.lit(name)) for k, name in enumerate(others)]))
    return found.select(key, (F.col("_now") - changed).alias("added_rows"), (F.col("_was") - changed).alias("removed_rows"),
                        changed.alias("changed_rows"),
                        F.when(changed > 0, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
