"""Rare values that are one typing slip away from a much more frequent one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ("Country", "Product_Code")
RATIO = 10


def misspelt_values(table: DataFrame, columns: tuple[str, ...] = COLUMNS, ratio: int = RATIO) -> DataFrame:
    """``column_name, rare_value, rare_count, frequent_value, frequent_count`` for every pair of values of a
    column that differ by one character inserted, deleted or replaced, if one has ``ratio`` times the rows.

    Values compare exactly; NULL is none. Two such values become equal when at most one character
    is left out of each. Every value is therefore filed under itself and under each shorter form,
    and only values filed together are compared: the work follows the length of the distinct
    values, not the number of pairs.
    """
    together = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    values = reduce(DataFrame.unionByName, [
        together.select(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"), "rows") for name in columns])
    counts = values.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.sum("rows").alias("n"))
    shorter = F.expr("transform(sequence(0, length(value)), at -> xxhash64(concat(left(value, at), substring(value, at + 2))))")
    # Leaving out the character after the last one files the value under itself.
    filed = counts.select("column_name", "value", "n", F.explode(F.array_distinct(shorter)).alias("form"))
    rare = filed.select("column_name", "form", F.col("value").alias("rare_value"), F.col("n").alias("rare_count"))
    frequent = filed.where(F.col("n") >= ratio).select(
        "column_name", "form", F.col("value").alias("frequent_value"), F.col("n").alias("frequent_count"))
    pairs = (rare.join(frequent, ["column_name", "form"])
             .where((F.col("frequent_count") >= ratio * F.col("rare_count")) & (F.levenshtein("rare_value", "frequent_value", 1) == 1)))
    return pairs.select("column_name", "rare_value", "rare_count", "frequent_value", "frequent_count").distinct()
