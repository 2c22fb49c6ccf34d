"""What the columns of a table hold, and how strongly they depend on each other.

Values are counted first, with repeats combined before the shuffle, so a value that fills
most of a column costs one row per task. Everything else is worked out from the counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY_COLUMNS = ("Country", "Product_Code", "store_id")


def column_profile(table: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``table``: how full it is, and its values.

    Columns ``table_name, position, column_name, row_count, null_count, distinct_count,
    top_count, top_value, min_value, max_value``. Counts are exact and leave NULL out of the
    values; empty text is a value. Each column is read by a scan of its own, so the table is
    read once in all.
    """
    return reduce(DataFrame.unionByName, [_profile(table, table_name, place, name) for place, name in enumerate(table.columns, 1)])


def _profile(table: DataFrame, table_name: str, position: int, name: str) -> DataFrame:
    values = table.select(F.col(f"`{name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    filled = F.col("value").isNotNull()
    top = F.max(F.when(filled, F.struct("rows", "value")))
    return values.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"), F.coalesce(F.sum(F.when(~filled, F.col("rows"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), top.alias("top"), F.min("value").alias("least"), F.max("value").alias("greatest"),
    ).select(
        F.lit(table_name).alias("table_name"), F.lit(position).alias("position"), F.lit(name).alias("column_name"),
        "row_count", "null_count", "distinct_count", F.coalesce("top.rows", F.lit(0)).alias("top_count"),
        F.col("top.value").cast("string").alias("top_value"), F.col("least").cast("string").alias("min_value"),
        F.col("greatest").cast("string").alias("max_value"))


def category_association(table: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Pearson's chi-square and Cramér's V for every two of ``columns``, in their order.

    Columns ``column_a, column_b, row_count, values_a, values_b, degrees_of_freedom,
    chi_square, cramers_v``. NULL is a value of its own. Both measures are NULL if a column has
    fewer than two values.
    """
    cells = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    return reduce(DataFrame.unionByName, [_association(cells, a, b) for a, b in combinations(columns, 2)])


def _association(cells: DataFrame, column_a: str, column_b: str) -> DataFrame:
    # Inside a struct, NULL joins and counts like any other value.
    seen = cells.groupBy(F.struct(column_a).alias("a"), F.struct(column_b).alias("b")).agg(F.sum("rows").alias("seen"))
    with_a = seen.groupBy("a").agg(F.sum("seen").alias("rows_a"))
    with_b = seen.groupBy("b").agg(F.sum("seen").alias("rows_b"))
    total = cells.select(F.sum("rows")).scalar()
    expected = F.col("rows_a").cast("double") * F.col("rows_b") / total
    # Combinations that never occur add what was expected of them: all that the others leave.
    chi_square = F.sum((F.col("seen") - F.col("expected")) ** 2 / F.col("expected")) + F.sum("seen") - F.sum("expected")
    measured = (F.col("values_a") > 1) & (F.col("values_b") > 1)
    return (seen.join(with_a, "a").join(with_b, "b").withColumn("expected", expected)
            .agg(F.coalesce(F.sum("seen"), F.lit(0)).alias("row_count"), F.count_distinct("a").alias("values_a"),
                 F.count_distinct("b").alias("values_b"), chi_square.alias("chi"))
            .select(F.lit(column_a).alias("column_a"), F.lit(column_b).alias("column_b"), "row_count", "values_a", "values_b",
                    ((F.col("values_a") - 1) * (F.col("values_b") - 1)).alias("degrees_of_freedom"),
                    F.when(measured, F.col("chi")).alias("chi_square"),
                    F.when(measured, F.sqrt(F.col("chi") / (F.col("row_count") * (F.least("values_a", "values_b") - 1)))).alias("cramers_v")))
