"""What each category adds to a till line's net spend when the others are held equal."""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORIES = ("Country", "Product_Code", "store_id")
LARGEST_ERROR = 1e-4


def category_effects(transactions: DataFrame, columns: Sequence[str] = CATEGORIES, largest_error: float = LARGEST_ERROR) -> DataFrame:
    """An effect in pounds for each value of each column: ``column_name, value, row_count, mean_spend, effect``.

    A line's net spend is explained as the overall mean plus one effect per column. The effects
    make the squared errors of all lines plus the squared effects least, and add up to 0 over the
    lines of each column. NULL is a value of its own; lines without a finite amount don't count.

    The lines are read once, to count how often values of different columns meet. The equations
    are then solved on those counts by conjugate gradients: each step joins the counts with one
    row per value, and only a few sums per column reach the driver. Steps go on until no effect
    can be off by more than ``largest_error`` pounds.
    """
    spark = transactions.sparkSession
    names = list(dict.fromkeys(columns))
    cells = (transactions.where(F.abs("net_spend_amt") < float("inf")).groupBy(*names)
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_spend_amt").alias("spend")).checkpoint())
    total = cells.agg(F.sum("lines"), F.sum("spend")).first()
    schema = "column_name string, value string, row_count bigint, mean_spend double, effect double"
    if not total[0]:
        return spark.createDataFrame([], schema)
    mean = total[1] / total[0]

    # A value's key is its column's number and its text; NULL has none.
    keys = [F.struct(F.lit(place).alias("place"), F.col(name).isNull().alias("missing"),
                     F.coalesce(F.col(name).cast("string"), F.lit("")).alias("text")) for place, name in enumerate(names)]
    meetings = [F.struct(a.alias("key"), b.alias("other")) for a in keys for b in keys if a is not b]
    counts = None
    if meetings:
        counts = (cells.select(F.explode(F.array(*meetings)).alias("meeting"), "lines").groupBy("meeting.key", "meeting.other")
                  .agg(F.sum("lines").alias("lines")).checkpoint())
    count, rest, step, pull = map(F.col, ("row_count", "rest", "step", "pull"))
    values = (cells.select(F.explode(F.array(*keys)).alias("key"), "lines", "spend").groupBy("key")
              .agg(F.sum("lines").alias("row_count"), F.sum("spend").alias("spend"))
              .select("key", "row_count", (F.col("spend") / count).alias("mean_spend"), F.lit(0.0).alias("effect"),
                      (F.col("spend") - mean * count).alias("rest"), F.lit(0.0).alias("step")).checkpoint())

    def by_column(amounts: dict[int, float]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for pair in amounts.items() for x in pair]), F.col("key.place"))

    weight = count + 1
    sums = values.groupBy("key.place").agg(
        F.sum(count * count / weight), F.sum(count * rest / weight), F.sum(rest * rest / weight), F.max(count)).collect()
    squares = {place: square for place, square, *_ in sums}
    most = max(row[4] for row in sums) + 1
    # Taking a multiple of the counts off the rest keeps the effects of a column adding up to 0.
    shift = {place: met / square for place, square, met, *_ in sums}
    size = sum(row[3] - shift[row[0]] * row[2] for row in sums)
    values = values.withColumn("rest", rest - by_column(shift) * count)
    turn = 0.0
    while size > 0 and sqrt(most * size) > largest_error:
        values = values.withColumn("step", rest / weight + turn * step)
        met = F.lit(0.0)
        moved = values
        if counts is not None:
            others = (counts.join(values.select(F.col("key").alias("other"), "step"), "other")
                      .groupBy("key").agg(F.sum(F.col("lines") * step).alias("met")))
            moved, met = values.join(others, "key"), F.col("met")
        moved = moved.withColumn("pull", weight * step + met).drop("met").checkpoint()
        sums = moved.groupBy("key.place").agg(
            F.sum(step * pull), F.sum(count * rest / weight), F.sum(count * pull / weight),
            F.sum(rest * rest / weight), F.sum(rest * pull / weight), F.sum(pull * pull / weight)).collect()
        length = size / sum(row[1] for row in sums)
        shift = {row[0]: (row[2] - length * row[3]) / squares[row[0]] for row in sums}
        values = (moved.withColumn("effect", F.col("effect") + length * step)
                  .withColumn("rest", rest - length * pull - by_column(shift) * count).drop("pull"))
        before, size = size, sum(row[4] - 2 * length * row[5] + length**2 * row[6] - shift[row[0]] ** 2 * squares[row[0]] for row in sums)
        turn = size / before
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("key.place") + 1)
    return values.select(name.alias("column_name"), F.when(~F.col("key.missing"), F.col("key.text")).alias("value"),
                         "row_count", "mean_spend", "effect")
