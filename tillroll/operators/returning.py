"""How likely each loyalty card is to be used again soon."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_date

LAST_DAY = "2011-12-03"
DAYS_AHEAD = 28
_HABITS = ["visits", "days_since", "days_known"]


def _habits(visits: DataFrame, day: Column) -> DataFrame:
    """Each card used up to ``day``: how often, how long ago and since when, as logarithms."""
    return (visits.where(F.col("day") <= day).groupBy("card_id")
            .agg(F.log1p(F.count(F.lit(1))).alias("visits"), F.log1p(F.datediff(day, F.max("day"))).alias("days_since"),
                 F.log1p(F.datediff(day, F.min("day"))).alias("days_known")))


def card_return_forecast(transactions: DataFrame, last_day: str = LAST_DAY, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """The probability that a card is used in the days after ``last_day``: ``card_id, return_probability``.

    A logistic regression learns from the period of the same length that ends on ``last_day``:
    from how cards had been used before it, and which of them were used in it. Later sales are
    not looked at. Every card used by ``last_day`` gets a probability. Where no card had been used before
    that period there is nothing to learn from, and all get 0.5.
    """
    last = F.lit(last_day).cast("date")
    earlier = F.date_sub(last, days_ahead)
    visits = (transactions.where("card_id IS NOT NULL").select("card_id", sale_date("date_id").alias("day"))
              .where(F.col("day") <= last).distinct().checkpoint())
    came_back = visits.where(F.col("day") > earlier).select("card_id").distinct().withColumn("came_back", F.lit(1.0))
    known = _habits(visits, earlier).join(came_back, "card_id", "left").fillna(0.0, ["came_back"])
    cards = _habits(visits, last)
    if known.isEmpty():
        return cards.select("card_id", F.lit(0.5).alias("return_probability"))
    features = VectorAssembler(inputCols=_HABITS, outputCol="habits")
    model = LogisticRegression(featuresCol="habits", labelCol="came_back", regParam=1e-4).fit(features.transform(known))
    return model.transform(features.transform(cards)).select(
        "card_id", vector_to_array("probability")[1].alias("return_probability"))
