"""Loading raw till lines into a clean table, and setting aside those without a sale date.

Both tables only ever grow: a load adds the lines that neither holds yet. Loading the same
input again therefore adds nothing, and a load that was cut short is completed by the next.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tillroll.functions.dates import sale_date

DATED = "sales"
QUARANTINE = "quarantine"


def _stored(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The table in ``folder``; empty if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _dated_schema(transactions: DataFrame) -> StructType:
    others = [field for field in transactions.schema.fields if field.name not in ("transaction_id", "date_id")]
    return StructType([transactions.schema["transaction_id"], StructField("sale_date", DateType()),
                       StructField("year", IntegerType()), StructField("month", IntegerType()), *others])


def load_transactions(transactions: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """Add new till lines to the tables under the folder ``store``; returns both as they then stand.

    Lines sharing a transaction_id are copies and are kept once. Lines with a sale date go to
    the first table, divided by year and month, with ``sale_date, year, month`` in place of
    ``date_id``. The rest go to the second as they are, with a ``reason``: ``missing`` if
    date_id is NULL or blank, else ``unreadable``. Only one load may write to a store at a time.
    """
    spark = transactions.sparkSession
    dated_schema = _dated_schema(transactions)
    quarantine_schema = StructType([*transactions.schema.fields, StructField("reason", StringType())])
    dated_folder, quarantine_folder = f"{store.rstrip('/')}/{DATED}", f"{store.rstrip('/')}/{QUARANTINE}"
    # Copies of a line share its date, so of the stored lines only the months in this load are read.
    day = sale_date("date_id")
    months = transactions.select(F.year(day).alias("year"), F.month(day).alias("month")).distinct().where("year IS NOT NULL").collect()
    years = {row["year"] for row in months}
    same_months = reduce(or_, [(F.col("year") == year) & F.col("month").isin([row["month"] for row in months if row["year"] == year])
                               for year in years], F.lit(False))
    known = (_stored(spark, dated_folder, dated_schema).where(same_months).select("transaction_id")
             .unionByName(_stored(spark, quarantine_folder, quarantine_schema).select("transaction_id")))
    new = transactions.dropDuplicates(["transaction_id"]).join(known, "transaction_id", "left_anti").withColumn("sale_date", day)

    # Rebalancing gives each month few files, and a month with very many lines several tasks.
    dated = new.where("sale_date IS NOT NULL").withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date"))
    (dated.select(dated_schema.names).hint("rebalance", F.col("year"), F.col("month"))
     .write.mode("append").partitionBy("year", "month").parquet(dated_folder))
    reason = F.when(F.coalesce("date_id", F.lit("")).rlike(r"^\s*\z"), "missing").otherwise("unreadable")
    (new.where("sale_date IS NULL").withColumn("reason", reason).select(quarantine_schema.names)
     .write.mode("append").parquet(quarantine_folder))
    return (_stored(spark, dated_folder, dated_schema).select(dated_schema.names),
            _stored(spark, quarantine_folder, quarantine_schema))
