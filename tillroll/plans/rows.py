"""Per-row jobs over ``transactions``: report columns, sale month and year, labels, rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import rows as ops
from tillroll.plans.sql import SALE_DATE
from tillroll.sources.tables import read_table

PROJECT_RENAME_SQL = f"""
SELECT {SALE_DATE} AS sale_date, net_spend_amt AS amount, Product_Code AS product, Country AS country
FROM transactions
"""

DATE_MONTH_SQL = f"SELECT transaction_id, CAST(month({SALE_DATE}) AS INTEGER) AS month FROM transactions"

DATE_YEAR_SQL = f"SELECT transaction_id, CAST(year({SALE_DATE}) AS INTEGER) AS year FROM transactions"

MONTH_LABEL_SQL = f"""
SELECT transaction_id,
       ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'][month({SALE_DATE})] AS label
FROM transactions
"""

# DuckDB rounds a double through its binary value; going through its shortest
# decimal text first gives the halves-away-from-zero result on the printed value.
ROUND_AMOUNT_SQL = """
SELECT transaction_id,
       CAST(round(CAST(CAST(net_spend_amt AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS amount
FROM transactions
"""


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sale_date, amount, product, country`` for every transaction row."""
    return ops.bind_columns(read_table(spark, data_dir, "transactions"))


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """``transaction_id, month`` of each row's sale date."""
    return ops.with_sale_month(read_table(spark, data_dir, "transactions"))


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``transaction_id, year`` of each row's sale date."""
    return ops.with_sale_year(read_table(spark, data_dir, "transactions"))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``transaction_id, label`` (``jan`` … ``dec``) of each row's sale month."""
    return ops.with_month_label(read_table(spark, data_dir, "transactions"))


def round_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """``transaction_id, amount``: each net amount rounded to pence."""
    return ops.with_rounded_amount(read_table(spark, data_dir, "transactions"))
