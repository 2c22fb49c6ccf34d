"""Jobs on whole tables of a data folder: loading, profiling, forecasting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import effects, forecast, loading, misspellings, profile
from tillroll.plans.sql import SALE_DATE
from tillroll.plans.workspace import fresh_folder
from tillroll.sources.tables import TABLES, read_table

TRANSACTIONS_LOAD_SQL = f"""
SELECT transaction_id, d AS sale_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       card_id, store_id, Product_Code, Country, quantity, net_spend_amt, loaded_at
FROM (SELECT DISTINCT ON (transaction_id) *, {SALE_DATE} AS d FROM transactions) WHERE d IS NOT NULL
"""


def _association_sql(a: str, b: str) -> str:
    return f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, n AS row_count, va AS values_a, vb AS values_b, (va - 1) * (vb - 1) AS degrees_of_freedom,
       chi AS chi_square, sqrt(chi / (n * (least(va, vb) - 1))) AS cramers_v
FROM (
  SELECT any_value(n) AS n, count(DISTINCT a) AS va, count(DISTINCT b) AS vb, sum((seen - ra * rb / n) ** 2 / (ra * rb / n)) AS chi
  FROM (SELECT {a} AS ka, row_number() OVER () AS a, count(*) AS ra FROM transactions GROUP BY {a})
  CROSS JOIN (SELECT {b} AS kb, row_number() OVER () AS b, count(*) AS rb FROM transactions GROUP BY {b})
  CROSS JOIN (SELECT count(*) AS n FROM transactions)
  LEFT JOIN (SELECT {a} AS xa, {b} AS xb, count(*) AS found FROM transactions GROUP BY ALL)
    ON xa IS NOT DISTINCT FROM ka AND xb IS NOT DISTINCT FROM kb
  CROSS JOIN LATERAL (SELECT coalesce(found, 0) AS seen))"""


CATEGORY_ASSOCIATION_SQL = " UNION ALL ".join(
    _association_sql(a, b) for a, b in (("Country", "Product_Code"), ("Country", "store_id"), ("Product_Code", "store_id")))


def transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions into new tables in the shared folder; returns the lines with a sale date."""
    dated, _ = loading.load_transactions(read_table(spark, data_dir, "transactions"), fresh_folder(spark, "transactions"))
    return dated


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each column of the four exports is, and what values it holds."""
    return reduce(DataFrame.unionByName, [profile.column_profile(read_table(spark, data_dir, name), name) for name in TABLES])


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly country, product and store depend on each other."""
    return profile.category_association(read_table(spark, data_dir, "transactions"))


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's expected net spend on the 28 days after the last complete week of sales."""
    return forecast.store_sales_forecast(read_table(spark, data_dir, "transactions"))


def misspelt_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare countries and product codes that are one typing slip away from a frequent one."""
    return misspellings.misspelt_values(read_table(spark, data_dir, "transactions"))


def category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each country, product and store adds to a till line's net spend when the others are held equal."""
    return effects.category_effects(read_table(spark, data_dir, "transactions"))
