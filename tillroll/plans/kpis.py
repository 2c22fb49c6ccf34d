"""Headline-count jobs over a data folder's ``transactions``, ``stores`` and ``cards``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cards as card_ops
from tillroll.operators import kpis as ops
from tillroll.plans.sql import SALE_DATE
from tillroll.sources.json import json_records
from tillroll.sources.tables import read_table

TRANSACTION_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS transaction_count FROM transactions"

STORE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS store_count FROM stores"

USER_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS user_count FROM cards"

DISTINCT_VALUES_SQL = "SELECT DISTINCT Country FROM transactions"

DISTINCT_PRODUCTS_SQL = "SELECT DISTINCT Product_Code FROM transactions"

PRODUCT_COUNT_SQL = ("SELECT CAST(count(*) AS BIGINT) AS product_count "
                     "FROM (SELECT DISTINCT Product_Code FROM transactions)")

COUNTRY_COUNT_SQL = ("SELECT CAST(count(*) AS BIGINT) AS country_count "
                     "FROM (SELECT DISTINCT Country FROM transactions)")

KPI_SUMMARY_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM transactions) AS transaction_count,
       (SELECT CAST(count(*) AS BIGINT) FROM stores) AS store_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT Product_Code FROM transactions)) AS product_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT Country FROM transactions)) AS country_count,
       (SELECT CAST(count(*) AS BIGINT) FROM cards) AS user_count
"""

KPI_JSON_SQL = f"""
SELECT CAST(json_object('transaction_count', transaction_count, 'store_count', store_count,
                        'product_count', product_count, 'country_count', country_count,
                        'user_count', user_count) AS VARCHAR) AS record
FROM ({KPI_SUMMARY_SQL})
"""

COUNTRY_VARIANTS_SQL = """
WITH v AS (SELECT Country AS variant, count(*) AS rows FROM transactions GROUP BY 1)
SELECT lower(trim(replace(variant, '.', ''))) AS canonical, variant, CAST(rows AS BIGINT) AS rows,
       CAST(count(*) OVER (PARTITION BY lower(trim(replace(variant, '.', '')))) AS BIGINT) AS variants
FROM v
"""

CARD_ACTIVITY_SQL = """
WITH tiers AS (
  SELECT card_id, tier FROM (
    SELECT card_id, issued_on, coalesce(lower(trim(card_tier)), 'unknown') AS tier FROM cards
    WHERE card_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY issued_on DESC NULLS LAST, tier DESC) = 1),
per_card AS (
  SELECT card_id, count(*) AS n, sum(CAST(net_spend_amt AS DECIMAL(38, 8))) AS amount
  FROM transactions GROUP BY card_id)
SELECT CASE WHEN p.card_id IS NULL THEN 'guest' ELSE coalesce(t.tier, 'unregistered') END AS card_tier,
       CAST(count(p.card_id) AS BIGINT) AS cards,
       CAST(sum(p.n) AS BIGINT) AS transaction_count,
       CAST(round(sum(p.amount), 2) AS DOUBLE) AS net_spend_amt
FROM per_card p LEFT JOIN tiers t ON t.card_id = p.card_id
GROUP BY 1
"""

STORE_KPIS_SQL = """
WITH per_store AS (
  SELECT store_id, count(*) AS transaction_count,
         count(DISTINCT Product_Code) + max(CASE WHEN Product_Code IS NULL THEN 1 ELSE 0 END) AS product_count,
         count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS country_count,
         count(DISTINCT card_id) AS card_count
  FROM transactions GROUP BY store_id),
register AS (SELECT store_id, max(store_name) AS store_name FROM stores GROUP BY store_id)
SELECT coalesce(p.store_id, r.store_id) AS store_id, r.store_name,
       CAST(coalesce(p.transaction_count, 0) AS BIGINT) AS transaction_count,
       CAST(coalesce(p.product_count, 0) AS BIGINT) AS product_count,
       CAST(coalesce(p.country_count, 0) AS BIGINT) AS country_count,
       CAST(coalesce(p.card_count, 0) AS BIGINT) AS card_count
FROM per_store p FULL OUTER JOIN register r ON p.store_id = r.store_id
"""

_CHANGES = ", ".join(
    f"CASE WHEN p.{c}_count > 0 THEN CAST(round(CAST(100 * (m.{c}_count - p.{c}_count) AS DECIMAL(18, 0)) / p.{c}_count, 1) AS DOUBLE) END "
    f"AS {c}_change" for c in ("transaction", "store", "product", "country", "user"))
KPI_MONTHLY_CHANGE_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', d) AS first_day, count(*) AS transaction_count, count(DISTINCT store_id) AS store_count,
         count(DISTINCT Product_Code) + max(CASE WHEN Product_Code IS NULL THEN 1 ELSE 0 END) AS product_count,
         count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS country_count,
         count(DISTINCT card_id) AS user_count
  FROM (SELECT *, {SALE_DATE} AS d FROM transactions) WHERE d IS NOT NULL GROUP BY 1)
SELECT CAST(year(m.first_day) AS INTEGER) AS year, CAST(month(m.first_day) AS INTEGER) AS month,
       m.transaction_count, m.store_count, m.product_count, m.country_count, m.user_count, {_CHANGES}
FROM m LEFT JOIN m p ON p.first_day + INTERVAL 1 MONTH = m.first_day
"""


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "transactions"),
            read_table(spark, data_dir, "stores"),
            read_table(spark, data_dir, "cards"))


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of transactions, repeats included."""
    return ops.row_count(read_table(spark, data_dir, "transactions"), "transaction_count")


def store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the store register."""
    return ops.row_count(read_table(spark, data_dir, "stores"), "store_count")


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the card registrations; each row counts as one user."""
    return ops.row_count(read_table(spark, data_dir, "cards"), "user_count")


def distinct_values(spark: SparkSession, data_dir: str, column: str = "Country") -> DataFrame:
    """Distinct values of a transactions column (shoppers' countries by default)."""
    return ops.distinct_values(read_table(spark, data_dir, "transactions"), column)


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct product code sold, compared exactly."""
    return ops.distinct_values(read_table(spark, data_dir, "transactions"), "Product_Code")


def product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct product codes sold, NULL counting as one."""
    return ops.distinct_count(read_table(spark, data_dir, "transactions"), "Product_Code", "product_count")


def country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct shopper countries, NULL counting as one."""
    return ops.distinct_count(read_table(spark, data_dir, "transactions"), "Country", "country_count")


def product_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the distinct product codes sold (exact for small counts)."""
    return ops.approx_distinct_count(read_table(spark, data_dir, "transactions"), "Product_Code",
                                     "product_count")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five headline counts in one row; each table is scanned once."""
    return ops.kpi_summary(*_tables(spark, data_dir))


def kpi_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five headline counts with sketch-estimated distinct counts."""
    return ops.kpi_summary_approx(*_tables(spark, data_dir))


def kpi_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five headline counts as one JSON object ``record``."""
    return json_records(ops.kpi_summary(*_tables(spark, data_dir)))


def country_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of the shoppers' country with its rows, under a canonical key."""
    return ops.value_variants(read_table(spark, data_dir, "transactions"), "Country")


def card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and net spend by loyalty-card tier, guests and unregistered cards apart."""
    return card_ops.card_activity(read_table(spark, data_dir, "transactions"),
                                  read_table(spark, data_dir, "cards"))


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts per store, stores without sales included."""
    return ops.store_kpis(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "stores"))


def kpi_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts per calendar month with the percentage change on the month before."""
    return ops.kpi_monthly_change(read_table(spark, data_dir, "transactions"))
