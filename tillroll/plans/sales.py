"""Monthly sales jobs over a data folder's ``transactions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import breaks, subtotals
from tillroll.operators import sales as ops
from tillroll.plans.sql import MONTHLY_TOTALS, SALE_DATE
from tillroll.plans.workspace import fresh_folder
from tillroll.sources.json import json_records as to_json_records
from tillroll.sources.json import read_json_text, write_json_lines
from tillroll.sources.tables import read_table

# Layout of the sale-date text the patterned monthly job reads by default.
DEFAULT_DATE_LAYOUT = "d/M/yyyy"

MONTHLY_SALES_SQL = f"{MONTHLY_TOTALS} ORDER BY month NULLS FIRST, year NULLS FIRST"

ORDER_BY_MONTH_SQL = MONTHLY_SALES_SQL

EXCLUDE_YEAR_SQL = f"SELECT * FROM ({MONTHLY_TOTALS}) WHERE year IS DISTINCT FROM 2010"

_SLOTS = ", ".join(f"max(net_spend_amt) FILTER (WHERE month = {m})" for m in range(1, 13))
MONTHLY_SERIES_SQL = (f"SELECT year, [{_SLOTS}]::DOUBLE[] AS amounts "
                      f"FROM ({MONTHLY_TOTALS}) WHERE year IS NOT NULL GROUP BY year")

MONTHLY_SALES_CHART_SQL = f"""
WITH totals AS ({MONTHLY_TOTALS}),
     years AS (SELECT DISTINCT year FROM totals WHERE year IS NOT NULL AND year <> 2010),
     months AS (SELECT CAST(m AS INTEGER) AS month,
                       ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'][m] AS label
                FROM range(1, 13) r(m))
SELECT y.year, m.month, m.label, t.net_spend_amt
FROM years y CROSS JOIN months m
LEFT JOIN totals t ON t.year = y.year AND t.month = m.month
"""

MONTHLY_SALES_PATTERNED_SQL = """
SELECT CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       CAST(round(sum(CAST(net_spend_amt AS DECIMAL(38, 8))), 2) AS DOUBLE) AS net_spend_amt
FROM (SELECT CAST(try_strptime(date_id, '%d/%m/%Y') AS DATE) AS d, net_spend_amt FROM transactions)
GROUP BY 1, 2 ORDER BY month NULLS FIRST, year NULLS FIRST
"""


MONTHLY_SALES_BY_STORE_SQL = f"""
WITH parts AS (
  SELECT store_id, CAST(month(sale_date) AS INTEGER) AS month, CAST(year(sale_date) AS INTEGER) AS year,
         CAST(round(sum(CAST(net_spend_amt AS DECIMAL(38, 8))), 2) AS DOUBLE) AS net_spend_amt
  FROM (SELECT store_id, {SALE_DATE} AS sale_date, net_spend_amt FROM transactions)
  GROUP BY 1, 2, 3)
SELECT p.store_id, s.store_name, p.month, p.year, p.net_spend_amt
FROM parts p LEFT JOIN stores s ON s.store_id = p.store_id
"""

MONTHLY_SALES_DEDUPLICATED_SQL = MONTHLY_TOTALS.replace(
    "FROM transactions", "FROM (SELECT DISTINCT ON (transaction_id) * FROM transactions)"
) + " ORDER BY month NULLS FIRST, year NULLS FIRST"

LATE_LOAD_REPORT_SQL = f"""
WITH b AS (
  SELECT sale_date, net_spend_amt,
         CASE WHEN sale_date IS NULL OR loaded_at IS NULL THEN NULL
              ELSE floor((epoch(loaded_at) - (sale_date - DATE '1970-01-01') * 86400) / 86400) END AS days_late
  FROM (SELECT {SALE_DATE} AS sale_date, loaded_at, net_spend_amt FROM transactions)),
c AS (
  SELECT sale_date, net_spend_amt,
         CASE WHEN days_late IS NULL THEN NULL WHEN days_late >= 121 THEN 6 WHEN days_late >= 32 THEN 5
              WHEN days_late >= 8 THEN 4 WHEN days_late >= 2 THEN 3 WHEN days_late >= 1 THEN 2
              WHEN days_late >= 0 THEN 1 ELSE 0 END AS band
  FROM b)
SELECT CAST(month(sale_date) AS INTEGER) AS month, CAST(year(sale_date) AS INTEGER) AS year,
       ['before the sale day', 'same day', 'next day', '2-7 days', '8-31 days', '32-120 days', 'over 120 days'][band + 1] AS lateness,
       CAST(band AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS rows,
       CAST(round(sum(CAST(net_spend_amt AS DECIMAL(38, 8))), 2) AS DOUBLE) AS net_spend_amt
FROM c GROUP BY 1, 2, band ORDER BY year NULLS FIRST, month NULLS FIRST, band
"""

SALES_SUBTOTALS_SQL = """
SELECT Country, store_format, Product_Code, grouping(Country) = 1 AS all_countries, grouping(store_format) = 1 AS all_formats,
       grouping(Product_Code) = 1 AS all_products, count(*) AS transaction_count,
       CAST(round(sum(CAST(net_spend_amt AS DECIMAL(38, 8))), 2) AS DOUBLE) AS net_spend
FROM (SELECT t.Country, s.store_format, t.Product_Code, t.net_spend_amt FROM transactions t LEFT JOIN stores s USING (store_id))
GROUP BY CUBE (Country, store_format, Product_Code)
"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net spend per calendar month and year, rounded to pence, ordered by month then year."""
    return ops.monthly_sales(read_table(spark, data_dir, "transactions"))


def order_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly totals in the report's order: month, then year, NULL first."""
    return ops.order_by_month(ops.monthly_totals(read_table(spark, data_dir, "transactions")))


def exclude_year(spark: SparkSession, data_dir: str, year: int = ops.DEFAULT_EXCLUDED_YEAR) -> DataFrame:
    """Monthly totals without one year (2010 by default); the no-date group stays."""
    return ops.exclude_year(ops.monthly_totals(read_table(spark, data_dir, "transactions")), year)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve monthly amounts per year, January first."""
    return ops.monthly_series(ops.monthly_totals(read_table(spark, data_dir, "transactions")))


def monthly_sales_chart(spark: SparkSession, data_dir: str,
                        excluded_year: int = ops.DEFAULT_EXCLUDED_YEAR) -> DataFrame:
    """The chart's data: twelve labelled month slots per year except the excluded one."""
    return ops.monthly_chart(ops.monthly_totals(read_table(spark, data_dir, "transactions")), excluded_year)


def monthly_sales_patterned(spark: SparkSession, data_dir: str,
                            layout: str = DEFAULT_DATE_LAYOUT) -> DataFrame:
    """Monthly totals when the sale date text follows ``layout`` (``d/M/yyyy`` by default)."""
    return ops.monthly_totals_with_layout(read_table(spark, data_dir, "transactions"), layout)


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly totals as JSON lines, published to a new folder and read back as text.

    The records are written by the executors under the session's shared folder;
    the returned DataFrame reads exactly what was written.
    """
    out = fresh_folder(spark, "monthly-json-records")
    publish_monthly_sales(read_table(spark, data_dir, "transactions"), out)
    return read_json_text(spark, out)


def monthly_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly totals as JSON object text, one ``record`` per row, without writing."""
    return to_json_records(ops.monthly_sales(read_table(spark, data_dir, "transactions")))


def publish_monthly_sales(transactions: DataFrame, out: str) -> None:
    """Write the monthly sales as JSON lines, ordered by month then year, into ``out``."""
    write_json_lines(ops.monthly_sales(transactions), out)


def monthly_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net spend per store and calendar month, with the store's registered name."""
    return ops.monthly_sales_by_store(read_table(spark, data_dir, "transactions"),
                                      read_table(spark, data_dir, "stores"))


def monthly_sales_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales counting each re-sent till line once."""
    return ops.monthly_sales_deduplicated(read_table(spark, data_dir, "transactions"))


def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and net spend per sale month by how long after the sale they were loaded."""
    return ops.late_load_report(read_table(spark, data_dir, "transactions"))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net spend by country, store format and product, with all subtotals."""
    return subtotals.sales_subtotals(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "stores"))


def store_sales_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a store's level of daily sales shifts."""
    return breaks.store_sales_breaks(read_table(spark, data_dir, "transactions"))
