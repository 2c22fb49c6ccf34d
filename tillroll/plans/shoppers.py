"""Jobs on shoppers and their baskets over a data folder's ``transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, cards, refunds, returning, sequences
from tillroll.operators import shoppers as ops
from tillroll.plans.sql import SALE_DATE
from tillroll.plans.workspace import fresh_folder
from tillroll.sources.tables import read_table

CARD_SEGMENTS_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (transaction_id) *, {SALE_DATE} AS d FROM transactions),
as_of AS (SELECT max(d) AS day FROM lines),
cards AS (
  SELECT card_id, max(d) AS last_sale_date, count(DISTINCT d) AS visit_days,
         CAST(round(coalesce(sum(CAST(net_spend_amt AS DECIMAL(38, 8))), 0), 2) AS DOUBLE) AS net_spend
  FROM lines WHERE card_id IS NOT NULL AND d IS NOT NULL GROUP BY card_id),
worse AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_sale_date) - 1 AS a,
         rank() OVER (ORDER BY visit_days) - 1 AS b, rank() OVER (ORDER BY net_spend) - 1 AS c FROM cards)
SELECT card_id, last_sale_date, CAST(day - last_sale_date AS INTEGER) AS recency_days, visit_days, net_spend,
       CAST(1 + 5 * a // n AS INTEGER) AS recency_score, CAST(1 + 5 * b // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * c // n AS INTEGER) AS spend_score
FROM worse, as_of
"""

CARD_RETENTION_SQL = f"""
WITH used AS (
  SELECT DISTINCT card_id, CAST(date_trunc('month', d) AS DATE) AS month
  FROM (SELECT card_id, {SALE_DATE} AS d FROM transactions) WHERE card_id IS NOT NULL AND d IS NOT NULL),
first AS (SELECT card_id, min(month) AS cohort_month FROM used GROUP BY card_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active_cards, count(*) / cohort_size AS retention
FROM used JOIN first USING (card_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (
  SELECT DISTINCT card_id, {SALE_DATE} AS d, Product_Code AS product FROM transactions
  WHERE card_id IS NOT NULL AND {SALE_DATE} IS NOT NULL AND Product_Code IS NOT NULL AND quantity > 0),
n AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT card_id, d FROM b)),
held AS (SELECT product, count(*) AS held FROM b GROUP BY product),
pairs AS (
  SELECT x.product, y.product AS other_product, count(*) AS basket_count
  FROM b x JOIN b y ON x.card_id = y.card_id AND x.d = y.d AND x.product <> y.product GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.product, p.other_product, basket_count, basket_count / baskets AS support, basket_count / h.held AS confidence,
       (basket_count / h.held) / (o.held / baskets) AS lift
FROM pairs p JOIN held h ON h.product = p.product JOIN held o ON o.product = p.other_product, n
"""

SALES_WITH_CARD_TIER_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, card_id, {SALE_DATE} AS sale_date, net_spend_amt FROM transactions),
given AS (SELECT card_id, issued_on, min(lower(trim(card_tier))) AS card_tier FROM cards GROUP BY card_id, issued_on)
SELECT l.transaction_id, l.card_id, l.sale_date, l.net_spend_amt, g.card_tier
FROM lines l LEFT JOIN given g ON g.card_id = l.card_id AND l.sale_date IS NOT NULL AND (g.issued_on IS NULL OR g.issued_on <= l.sale_date)
QUALIFY row_number() OVER (PARTITION BY l.transaction_id ORDER BY g.issued_on DESC NULLS LAST) = 1
"""

REFUND_MATCHING_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, card_id, Product_Code, {SALE_DATE} AS sale_date, CAST(quantity AS BIGINT) AS units, net_spend_amt
  FROM transactions),
known AS (SELECT * FROM lines WHERE units <> 0 AND card_id IS NOT NULL AND Product_Code IS NOT NULL AND sale_date IS NOT NULL),
balances AS (
  SELECT *, sum(units) OVER (PARTITION BY card_id, Product_Code ORDER BY sale_date, units < 0, transaction_id ROWS UNBOUNDED PRECEDING) AS balance FROM known),
short AS (
  SELECT *, greatest(0, -min(balance) OVER (PARTITION BY card_id, Product_Code ORDER BY sale_date, units < 0, transaction_id ROWS UNBOUNDED PRECEDING)) AS missing
  FROM balances),
held AS (
  SELECT transaction_id, missing - lag(missing, 1, 0) OVER (PARTITION BY card_id, Product_Code ORDER BY sale_date, units < 0, transaction_id) AS unmatched
  FROM short)
SELECT transaction_id, card_id, Product_Code, sale_date, -units AS returned_units, CAST(-units - unmatched AS BIGINT) AS matched_units,
       CAST(unmatched AS BIGINT) AS unmatched_units, net_spend_amt
FROM lines LEFT JOIN held USING (transaction_id) WHERE units < 0
"""


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend of every loyalty card, with scores from 1 to 5."""
    return ops.card_segments(read_table(spark, data_dir, "transactions"))


def card_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards that come back, by month of first purchase and months since."""
    return ops.card_retention(read_table(spark, data_dir, "transactions"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products found in the same baskets, and how much more often than by chance."""
    return ops.products_bought_together(read_table(spark, data_dir, "transactions"))


def sales_with_card_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the loyalty tier its card had on that day."""
    folder = fresh_folder(spark, "tier-histories")
    cards.tier_histories(read_table(spark, data_dir, "cards")).write.parquet(folder)
    return cards.sales_with_card_tier(read_table(spark, data_dir, "transactions"), spark.read.parquet(folder))


def basket_value_spread(spark: SparkSession, data_dir: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Median and 90th percentile of basket values per store: stores daily summaries and answers from them."""
    folder = fresh_folder(spark, "basket-summaries")
    baskets.daily_basket_summaries(read_table(spark, data_dir, "transactions")).write.parquet(folder)
    return baskets.basket_value_spread(spark.read.parquet(folder), first_day, last_day)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least a twentieth of all cards bought one after another."""
    return sequences.purchase_sequences(read_table(spark, data_dir, "transactions"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refund with the units that earlier purchases on the same card account for."""
    return refunds.refund_matching(read_table(spark, data_dir, "transactions"))


def card_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each loyalty card is to be used again within four weeks."""
    return returning.card_return_forecast(read_table(spark, data_dir, "transactions"))
