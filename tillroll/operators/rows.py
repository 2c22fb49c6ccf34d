"""Per-row projections of till lines: narrow, shuffle-free, fully code-generated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, sale_date

# The report's names for the transaction columns it reads.
REPORT_COLUMNS = {"sale_date": "date_id", "amount": "net_spend_amt",
                  "product": "Product_Code", "country": "Country"}


def bind_columns(transactions: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Select and rename the columns the reports need: ``sale_date, amount, product, country``.

    ``sale_date`` is parsed from the date text (see :func:`sale_date`); the other
    values pass through unchanged. Only these four columns are read from the
    source, so a columnar scan prunes the rest.
    """
    m = dict(REPORT_COLUMNS, **(mapping or {}))
    return transactions.select(
        sale_date(m["sale_date"]).alias("sale_date"),
        F.col(m["amount"]).alias("amount"),
        F.col(m["product"]).alias("product"),
        F.col(m["country"]).alias("country"))


def with_sale_month(transactions: DataFrame, key: str = "transaction_id") -> DataFrame:
    """``key, month``: the month number (1-12) of each row's sale date, NULL without one."""
    return transactions.select(key, F.month(sale_date("date_id")).cast("int").alias("month"))


def with_sale_year(transactions: DataFrame, key: str = "transaction_id") -> DataFrame:
    """``key, year``: the calendar year of each row's sale date, NULL without one."""
    return transactions.select(key, F.year(sale_date("date_id")).cast("int").alias("year"))


def with_month_label(transactions: DataFrame, key: str = "transaction_id") -> DataFrame:
    """``key, label``: ``jan`` … ``dec`` for each row's sale month, NULL without one."""
    return transactions.select(key, month_label(F.month(sale_date("date_id"))).alias("label"))


def with_rounded_amount(transactions: DataFrame, key: str = "transaction_id") -> DataFrame:
    """``key, amount``: the net amount rounded to pence, halves away from zero.

    Spark rounds a double through its shortest decimal form, so 1.005 gives 1.01
    and -0.125 gives -0.13.
    """
    return transactions.select(key, F.round("net_spend_amt", 2).alias("amount"))
