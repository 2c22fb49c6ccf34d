"""The dashboard's published reports: CSV exports in, JSON records out.

``monthly_sales_report`` and ``kpi_report`` are the two feeds the dashboard
reads. Each reads its CSV exports (header row, types inferred), computes the
report with the operators, and writes JSON lines into a new output folder from
the executors. The returned DataFrame reads the published records back, so a
caller sees exactly what was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import kpis, sales
from tillroll.sources.csv import read_csv
from tillroll.sources.json import read_json_lines, write_json_lines

MONTHLY_SCHEMA = "month INT, year INT, net_spend_amt DOUBLE"
KPI_SCHEMA = ", ".join(f"{name} BIGINT" for name in kpis.KPI_COLUMNS)


def monthly_sales_report(spark: SparkSession, transactions_csv: str | list[str], out: str,
                         **csv_options) -> DataFrame:
    """Publish net spend per calendar month, ordered by month then year, as JSON lines in ``out``."""
    # The sale date rule needs the date's own text.
    transactions = read_csv(spark, transactions_csv, text_columns=("date_id",), **csv_options)
    write_json_lines(sales.monthly_sales(transactions), out)
    published = read_json_lines(spark, out, MONTHLY_SCHEMA)
    return published.orderBy(F.col("month").asc_nulls_first(), F.col("year").asc_nulls_first())


def kpi_report(spark: SparkSession, transactions_csv: str | list[str], cards_csv: str | list[str],
               stores_csv: str | list[str], out: str, **csv_options) -> DataFrame:
    """Publish the five headline counts as one JSON object in ``out``.

    The exports are read as text (no inference pass): counting rows and exact
    distinct values needs no types, and text keeps ``007`` and ``7`` apart.
    """
    options = dict(csv_options, infer_schema=False)
    summary = kpis.kpi_summary(read_csv(spark, transactions_csv, **options),
                               read_csv(spark, stores_csv, **options),
                               read_csv(spark, cards_csv, **options))
    write_json_lines(summary, out)
    return read_json_lines(spark, out, KPI_SCHEMA)
