"""Net spend per calendar month, and the shapes the sales report draws from it.

Every function takes and returns a DataFrame and uses only built-in Spark
expressions. The monthly aggregation is a single hash aggregate keyed on
(month, year): each task combines its rows map-side into at most one row per
month, so the shuffle carries a few hundred rows whatever the input size, and a
hot product, store or month cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import MONTH_LABELS, sale_date, sale_date_from_layout
from tillroll.functions.money import (
    MONEY_PARTS,
    merged_money_sums,
    money_parts,
    money_sums,
    rounded_total,
)

DEFAULT_EXCLUDED_YEAR = 2010


def month_year_parts(transactions: DataFrame, sale_day: Column,
                     amount_col: str = "net_spend_amt") -> DataFrame:
    """Unrounded part sums of net spend per (month, year) of ``sale_day``.

    The result keeps the parts of exact money sums so that it can be merged
    with other part sums (incremental refresh, streaming) without losing
    exactness; :func:`finish_totals` turns it into report rows.
    """
    # The sale date is projected once, so month and year do not each re-parse it.
    # Month and year are reported as aggregates of the hidden grouping keys (the
    # same values): Catalyst pushes a filter on grouping keys below the
    # aggregation and would re-parse every sale date for it, whereas a filter on
    # these columns (say, dropping a year) runs on the few total rows.
    return (transactions
            .select(sale_day.alias("_sale_date"), F.col(amount_col).alias("_amount"))
            .select(F.month("_sale_date").alias("_month"), F.year("_sale_date").alias("_year"), "_amount")
            .groupBy("_month", "_year")
            .agg(F.max("_month").alias("month"), F.max("_year").alias("year"), *money_sums("_amount"))
            .drop("_month", "_year"))


def month_year_row_parts(transactions: DataFrame, sale_day: Column,
                         amount_col: str = "net_spend_amt", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-row ``month, year`` and the parts of the amount (after the ``keep`` columns), not yet summed.

    Union these with stored part sums and :func:`merge_parts` them to fold new
    rows into existing totals in a single aggregation.
    """
    return (transactions
            .select(*keep, sale_day.alias("_sale_date"), F.col(amount_col).alias("_amount"))
            .select(*keep, F.month("_sale_date").alias("month"), F.year("_sale_date").alias("year"),
                    *[part.alias(name) for part, name in zip(money_parts("_amount"), MONEY_PARTS)]))


def merge_parts(parts: DataFrame) -> DataFrame:
    """Merge several part-sum rows of the same (month, year) into one."""
    return parts.groupBy("month", "year").agg(*merged_money_sums())


def finish_totals(parts: DataFrame) -> DataFrame:
    """Part sums to report rows ``(month INT, year INT, net_spend_amt DOUBLE)``."""
    return parts.select(
        F.col("month").cast("int").alias("month"),
        F.col("year").cast("int").alias("year"),
        rounded_total().alias("net_spend_amt"))


def monthly_totals(transactions: DataFrame, date_col: str = "date_id",
                   amount_col: str = "net_spend_amt") -> DataFrame:
    """Net spend per (month, year) of the sale date, rounded to pence; unordered.

    Rows without a sale date form one (NULL, NULL) group. Repeated rows and
    refunds count, NULL amounts are skipped, and a group of only NULL amounts
    totals NULL. Months without rows are absent.
    """
    return finish_totals(month_year_parts(transactions, sale_date(date_col), amount_col))


def monthly_totals_with_layout(transactions: DataFrame, layout: str,
                               date_col: str = "date_id",
                               amount_col: str = "net_spend_amt") -> DataFrame:
    """Monthly totals when sale dates are text in the layout ``layout`` (e.g. ``d/M/yyyy``)."""
    day = sale_date_from_layout(date_col, layout)
    return order_by_month(finish_totals(month_year_parts(transactions, day, amount_col)))


def order_by_month(totals: DataFrame) -> DataFrame:
    """Order by month, then year, ascending with NULL first, as the report lists them.

    This is not chronological: December 2010 follows January to November 2011.
    """
    return totals.orderBy(F.col("month").asc_nulls_first(), F.col("year").asc_nulls_first())


def monthly_sales(transactions: DataFrame, date_col: str = "date_id",
                  amount_col: str = "net_spend_amt") -> DataFrame:
    """The report's monthly sales: :func:`monthly_totals` ordered by :func:`order_by_month`."""
    return order_by_month(monthly_totals(transactions, date_col, amount_col))


def exclude_year(totals: DataFrame, year: int = DEFAULT_EXCLUDED_YEAR) -> DataFrame:
    """Drop one calendar year; the group without a date (NULL year) is kept.

    The filter runs on the few total rows: ``month_year_parts`` keeps it from being
    pushed below the aggregation, where every sale date would be parsed again.
    """
    return totals.where(~F.col("year").eqNullSafe(F.lit(year)))


def monthly_series(totals: DataFrame) -> DataFrame:
    """One row per non-NULL year with ``amounts``: twelve monthly totals, January first.

    A month without rows (or with only NULL amounts) is NULL in its slot. The
    input is the small monthly-totals table, so this second aggregation is cheap.
    """
    slots = [F.max(F.when(F.col("month") == m, F.col("net_spend_amt"))) for m in range(1, 13)]
    return (totals.where(F.col("year").isNotNull())
            .groupBy(F.col("year").cast("int").alias("year"))
            .agg(F.array(*slots).cast("array<double>").alias("amounts")))


def monthly_chart(totals: DataFrame, excluded_year: int = DEFAULT_EXCLUDED_YEAR) -> DataFrame:
    """The report chart's data: twelve labelled month slots per year except one.

    Columns ``year, month, label, net_spend_amt``; the NULL-date group is left out.
    """
    labels = F.array(*[F.lit(label) for label in MONTH_LABELS])
    series = monthly_series(exclude_year(totals, excluded_year))
    return (series
            .select("year", F.posexplode("amounts").alias("slot", "net_spend_amt"))
            .select("year",
                    (F.col("slot") + 1).cast("int").alias("month"),
                    F.element_at(labels, F.col("slot") + 1).alias("label"),
                    "net_spend_amt"))


def monthly_sales_by_store(transactions: DataFrame, stores: DataFrame, date_col: str = "date_id",
                           amount_col: str = "net_spend_amt") -> DataFrame:
    """Net spend per store and calendar month, with the store's registered name.

    Columns ``store_id, store_name, month, year, net_spend_amt``; a store id not
    in the register keeps its rows with a NULL name. Sales are reduced to one
    row per (store, month) before the join, so the join sees stores × months
    rows whatever the sales volume, and the online shop's share cannot skew it.
    """
    day = sale_date(date_col)
    parts = (transactions
             .select("store_id", day.alias("_sale_date"), F.col(amount_col).alias("_amount"))
             .select("store_id", F.month("_sale_date").alias("month"), F.year("_sale_date").alias("year"),
                     "_amount")
             .groupBy("store_id", "month", "year")
             .agg(*money_sums("_amount")))
    # One name per store id, so a repeated register row can never double a store's sales.
    names = stores.groupBy(F.col("store_id").alias("_register_id")).agg(F.max("store_name").alias("store_name"))
    joined = parts.join(names, parts["store_id"] == names["_register_id"], "left")
    return joined.select("store_id", "store_name",
                         F.col("month").cast("int").alias("month"),
                         F.col("year").cast("int").alias("year"),
                         rounded_total().alias("net_spend_amt"))


def monthly_sales_deduplicated(transactions: DataFrame, key: str = "transaction_id",
                               date_col: str = "date_id", amount_col: str = "net_spend_amt") -> DataFrame:
    """Monthly sales counting each till line once, however often it was re-sent.

    Rows sharing ``key`` are exact copies, so a line is identified by its key
    together with its month, year and money parts. De-duplicating on those five
    fixed-width numbers (copies in one task drop out before the shuffle) moves
    less data than carrying the date text along, and any copy stands for the line.
    """
    lines = month_year_row_parts(transactions, sale_date(date_col), amount_col, keep=(key,)).distinct()
    return order_by_month(finish_totals(merge_parts(lines)))


# Lateness bands, in whole days from the sale day's start (UTC) to loading:
# (label, first day of the band); each band runs to the next band's first day.
LATENESS_BANDS = (("before the sale day", None), ("same day", 0), ("next day", 1), ("2-7 days", 2), ("8-31 days", 8),
                  ("32-120 days", 32), ("over 120 days", 121))


def late_load_report(transactions: DataFrame, date_col: str = "date_id", loaded_col: str = "loaded_at",
                     amount_col: str = "net_spend_amt") -> DataFrame:
    """Rows and net spend per sale month by how long after the sale they were loaded.

    Columns ``month, year, lateness, band, rows, net_spend_amt``; ``band`` orders
    the lateness labels (0 = before the sale day … 6 = over 120 days). Lateness counts whole
    days from the start (UTC) of the sale day to the load time, so it does not
    depend on the session time zone. Rows without a sale date form one NULL row.
    One aggregation keyed by (month, year, band): a few hundred groups.
    """
    day = F.col("_sale_date")
    days_late = F.floor((F.unix_seconds(F.col(loaded_col)) - F.unix_date(day).cast("bigint") * 86400) / 86400)
    band = F.when(day.isNull() | F.col(loaded_col).isNull(), F.lit(None))
    for index in range(len(LATENESS_BANDS) - 1, 0, -1):
        band = band.when(days_late >= LATENESS_BANDS[index][1], index)
    band = band.otherwise(0)
    labels = F.array(*[F.lit(label) for label, _ in LATENESS_BANDS])
    # The sale date is projected once, then both grouped on and compared with the load time.
    return (transactions
            .select(sale_date(date_col).alias("_sale_date"), loaded_col, F.col(amount_col).alias("_amount"))
            .select("_sale_date", band.alias("band"), "_amount")
            .groupBy(F.month("_sale_date").alias("month"), F.year("_sale_date").alias("year"), "band")
            .agg(F.count(F.lit(1)).alias("rows"), *money_sums("_amount"))
            .select(F.col("month").cast("int").alias("month"), F.col("year").cast("int").alias("year"),
                    F.when(F.col("band").isNotNull(), F.element_at(labels, F.col("band") + 1)).alias("lateness"),
                    F.col("band").cast("int").alias("band"), "rows",
                    rounded_total().alias("net_spend_amt"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), "band"))

