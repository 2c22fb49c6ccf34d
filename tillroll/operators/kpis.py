"""The dashboard's headline counts.

Distinct counts compare values exactly (case, spaces and accents matter) and
count NULL as one value when present, as the dashboard always has. Spark's
``count(DISTINCT c)`` skips NULL, so the exact counts group on the value itself
(``distinct`` keeps one NULL) and the estimates add one for a NULL seen.

Each input is scanned once and nothing is joined: per-table one-row results
are stacked and collapsed. Values are combined map-side before any shuffle, so
a product on a tenth of all rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_date

KPI_COLUMNS = ("transaction_count", "store_count", "product_count", "country_count", "user_count")

# Register size of the distinct-count sketches: 2**14 registers give a relative
# standard error of about 0.8%, so a 5% error bound is over six standard errors.
SKETCH_LG_K = 14

_TRANSACTIONS, _STORES, _CARDS = 0, 1, 2


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One row, one BIGINT column ``name``: the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, column: str = "Country") -> DataFrame:
    """The distinct values of ``column``, compared exactly; NULL kept once."""
    return df.select(column).distinct()


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the number of distinct values of ``column``, NULL counting as one."""
    return distinct_values(df, column).agg(F.count(F.lit(1)).alias(name))


def canonical_text(value: Column) -> Column:
    """Lower case, without surrounding spaces or dots: ``U.K.`` and ``uk `` become ``uk``."""
    return F.lower(F.trim(F.regexp_replace(value, r"\.", "")))


def value_variants(df: DataFrame, column: str = "Country") -> DataFrame:
    """Each spelling of a value with its row count, grouped under a canonical key.

    Columns ``canonical, variant, rows, variants``: ``variants`` is the number
    of spellings sharing the canonical key (see :func:`canonical_text`), so any
    row with ``variants > 1`` is a spelling the distinct counts treat as a value
    of its own. Rows are counted per spelling first (map-side combined), so the
    window that follows sees one row per distinct spelling, not per sale.
    """
    spellings = df.groupBy(F.col(column).alias("variant")).agg(F.count(F.lit(1)).alias("rows"))
    keyed = spellings.withColumn("canonical", canonical_text(F.col("variant")))
    per_key = Window.partitionBy("canonical")
    return keyed.select("canonical", "variant", "rows",
                        F.count(F.lit(1)).over(per_key).alias("variants"))


def _distinct_with_null(column: str) -> Column:
    return F.count_distinct(F.struct(column))


def store_kpis(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Headline counts per store: ``store_id, store_name, transaction_count,
    product_count, country_count, card_count``.

    Distinct products and countries count NULL as one value; ``card_count``
    counts distinct cards (guests have none). Stores in the register without
    sales get zeros; store ids with sales but no register row keep a NULL name.
    Sales are reduced to one row per store before the full outer join, so the
    join sees register-sized inputs on both sides.
    """
    per_store = transactions.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _distinct_with_null("Product_Code").alias("product_count"),
        _distinct_with_null("Country").alias("country_count"),
        F.count_distinct("card_id").alias("card_count"))
    register = stores.groupBy(F.col("store_id").alias("_register_id")).agg(
        F.max("store_name").alias("store_name"))
    joined = per_store.join(register, per_store["store_id"] == register["_register_id"], "full_outer")
    counts = ("transaction_count", "product_count", "country_count", "card_count")
    return joined.select(F.coalesce("store_id", "_register_id").alias("store_id"), "store_name",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def kpi_monthly_change(transactions: DataFrame) -> DataFrame:
    """Headline counts per calendar month and their change on the month before, in percent.

    Columns ``year, month``, five counts (``transaction_count`` to ``user_count``) and a
    ``_change`` for each, rounded to one decimal, halves away from zero. A change is NULL if
    the month before has no sales or a count of 0. ``user_count`` counts distinct cards; sales
    without a date don't count.
    """
    names = ("transaction", "store", "product", "country", "user")
    months = (transactions.select(sale_date("date_id").alias("day"), "store_id", "card_id", "Product_Code", "Country")
              .where("day IS NOT NULL")
              .select((F.year("day") * 12 + F.month("day") - 1).alias("number"), "store_id", "card_id", "Product_Code", "Country")
              .groupBy("number").agg(
                  F.count(F.lit(1)).alias("transaction_count"), F.count_distinct("store_id").alias("store_count"),
                  _distinct_with_null("Product_Code").alias("product_count"), _distinct_with_null("Country").alias("country_count"),
                  F.count_distinct("card_id").alias("user_count")))
    # One row per month is left, so ordering them all is no burden.
    before = Window.orderBy("number").rangeBetween(-1, -1)
    counted = months.select("*", *[F.first(f"{name}_count").over(before).alias(f"{name}_before") for name in names])
    # Whole numbers keep exact halves: tenths of a percent, half of the divisor added before dividing.
    changes = [F.expr(f"""CASE WHEN {name}_before > 0 THEN sign({name}_count - {name}_before) *
        ((2000 * abs({name}_count - {name}_before) + {name}_before) div (2 * {name}_before)) / 10 END""").alias(f"{name}_change")
               for name in names]
    return counted.select(F.floor(F.col("number") / 12).cast("int").alias("year"), (F.col("number") % 12 + 1).cast("int").alias("month"),
                          *[f"{name}_count" for name in names], *changes)


def approx_distinct_count(df: DataFrame, column: str, name: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row: an estimate of the distinct values of ``column``, NULL counting as one.

    Uses an HLL sketch (``hll_sketch_agg``): fixed-size state per task, merged
    into one sketch, so memory does not grow with the data. Below a few hundred
    distinct values the sketch holds exact hash coupons, so small counts are exact.
    """
    return df.agg(_sketch_count(F.col(column), F.lit(True), lg_k).alias(name))


def _sketch_count(value, keep, lg_k: int):
    estimate = F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(keep, value), lg_k)), F.lit(0))
    null_seen = F.coalesce(F.max(F.when(keep & value.isNull(), 1)), F.lit(0))
    # The sketch passes over empty text.
    empty_seen = F.coalesce(F.max(F.when(keep & (value.cast("string") == ""), 1)), F.lit(0))
    return (estimate + null_seen + empty_seen).cast("bigint")


def _tagged_union(transactions: DataFrame, stores: DataFrame, cards: DataFrame,
                  product_col: str, country_col: str) -> DataFrame:
    product_type = transactions.schema[product_col].dataType
    country_type = transactions.schema[country_col].dataType

    def only_rows(df: DataFrame, tag: int) -> DataFrame:
        return df.select(F.lit(tag).alias("src"),
                         F.lit(None).cast(product_type).alias("product"),
                         F.lit(None).cast(country_type).alias("country"))

    return (transactions.select(F.lit(_TRANSACTIONS).alias("src"),
                                F.col(product_col).alias("product"),
                                F.col(country_col).alias("country"))
            .unionByName(only_rows(stores, _STORES))
            .unionByName(only_rows(cards, _CARDS)))


def _one_row_of(df: DataFrame, **counts) -> DataFrame:
    """A one-row count frame widened to all KPI columns (NULL where not counted here)."""
    return df.select(*[(counts[c] if c in counts else F.lit(None)).cast("bigint").alias(c) for c in KPI_COLUMNS])


def kpi_summary(transactions: DataFrame, stores: DataFrame, cards: DataFrame,
                product_col: str = "Product_Code", country_col: str = "Country") -> DataFrame:
    """One row of five exact BIGINT counts; empty inputs give zeros.

    Transactions are first reduced to their distinct (product, country) pairs
    with row counts: one hash aggregation per row, combined map-side, so a hot
    pair costs one row per task. The distinct counts then run over the pairs.
    The three one-row results are stacked and collapsed, so nothing is joined.
    """
    pairs = transactions.groupBy(F.col(product_col).alias("product"),
                                 F.col(country_col).alias("country")).agg(F.count(F.lit(1)).alias("rows"))
    sales_counts = pairs.agg(F.sum("rows").alias("transaction_count"),
                             F.count_distinct(F.struct("product")).alias("product_count"),
                             F.count_distinct(F.struct("country")).alias("country_count"))
    stacked = (_one_row_of(sales_counts, transaction_count=F.col("transaction_count"),
                           product_count=F.col("product_count"), country_count=F.col("country_count"))
               .unionByName(_one_row_of(row_count(stores, "n"), store_count=F.col("n")))
               .unionByName(_one_row_of(row_count(cards, "n"), user_count=F.col("n"))))
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in KPI_COLUMNS])


def kpi_summary_approx(transactions: DataFrame, stores: DataFrame, cards: DataFrame,
                       product_col: str = "Product_Code", country_col: str = "Country",
                       lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The five counts with sketch-estimated distinct counts, for very large inputs.

    Needs no shuffle of values at all: every task keeps two fixed-size sketches.
    """
    u = _tagged_union(transactions, stores, cards, product_col, country_col)
    src = F.col("src")
    is_sale = src == _TRANSACTIONS
    return u.agg(
        F.count_if(is_sale).alias("transaction_count"),
        F.count_if(src == _STORES).alias("store_count"),
        _sketch_count(F.col("product"), is_sale, lg_k).alias("product_count"),
        _sketch_count(F.col("country"), is_sale, lg_k).alias("country_count"),
        F.count_if(src == _CARDS).alias("user_count"))
