"""Headline counts: exact and estimated, on hand-made and generated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.plans import physical_plan
from tests.test_sales import TX_ROWS, TX_SCHEMA
from tillroll.operators import kpis

KPI_ROW = ["transaction_count", "store_count", "product_count", "country_count", "user_count"]


def _tables(spark):
    tx = spark.createDataFrame(TX_ROWS, TX_SCHEMA)
    cards = spark.createDataFrame([(1,), (1,), (2,)], "card_id bigint")
    stores = spark.createDataFrame([(10,), (20,)], "store_id bigint")
    return tx, stores, cards


def test_kpi_summary_counts_null_once_and_repeats(spark):
    row = kpis.kpi_summary(*_tables(spark)).first()
    assert list(row.asDict()) == KPI_ROW
    assert tuple(row) == (9, 2, 5, 4, 3)


def test_kpi_summary_of_empty_tables_is_zeros(spark):
    tx = spark.createDataFrame([], TX_SCHEMA)
    empty_ids = spark.createDataFrame([], "id bigint")
    assert tuple(kpis.kpi_summary(tx, empty_ids, empty_ids).first()) == (0, 0, 0, 0, 0)
    assert tuple(kpis.kpi_summary_approx(tx, empty_ids, empty_ids).first()) == (0, 0, 0, 0, 0)


def test_values_compare_exactly(spark):
    df = spark.createDataFrame([("UK",), ("U.K.",), ("united kingdom",), ("United Kingdom ",),
                                ("United Kingdom",), ("UK",), (None,), (None,)], "Country string")
    assert kpis.distinct_count(df, "Country", "n").first()["n"] == 6
    assert kpis.distinct_values(df, "Country").count() == 6


def test_approx_is_exact_for_small_counts(spark):
    tx, stores, cards = _tables(spark)
    assert tuple(kpis.kpi_summary_approx(tx, stores, cards).first()) == (9, 2, 5, 4, 3)
    df = spark.range(30000).select((F.col("id") % 99).cast("string").alias("v"))
    assert kpis.approx_distinct_count(df, "v", "n").first()["n"] == 99


def test_approx_within_five_percent(spark):
    df = spark.range(400000).select(F.concat(F.lit("P"), (F.col("id") * 7 % 150001).cast("string")).alias("v"))
    exact = kpis.distinct_count(df, "v", "n").first()["n"]
    estimate = kpis.approx_distinct_count(df, "v", "n").first()["n"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_kpi_summary_scans_each_input_once(spark, sf_dir):
    from tillroll.plans.kpis import kpi_summary
    plan = physical_plan(kpi_summary(spark, sf_dir))
    for table in ("transactions", "stores", "cards"):
        assert plan.count(f"{table}.parquet") == 1, plan


def test_card_activity_uses_latest_registration(spark):
    import datetime as dt

    from tillroll.operators.cards import card_activity

    d = dt.date
    # Made-up registrations: card 1 re-issued as gold, card 2 registered twice,
    # card 3 with no issue date, card 9 never registered.
    cards = spark.createDataFrame(
        [(1, d(2009, 1, 1), "standard"), (1, d(2010, 6, 1), " Gold"), (2, d(2008, 1, 1), "SILVER"),
         (2, d(2008, 1, 1), "silver"), (3, None, "staff")],
        "card_id bigint, issued_on date, card_tier string")
    tx = spark.createDataFrame(
        [(1, 10.0), (1, 5.5), (2, 1.25), (3, 2.0), (9, 4.0), (None, 3.0), (None, None)],
        "card_id bigint, net_spend_amt double")
    rows = {r["card_tier"]: tuple(r)[1:] for r in card_activity(tx, cards).collect()}
    assert rows == {"gold": (1, 2, 15.5), "silver": (1, 1, 1.25), "staff": (1, 1, 2.0),
                    "unregistered": (1, 1, 4.0), "guest": (0, 2, 3.0)}


def test_value_variants_group_spellings(spark):
    df = spark.createDataFrame([("UK",), ("U.K.",), ("uk ",), ("France",), (" France",), ("Spain",), (None,)],
                               "Country string")
    rows = {r["variant"]: (r["canonical"], r["variants"]) for r in kpis.value_variants(df).collect()}
    assert rows["U.K."] == ("uk", 3) and rows[" France"] == ("france", 2)
    assert rows["Spain"] == ("spain", 1) and rows[None] == (None, 1)


def test_store_kpis_include_quiet_and_unknown_stores(spark):
    tx = spark.createDataFrame(
        [(1, "P1", "UK", 10), (1, "P1", None, None), (1, None, "uk", 10), (9, "P2", "UK", 11)],
        "store_id bigint, Product_Code string, Country string, card_id bigint")
    stores = spark.createDataFrame([(1, "High Street"), (2, "Mall")], "store_id bigint, store_name string")
    rows = {r["store_id"]: tuple(r)[1:] for r in kpis.store_kpis(tx, stores).collect()}
    assert rows == {1: ("High Street", 3, 2, 3, 1), 2: ("Mall", 0, 0, 0, 0), 9: (None, 1, 1, 1, 1)}


def test_estimate_counts_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), ("",)], "c string")
    assert kpis.approx_distinct_count(df, "c", "n").first()[0] == 3
