"""Monthly totals on small hand-made rows, including awkward ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, spark_rows
from tillroll.functions.dates import sale_date, sale_date_from_layout
from tillroll.operators import sales
from tillroll.sources.json import json_records

TX_SCHEMA = "date_id string, net_spend_amt double, Product_Code string, Country string"

# Till lines covering the rules: a NULL date, rounding after summing, repeats and
# refunds, an all-NULL group, two Decembers, and a tie that rounds away from zero.
TX_ROWS = [
    ("2010-12-01", 100.00, "P1", "UK"),
    ("2011-01-05", 10.004, "P1", "UK"),
    ("2011-01-20", 10.004, "P2", "uk"),
    ("2011-03-02", 50.00, "P2", "France"),
    ("2011-03-02", 50.00, "P2", "France"),
    ("2011-03-09", -30.00, "P3", "France"),
    ("2011-04-01", None, "P3", None),
    ("2011-12-31", 0.125, None, "UK"),
    (None, 7.00, "P4", "UK"),
]

EXPECTED_MONTHLY = [
    (None, None, 7.0),
    (1, 2011, 20.01),
    (3, 2011, 70.0),
    (4, 2011, None),
    (12, 2010, 100.0),
    (12, 2011, 0.13),
]


@pytest.fixture
def tx(spark):
    return spark.createDataFrame(TX_ROWS, TX_SCHEMA)


def test_monthly_sales_order_and_values(tx):
    df = sales.monthly_sales(tx)
    assert df.dtypes == [("month", "int"), ("year", "int"), ("net_spend_amt", "double")]
    assert_rows_equal(spark_rows(df), EXPECTED_MONTHLY, ordered=True)


def test_exclude_year_keeps_null_group(tx):
    kept = spark_rows(sales.exclude_year(sales.monthly_totals(tx), 2010))
    assert_rows_equal(kept, [r for r in EXPECTED_MONTHLY if r[1] != 2010])


def test_monthly_series_slots(tx):
    rows = {r[0]: r[1] for r in spark_rows(sales.monthly_series(sales.monthly_totals(tx)))}
    assert set(rows) == {2010, 2011}
    assert rows[2011] == (20.01, None, 70.0, None, None, None, None, None, None, None, None, 0.13)
    assert rows[2010] == (None,) * 11 + (100.0,)


def test_monthly_chart_labels(tx):
    rows = spark_rows(sales.monthly_chart(sales.monthly_totals(tx), 2010))
    assert len(rows) == 12
    assert rows[0][:3] == (2011, 1, "jan") and rows[11][:3] == (2011, 12, "dec")
    assert [r[3] for r in rows if r[3] is not None] == [20.01, 70.0, 0.13]


def test_json_records_leave_out_nulls(tx):
    records = [json.loads(r[0]) for r in spark_rows(json_records(sales.monthly_sales(tx)))]
    assert records[0] == {"net_spend_amt": 7.0}
    assert {"month": 4, "year": 2011} in records
    assert list(records[1]) == ["month", "year", "net_spend_amt"]


def test_empty_input_gives_no_rows(spark):
    assert sales.monthly_sales(spark.createDataFrame([], TX_SCHEMA)).count() == 0


@pytest.mark.parametrize("text,expected", [
    ("2011-01-05", dt.date(2011, 1, 5)),
    ("  2011-01-05  ", dt.date(2011, 1, 5)),
    ("2011-01-05 08:26:00", dt.date(2011, 1, 5)),
    ("2011-01-05T08:26", dt.date(2011, 1, 5)),
    ("2009-11-30", dt.date(2009, 11, 30)),
    ("2011-02-30", None),
    ("0000-00-00", None),
    ("2011-13-01", None),
    ("2011-01-05x", None),
    ("31/12/2011", None),
    ("11-05-2011", None),
    ("N/A", None),
    ("", None),
    (None, None),
])
def test_sale_date_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(sale_date("d")).first()[0] == expected


@pytest.mark.parametrize("text,layout,expected", [
    ("2011-01-05", "d/M/yyyy", None),
    ("31/12/2011", "d/M/yyyy", dt.date(2011, 12, 31)),
    ("7/3/2011", "d/M/yyyy", dt.date(2011, 3, 7)),
    ("7/3/2011 14:05", "d/M/yyyy", None),
    ("7/3/2011 14:05", "d/M/yyyy H:mm", dt.date(2011, 3, 7)),
    ("12/1/2010 8:26", "M/d/yyyy H:mm", dt.date(2010, 12, 1)),
    ("20110105", "yyyyMMdd", dt.date(2011, 1, 5)),
    ("30/2/2011", "d/M/yyyy", None),
])
def test_sale_date_from_layout(spark, text, layout, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(sale_date_from_layout("d", layout)).first()[0] == expected


def test_layout_parsing_never_raises_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([("garbage",), ("2011-02-30",)], "date_id string")
    assert sales.monthly_totals_with_layout(
        df.withColumn("net_spend_amt", F.lit(1.0)), "yyyy-MM-dd").count() == 1


def test_round_amount_halves_away_from_zero(spark):
    from tillroll.operators.rows import with_rounded_amount

    df = spark.createDataFrame([(1, 1.005), (2, -0.125), (3, 0.125), (4, None), (5, 2.675), (6, -1.0)],
                               "transaction_id bigint, net_spend_amt double")
    got = dict(spark_rows(with_rounded_amount(df)))
    assert got == {1: 1.01, 2: -0.13, 3: 0.13, 4: None, 5: 2.68, 6: -1.0}



def test_monthly_sales_by_store_keeps_unknown_stores_and_ignores_register_repeats(spark):
    tx = spark.createDataFrame([("2011-01-05", 10.0, 1), ("2011-01-06", 2.5, 1), ("2011-02-01", 1.0, 7)],
                               "date_id string, net_spend_amt double, store_id bigint")
    stores = spark.createDataFrame([(1, "High Street"), (1, "High Street"), (2, "Mall")],
                                   "store_id bigint, store_name string")
    rows = sorted(spark_rows(sales.monthly_sales_by_store(tx, stores)), key=lambda r: r[0])
    assert rows == [(1, "High Street", 1, 2011, 12.5), (7, None, 2, 2011, 1.0)]


def test_late_load_bands(spark):
    import datetime as dt

    utc = dt.timezone.utc
    rows = [("2011-01-05", dt.datetime(2011, 1, 5, 23, 0, tzinfo=utc), 1.0),
            ("2011-01-05", dt.datetime(2011, 1, 6, 2, 0, tzinfo=utc), 2.0),
            ("2011-01-05 18:00:00", dt.datetime(2011, 1, 12, 0, 0, tzinfo=utc), 3.0),
            ("2011-01-05", dt.datetime(2011, 5, 6, 0, 0, tzinfo=utc), 4.0),
            ("2012-01-05", dt.datetime(2012, 1, 4, 23, 0, tzinfo=utc), 6.0),
            ("N/A", dt.datetime(2011, 1, 6, 0, 0, tzinfo=utc), 5.0)]
    df = spark.createDataFrame(rows, "date_id string, loaded_at timestamp, net_spend_amt double")
    got = [tuple(r) for r in sales.late_load_report(df).collect()]
    assert got == [(None, None, None, None, 1, 5.0), (1, 2011, "same day", 1, 1, 1.0),
                   (1, 2011, "next day", 2, 1, 2.0), (1, 2011, "2-7 days", 3, 1, 3.0),
                   (1, 2011, "over 120 days", 6, 1, 4.0),
                   (1, 2012, "before the sale day", 0, 1, 6.0)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_no_amount_is_too_odd_to_count(spark, ansi):
    rows = [("2011-01-05", 1e21), ("2011-01-05", 0.25), ("2011-02-05", float("inf")), ("2011-02-05", 1.0),
            ("2011-03-05", float("nan")), ("2011-03-05", 1.0), ("2011-04-05", 0.125), ("2011-04-05", None)]
    df = spark.createDataFrame(rows, "date_id string, net_spend_amt double")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {r["month"]: r["net_spend_amt"] for r in sales.monthly_sales(df).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert (got[1], got[2], got[4]) == (1e21, float("inf"), 0.13) and got[3] != got[3]


def test_date_edges(spark):
    texts = ["2011-01-05", " 2011-01-05T10 ", "2011-01-05\n", "2011-01-05\t", "0000-01-01", "0001-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] and r[0].isoformat() for r in df.select(sale_date("d")).collect()]
    assert got == ["2011-01-05", "2011-01-05", None, None, None, "0001-01-01"]
