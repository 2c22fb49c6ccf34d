"""Profiles, forecasts, loading and shopper reports on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import forecast, kpis, loading, profile, shoppers
from tillroll.plans.workspace import fresh_folder

SCHEMA = ("transaction_id bigint, date_id string, card_id bigint, store_id bigint, Product_Code string, Country string, "
          "quantity int, net_spend_amt double, loaded_at timestamp")
LOADED = dt.datetime(2011, 12, 1)


def sales(spark, *rows):
    """Rows of (transaction_id, date_id, card_id, store_id, product, amount)."""
    return spark.createDataFrame([(n, day, card, store, product, "France", 1, amount, LOADED)
                                  for n, day, card, store, product, amount in rows], SCHEMA)


def test_load_keeps_each_line_once_and_adds_nothing_twice(spark):
    store = fresh_folder(spark, "load-test")
    first = sales(spark, (1, "2011-05-01", 7, 1, "A", 1.0), (1, "2011-05-01", 7, 1, "A", 1.0), (2, " ", None, 1, None, None),
                  (3, None, 7, 1, "A", 1.0), (4, "31/12/2011", 7, 1, "A", 1.0))
    for _ in range(2):
        dated, undated = loading.load_transactions(first, store)
        assert [(r.transaction_id, r.sale_date, r.year, r.month) for r in dated.collect()] == [(1, dt.date(2011, 5, 1), 2011, 5)]
        assert {r.transaction_id: r.reason for r in undated.collect()} == {2: "missing", 3: "missing", 4: "unreadable"}
        assert undated.count() == 3
    more = first.unionByName(sales(spark, (5, "2011-06-01T08:00", 7, 1, "a ", None)))
    dated, undated = loading.load_transactions(more, store)
    assert sorted(r.transaction_id for r in dated.collect()) == [1, 5] and undated.count() == 3


def test_load_of_an_empty_table(spark):
    dated, undated = loading.load_transactions(sales(spark).limit(0), fresh_folder(spark, "load-test"))
    assert dated.columns[:4] == ["transaction_id", "sale_date", "year", "month"]
    assert dated.count() == undated.count() == 0


def test_profile_counts_null_apart_and_empty_text_as_a_value(spark):
    table = spark.createDataFrame([("", None, 9), ("b", None, 10), ("b", None, 10), (None, None, 10), ("é", None, None)],
                                  "text string, nothing date, number int")
    rows = [tuple(r) for r in profile.column_profile(table, "t").orderBy("position").collect()]
    assert rows == [("t", 1, "text", 5, 1, 3, 2, "b", "", "é"), ("t", 2, "nothing", 5, 5, 0, 0, None, None, None),
                    ("t", 3, "number", 5, 1, 2, 3, "10", "9", "10")]
    assert [r.row_count for r in profile.column_profile(table.limit(0), "t").collect()] == [0, 0, 0]


def test_association_of_equal_and_of_constant_columns(spark):
    table = spark.createDataFrame([("x", 1, 5), (None, None, 5), ("x", 1, 5), ("y", 2, 5)], "a string, b int, c int")
    same, constant, _ = sorted(profile.category_association(table, ["a", "b", "c"]).collect(), key=lambda r: (r.column_a, r.column_b))
    assert (same.values_a, same.values_b, same.degrees_of_freedom) == (3, 3, 4)
    assert same.chi_square == pytest.approx(8) and same.cramers_v == pytest.approx(1)
    assert (constant.degrees_of_freedom, constant.chi_square, constant.cramers_v) == (0, None, None)


def test_forecast_is_the_weekday_median_and_ignores_later_sales(spark):
    last = dt.date(2011, 12, 3)
    weeks = [(n, str(last - dt.timedelta(7 * n)), None, 1, "A", 10.0 + n) for n in range(12)]
    table = sales(spark, *weeks, weeks[0], (90, "2011-12-10", None, 1, "A", 1e6), (91, "2011-01-01", None, 2, "A", 5.0),
                  (92, "2011-12-10", None, 3, "A", 5.0), (93, "2011-12-02", None, 1, "A", float("nan")))
    found = {(r.store_id, r.sale_date): r.forecast for r in forecast.store_sales_forecast(table, "2011-12-03").collect()}
    assert len(found) == 2 * 28
    saturdays = {last + dt.timedelta(7 * n) for n in range(1, 5)}
    assert all(value == (15.5 if store == 1 and day in saturdays else 0) for (store, day), value in found.items())


def test_forecast_beats_repeating_the_last_week(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/transactions.parquet")
    actual = (loading.load_transactions(table, fresh_folder(spark, "load-test"))[0]
              .groupBy("store_id", "sale_date").agg({"net_spend_amt": "sum"}).collect())
    sold = {(r[0], r[1]): r[2] or 0.0 for r in actual}
    rows = forecast.store_sales_forecast(table).collect()
    week = dt.timedelta(7)
    ours = sum(abs(r.forecast - sold.get((r.store_id, r.sale_date), 0)) for r in rows)
    start = dt.date(2011, 11, 27)
    repeated = sum(abs(sold.get((r.store_id, start + (r.sale_date - start) % week), 0) - sold.get((r.store_id, r.sale_date), 0)) for r in rows)
    assert ours < repeated


def test_cards_with_equal_values_score_alike(spark):
    table = sales(spark, *[(n, f"2011-05-0{1 + n // 5}", n, 1, "A", -5.0 if n == 0 else 2.0) for n in range(10)],
                  (20, "2011-05-09", None, 1, "A", 1.0), (21, "N/A", 3, 1, "A", 100.0))
    found = {r.card_id: r for r in shoppers.card_segments(table).collect()}
    assert len(found) == 10
    assert {n: r.recency_days for n, r in found.items()} == {n: 8 if n < 5 else 7 for n in range(10)}
    assert [found[n].recency_score for n in (0, 4, 5, 9)] == [1, 1, 3, 3]
    assert {r.frequency_score for r in found.values()} == {1}
    assert found[0].spend_score == 1 and {found[n].spend_score for n in range(1, 10)} == {1}
    assert len(shoppers.card_segments(table, as_of="2011-05-01").collect()) == 5


def test_monthly_change_does_not_bridge_gaps(spark):
    days = ["2010-12-01"] * 160 + ["2011-01-05"] * 200 + ["2011-03-05"]
    table = sales(spark, *[(n, day, None, 1, None, 1.0) for n, day in enumerate(days)])
    found = {(r.year, r.month): r for r in kpis.kpi_monthly_change(table).collect()}
    assert {k: r.transaction_change for k, r in found.items()} == {(2010, 12): None, (2011, 1): 25.0, (2011, 3): None}
    assert found[2011, 1].user_count == 0 and found[2011, 1].user_change is None and found[2011, 1].product_count == 1
