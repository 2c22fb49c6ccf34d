"""Refund matching, card returns and category effects against plain Python on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from tillroll.functions.dates import sale_date
from tillroll.operators import effects, refunds, returning

SCHEMA = "transaction_id bigint, date_id string, card_id bigint, Product_Code string, Country string, store_id bigint, quantity int, net_spend_amt double"


def lines(spark, rows):
    """Rows of (transaction_id, date_id, card_id, product, quantity)."""
    return spark.createDataFrame([(n, day, card, product, None, 1, units, float(units or 0)) for n, day, card, product, units in rows], SCHEMA)


def matched_by_hand(rows):
    found, stock = {}, defaultdict(int)
    for n, day, card, product, units in sorted(set(rows), key=lambda r: (r[1] or "", (r[4] or 0) < 0, r[0])):
        if None in (day, card, product):
            if units and units < 0:
                found[n] = (None, None)
        elif units and units > 0:
            stock[card, product] += units
        elif units:
            taken = min(stock[card, product], -units)
            stock[card, product] -= taken
            found[n] = (taken, -units - taken)
    return found


def test_refunds_take_from_earlier_purchases_only(spark):
    rng = random.Random(5)
    rows = [(n, rng.choice([None, *(f"2011-05-0{d}" for d in range(1, 8))]), rng.choice([None, 1, 2]), rng.choice([None, "A", "a"]),
             rng.choice([None, 0, 1, 2, 5, -1, -2, -4])) for n in range(600)]
    rows += rng.choices(rows, k=60)
    found = refunds.refund_matching(lines(spark, rows)).collect()
    assert {r.transaction_id: (r.matched_units, r.unmatched_units) for r in found} == matched_by_hand(rows)
    assert len(found) == len({r.transaction_id for r in found})
    assert all(r.net_spend_amt == -r.returned_units for r in found)


def test_later_purchases_do_not_make_up_for_unmatched_units(spark):
    table = lines(spark, [(1, "2011-05-01", 7, "A", -3), (2, "2011-05-02", 7, "A", 2), (3, "2011-05-02", 7, "A", -1), (4, "2011-05-03", 7, "A", -4)])
    found = {r.transaction_id: (r.matched_units, r.unmatched_units) for r in refunds.refund_matching(table).collect()}
    assert found == {1: (0, 3), 3: (1, 0), 4: (1, 3)}
    assert refunds.refund_matching(table.limit(0)).count() == 0


def solved_by_hand(rows, columns):
    """Effects from the full system of equations, side conditions included."""
    places = {key: at for at, key in enumerate(sorted({(c, row[c]) for row in rows for c in range(columns)}, key=str))}
    design = np.zeros((len(rows), len(places)))
    for at, row in enumerate(rows):
        for c in range(columns):
            design[at, places[c, row[c]]] = 1
    spend = np.array([row[columns] for row in rows])
    sides = np.zeros((columns, len(places)))
    for (c, _), at in places.items():
        sides[c, at] = design[:, at].sum()
    system = np.block([[design.T @ design + np.eye(len(places)), sides.T], [sides, np.zeros((columns, columns))]])
    answer = np.linalg.solve(system, np.concatenate([design.T @ (spend - spend.mean()), np.zeros(columns)]))
    return {key: answer[at] for key, at in places.items()}


@pytest.mark.parametrize("columns", [1, 2, 3])
def test_effects_solve_the_equations(spark, columns):
    rng = random.Random(columns)
    rows = []
    for _ in range(400):
        country = rng.choice(["UK", "uk", "UK", None, "", "France"])
        # Products depend on the country, and some occur once.
        product = rng.choice(["A", "B", None]) if country == "UK" else f"P{int(rng.expovariate(0.1))}"
        rows.append((country, product, int(rng.expovariate(0.3)), round(rng.gauss(10, 30), 2)))
    names = list(effects.CATEGORIES[:columns])
    table = spark.createDataFrame([*rows, ("unpriced", "A", 1, None)], "Country string, Product_Code string, store_id bigint, net_spend_amt double")
    expected = solved_by_hand([(*row[:columns], row[3]) for row in rows], columns)
    found = {(names.index(r.column_name), r.value): r for r in effects.category_effects(table, names).collect()}
    assert found.keys() == {(c, None if v is None else str(v)) for c, v in expected}
    for (c, value), effect in expected.items():
        row = found[c, None if value is None else str(value)]
        held = [r[3] for r in rows if r[c] == value]
        assert row.effect == pytest.approx(effect, abs=1e-4)
        assert (row.row_count, row.mean_spend) == (len(held), pytest.approx(sum(held) / len(held)))


def test_effects_of_equal_amounts_and_of_no_lines(spark):
    table = spark.createDataFrame([("UK", "A", 1, 2.5), ("UK", "B", 2, 2.5)], "Country string, Product_Code string, store_id bigint, net_spend_amt double")
    assert {r.effect for r in effects.category_effects(table).collect()} == {0.0}
    assert effects.category_effects(table.limit(0)).count() == 0


def test_return_forecast_beats_the_overall_share(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/transactions.parquet")
    forecast = {r.card_id: r.return_probability for r in returning.card_return_forecast(table).collect()}
    day = sale_date("date_id")
    later = {r.card_id for r in table.where(day.between("2011-12-04", "2011-12-31")).select("card_id").distinct().collect()}
    share = sum(card in later for card in forecast) / len(forecast)
    error = sum((p - (card in later)) ** 2 for card, p in forecast.items()) / len(forecast)
    assert error <= 0.9 * share * (1 - share)


def test_return_forecast_ignores_later_sales_and_always_answers(spark):
    first = dt.date(2011, 10, 1)
    rows = [(n, str(first + dt.timedelta(7 * (n % 9))), n % 5, "A", 1) for n in range(45)]
    known = lines(spark, [*rows, (90, "N/A", 77, "A", 1), (91, "2011-11-01", None, "A", 1)])
    more = known.unionByName(lines(spark, [(99, "2011-12-09", 3, "A", 1), (98, "2011-12-09", 88, "A", 1)]))
    answers = [{r.card_id: r.return_probability for r in returning.card_return_forecast(t).collect()} for t in (known, more)]
    assert answers[0].keys() == answers[1].keys() == set(range(5))
    assert all(0 <= p <= 1 and p == pytest.approx(answers[1][card]) for card, p in answers[0].items())
    new = lines(spark, [(1, "2011-12-01", 7, "A", 1)])
    assert [tuple(r) for r in returning.card_return_forecast(new).collect()] == [(7, 0.5)]
    assert returning.card_return_forecast(new.limit(0)).count() == 0
