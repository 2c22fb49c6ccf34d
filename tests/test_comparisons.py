"""Baskets, deliveries, misspellings, purchase sequences and sales breaks against plain Python.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.plans import physical_plan
from tests.test_analysis import LOADED, SCHEMA, sales
from tillroll.operators import baskets, breaks, cards, catalog, deliveries, misspellings, sequences, subtotals


def test_reissue_keeps_the_tier_of_earlier_sales(spark):
    table = sales(spark, (1, "2011-05-01", 7, 1, "A", 1.0), (1, "2011-05-01", 7, 1, "A", 1.0), (2, "2011-06-01 09:00", 7, 1, "A", None),
                  (3, "N/A", 7, 1, "A", 1.0), (4, "2011-06-01", None, 1, "A", 1.0), (5, "2011-04-30", 8, 1, "A", 1.0), (6, "2011-05-02", 9, 1, "A", 2.0))
    day = dt.date
    registered = spark.createDataFrame(
        [(7, None, " Silver"), (7, day(2011, 6, 1), "staff"), (7, day(2011, 6, 1), " GOLD "), (7, day(2011, 6, 1), None),
         (8, day(2011, 5, 1), "gold"), (9, day(2011, 5, 2), None), (9, None, "gold"), (None, None, "gold")],
        "card_id bigint, issued_on date, card_tier string")
    found = {r.transaction_id: r.card_tier for r in cards.sales_with_card_tier(table, cards.tier_histories(registered)).collect()}
    assert found == {1: "silver", 2: "gold", 3: None, 4: None, 5: None, 6: None}


def test_subtotals_are_told_apart_from_null_values(spark):
    table = sales(spark, (1, None, None, 1, None, 1.0), (2, None, None, 2, "A", 2.5), (3, None, None, 9, "A", None))
    stores = spark.createDataFrame([(1, "mall"), (2, None)], "store_id bigint, store_format string")
    rows = subtotals.sales_subtotals(table, stores).collect()
    for flags in product((True, False), repeat=3):
        assert sum(r.transaction_count for r in rows if (r.all_countries, r.all_formats, r.all_products) == flags) == 3
    found = {(r.Product_Code, r.all_products): r.net_spend for r in rows if r.all_countries and r.all_formats}
    assert found == {(None, True): 3.5, (None, False): 1.0, ("A", False): 2.5}


def test_folder_sizes_cover_both_kinds_of_paths(spark):
    listing = spark.createDataFrame(
        [("/a", "dir", None), ("/a/b", "dir", None), ("/a/b/x", "file", 1024), ("/a/bc", "file", 5), ("/a/b/c/deep", "file", None),
         ("C:\\d", "dir", None), ("C:\\d\\e", "dir", None), ("C:\\d\\e\\é", "file", 2 ** 62), ("C:\\d\\f", "file", 2 ** 62), ("/A/b", "dir", None)],
        "entry_path string, entry_kind string, size_bytes bigint")
    found = {r.entry_path: tuple(r)[1:] for r in catalog.folder_sizes(listing).collect()}
    assert found == {"/a": (3, 1, 1029, "1.0 KB"), "/a/b": (2, 0, 1024, "1.0 KB"), "/A/b": (0, 0, 0, "0.0 bytes"),
                     "C:\\d": (2, 1, None, None), "C:\\d\\e": (1, 0, 2 ** 62, None)}


@pytest.mark.parametrize("period", [(None, None), ("2011-05-02", "2011-05-03")])
def test_merged_summaries_stay_within_one_percent(spark, period):
    draw = random.Random(1)
    rows = [(n, f"2011-05-0{draw.randint(1, 4)}", draw.randrange(3000), draw.choice((1, 1, 1, 2)), "A", round(draw.lognormvariate(2, 1), 2))
            for n in range(20000)] + [(90000, "2011-05-02", 1, 3, "A", None), (90001, "2011-05-02", None, 4, "A", 1.0)]
    values = defaultdict(lambda: defaultdict(float))
    for _, day, card, store, _, amount in rows:
        if card is not None and (period[0] or "") <= day <= (period[1] or "9"):
            values[store][card, day] += amount or 0
    summaries = baskets.daily_basket_summaries(sales(spark, *rows, *rows[:500]))
    found = baskets.basket_value_spread(summaries, *period).collect()
    assert {r.store_id: r.basket_count for r in found} == {store: len(sums) for store, sums in values.items()}
    for row in found:
        sums, n = [round(value, 2) for value in values[row.store_id].values()], row.basket_count
        for q, value in ((0.5, row.median_value), (0.9, row.p90_value)):
            assert sum(s < value for s in sums) <= (q + 0.01) * n and sum(s <= value for s in sums) >= (q - 0.01) * n


def test_basket_summaries_of_more_lines_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 100)
    for lines in (190, 1001):
        table = sales(spark, *[(n, "2011-05-01", n // 2, n % 7, "A", 1.0) for n in range(lines)])
        plan = physical_plan(baskets.daily_basket_summaries(table))
        tasks = re.findall(r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM", plan)
        assert sorted(tasks) == [("store_id", str(-(-lines // 100))), ("transaction_id", str(-(-lines // 100)))]


def test_changes_between_deliveries(spark):
    def delivery(*rows):
        return spark.createDataFrame([(n, None, card, 1, item, "UK", 1, 1.0, LOADED) for n, card, item in rows], SCHEMA)

    older = delivery((1, 1, "A"), (1, 1, "A"), (1, 1, "A"), (2, None, "A "), (2, None, "A "), (3, 1, None), (4, 4, "D"), (5, None, "E"))
    newer = delivery((1, 1, "A"), (1, 1, "A"), (2, None, "A"), (3, None, "C"), (5, None, "E"), (6, 6, "F"))
    found = {tuple(r) for r in deliveries.load_changes(older, newer).withColumn("changed_columns", F.concat_ws(",", "changed_columns")).collect()}
    assert found == {(1, 0, 1, 0, ""), (2, 0, 1, 1, "Product_Code"), (3, 0, 0, 1, "card_id,Product_Code"), (4, 0, 1, 0, ""), (6, 1, 0, 0, "")}
    back = {(r[0], r.removed_rows, r.added_rows, r.changed_rows) for r in deliveries.load_changes(newer, older).collect()}
    assert back == {row[:4] for row in found}
    assert deliveries.load_changes(older, older).count() == 0


def _one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_misspellings_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    counts = {"".join(draw.choice("aB é🙂") for _ in range(draw.randrange(5))): draw.choice((1, 2, 10, 30)) for _ in range(120)}
    rows = [(value, 7) for value, n in counts.items() for _ in range(n)] + [(None, 7)] * 50
    table = spark.createDataFrame(rows, "name string, code int")
    found = [tuple(r) for r in misspellings.misspelt_values(table, ("name", "code")).collect()]
    want = {("name", a, counts[a], b, counts[b]) for a in counts for b in counts if counts[b] >= 10 * counts[a] and _one_slip(a, b)}
    assert want and len(found) == len(want) and set(found) == want


def test_sequences_equal_a_count_of_all(spark):
    draw = random.Random(4)
    rows = [(n, f"2011-05-{draw.randint(1, 6):02d}", draw.randrange(30), 1, draw.choice("AABCDé"), 1.0) for n in range(260)]
    visits = defaultdict(lambda: defaultdict(set))
    for _, day, card, _, item, _ in rows:
        visits[card][day].add(item)
    shown = Counter()
    for days in visits.values():
        shown.update({items for size in range(1, 7) for some in combinations(sorted(days), size) for items in product(*(days[d] for d in some))})
    want = {items: (n, n / len(visits), n / shown[items[:-1]]) for items, n in shown.items() if len(items) > 1 and n / len(visits) >= 0.2}
    table = sales(spark, *rows, *rows[:20], (900, "2011-05-01", None, 1, "A", 1.0), (901, "x", 5, 1, "A", 1.0), (902, "2011-05-01", 5, 1, None, 1.0))
    found = {tuple(r.products): tuple(r)[1:] for r in sequences.purchase_sequences(table, 0.2).collect()}
    assert max(map(len, want)) > 2 and found == want
    assert sequences.purchase_sequences(table.limit(0)).count() == 0


def _cheapest_cuts(values: list[int], least: int, cost: int) -> list[int]:
    price = cost * sum(abs(b - a) for a, b in pairwise(values))
    options = []
    for count in range(len(values) // least):
        for cuts in combinations(range(least, len(values) - least + 1), count):
            parts = [values[a:b] for a, b in pairwise((0, *cuts, len(values)))]
            if min(map(len, parts)) >= least:
                spread = sum(abs(2 * v - round(2 * median(part))) for part in parts for v in part)
                options.append((spread * (len(values) - 1) + 2 * price * count, count, cuts))
    return list(min(options)[2])


def test_breaks_equal_a_search_of_all_cuts():
    draw = random.Random(5)
    for _ in range(60):
        values = [level + draw.randint(-2, 2) for level in draw.choices((0, 5, 40), k=4) for _ in range(draw.randint(1, 5))]
        for least, cost in ((2, 1), (3, 2), (1, 0)):
            if len(values) >= 2 * least and (least > 1 or len(values) < 11):
                assert breaks.level_breaks(values, least, cost) == _cheapest_cuts(values, least, cost)


def test_planted_shift_is_found_and_steady_stores_have_none(spark):
    days = [dt.date(2011, 1, 1) + dt.timedelta(n) for n in range(60)]
    rows = [(100 * store + n, str(day), None, store, "A", (10.0 if store == 2 or n < 30 else 50.5) + n % 2) for store in (1, 2) for n, day in enumerate(days)]
    found = breaks.store_sales_breaks(sales(spark, *rows, *rows[:9], (999, "2012-05-05", None, 3, "A", 1.0)), "2011-01-01", "2011-03-01").collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2011, 1, 31), 10.5, 51.0)]
