"""Streams that carry open rows: the result doesn't depend on how the input is cut, and replays change nothing.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.compare import assert_rows_equal, spark_rows
from tests.test_analysis import SCHEMA
from tillroll.streaming import daily, visits
from tillroll.streaming.publish import newest_number

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint"


def _run(spark, folder, start, schema, batches):
    landing, published, checkpoint = (str(folder / name) for name in ("landing", "published", "checkpoint"))
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
        start(spark.readStream.schema(schema).parquet(landing), published, checkpoint).awaitTermination()
    return published


def _sale(n, day, loaded, amount):
    return n, day, None, 1, "A", "UK", 1, amount, dt.datetime.fromisoformat(f"{loaded}T23:30:00+00:00")


SALES = [_sale(1, "2011-05-01", "2011-05-01", 1.0), _sale(2, "2011-05-01", "2011-05-08", 2.0), _sale(3, "2011-05-02", "2011-05-08", None),
         _sale(4, "x", "2011-05-08", 3.0), _sale(5, "2011-05-01", "2011-05-09", 4.0), _sale(1, "2011-05-01", "2011-05-01", 1.0),
         _sale(6, "2011-05-03", "2011-05-10", 5.0), _sale(5, "2011-05-01", "2011-05-09", 4.0)]


@pytest.mark.parametrize("cuts", [(), (1, 4), (2, 5, 7)])
def test_days_are_published_once(spark, tmp_path, cuts):
    edges = [0, *cuts, len(SALES)]
    published = _run(spark, tmp_path, daily.start_final_daily_sales, SCHEMA, [SALES[a:b] for a, b in zip(edges, edges[1:])])
    assert_rows_equal(spark_rows(daily.published_daily_sales(spark, published)),
                      [(dt.date(2011, 5, 1), 2, 3.0), (dt.date(2011, 5, 2), 1, 0.0)])
    late = daily.late_rows(spark, published, spark.createDataFrame([], SCHEMA).schema)
    assert sorted(row.transaction_id for row in late.collect()) == [4, 5]


def _visits(events):
    found = []
    for user in {user for _, _, user in events if user is not None}:
        times = sorted({(ts, n) for n, ts, owner in events if owner == user and ts})
        for ts, n in times:
            if found and found[-1][0] == user and ts - found[-1][2] < dt.timedelta(minutes=30):
                found[-1][2] = ts
                found[-1][3].add(n)
            else:
                found.append([user, ts, ts, {n}])
    return [(user, start, end, len(own)) for user, start, end, own in found]


def test_visits_don_t_depend_on_order_or_cuts(spark, tmp_path):
    draw, start = random.Random(6), dt.datetime(2024, 1, 1)
    events = [(n, start + dt.timedelta(minutes=15 * draw.randrange(900)), draw.randrange(4)) for n in range(500)]
    events += [*events[:50], (900, None, 1), (901, start, None)]
    arrival = sorted(events, key=lambda event: (event[1] or start) + dt.timedelta(hours=draw.uniform(0, 23)))
    published = _run(spark, tmp_path, visits.start_visits, EVENTS, [arrival[:3], arrival[3:300], arrival[300:420], arrival[420:]])
    assert_rows_equal(spark_rows(visits.published_visits(spark, published)), _visits(events))
    carried = spark.read.parquet(f"{published}/open/batch_id=3").count()
    assert 1 < carried < 200


def test_newest_number_looks_at_few_folders(spark, tmp_path, monkeypatch):
    looked = []
    monkeypatch.setattr("tillroll.streaming.publish.read_folder", lambda _, folder, __: looked.append(folder) or _Folder(int(folder.split("=")[1]) <= 700))
    assert newest_number(spark, "x", "version", 1) == 700
    assert len(looked) < 25


class _Folder:
    def __init__(self, exists: bool):
        self._files = ["part"] * exists

    def inputFiles(self):  # as a DataFrame names it
        return self._files
