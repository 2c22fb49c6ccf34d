"""Streams and the refresh store reproduce the batch results, across stops and repeats."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal, spark_rows
from tests.test_sales import TX_ROWS, TX_SCHEMA
from tillroll.operators import catalog, kpis, sales
from tillroll.plans import refresh
from tillroll.streaming import catalog as catalog_stream
from tillroll.streaming import kpis as kpi_stream
from tillroll.streaming import monthly as monthly_stream
from tillroll.streaming.publish import snapshot_writer

# Later arrivals include a late row for January and a new month.
LATE_ROWS = [("2011-01-06", 1.0, "P9", "Ísland"), ("2012-01-02", 2.5, "p1", "UK "), (None, None, None, None)]


@pytest.fixture
def batches(spark):
    return [spark.createDataFrame(TX_ROWS[:5], TX_SCHEMA),
            spark.createDataFrame(TX_ROWS[5:], TX_SCHEMA),
            spark.createDataFrame(LATE_ROWS, TX_SCHEMA)]


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _run(spark, tmp_path, batches, start):
    landing, published, checkpoint = (str(tmp_path / n) for n in ("landing", "published", "checkpoint"))
    for sitting in (batches[:2], batches[2:]):
        for batch in sitting:
            batch.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(batches[0].schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, published, checkpoint).awaitTermination()
    return published


def test_monthly_stream_resumes_to_batch_result(spark, tmp_path, batches):
    published = _run(spark, tmp_path, batches, monthly_stream.start_monthly_sales)
    got = spark_rows(monthly_stream.published_monthly_sales(spark, published))
    assert_rows_equal(got, spark_rows(sales.monthly_sales(_union(batches))), ordered=True)


def test_kpi_stream_keeps_exact_distinct_counts(spark, tmp_path, batches):
    stores = spark.createDataFrame([(1,), (2,)], "store_id bigint")
    cards = spark.createDataFrame([(1,), (1,), (3,)], "card_id bigint")

    def start(stream, published, checkpoint):
        return kpi_stream.start_kpi_summary(stream, stores, cards, published, checkpoint)

    published = _run(spark, tmp_path, batches, start)
    got = spark_rows(kpi_stream.published_kpis(spark, published))
    assert got == spark_rows(kpis.kpi_summary(_union(batches), stores, cards))


def test_published_snapshot_is_empty_before_first_batch(spark, tmp_path):
    assert monthly_stream.published_monthly_sales(spark, str(tmp_path / "nothing")).count() == 0


def test_file_catalog_stream(spark, tmp_path):
    schema = "entry_path string, entry_kind string, size_bytes bigint"
    parts = [spark.createDataFrame([("/a/x.csv", "file", 10), ("/a/b", "dir", None)], schema),
             spark.createDataFrame([("/a/b/y.csv", "file", 2048)], schema),
             spark.createDataFrame([("C:\\a\\z", "file", None)], schema)]
    published = _run(spark, tmp_path, parts, catalog_stream.start_file_catalog)
    got = spark_rows(catalog_stream.published_file_catalog(spark, published))
    assert_rows_equal(got, spark_rows(catalog.file_catalog(_union(parts))))


def test_refresh_merges_and_ignores_repeats(spark, tmp_path, batches):
    store = str(tmp_path / "store")
    assert refresh.stored_monthly_totals(spark, store).count() == 0
    assert refresh.apply_batch(spark, store, batches[0], "b0")
    assert refresh.apply_batch(spark, store, batches[1], "b1")
    assert not refresh.apply_batch(spark, store, batches[1], "b1")
    assert refresh.apply_batch(spark, store, batches[2], "b2")
    got = spark_rows(refresh.stored_monthly_totals(spark, store))
    assert_rows_equal(got, spark_rows(sales.monthly_sales(_union(batches))), ordered=True)
    assert sorted(r[0] for r in spark_rows(refresh.applied_batches(spark, store))) == ["b0", "b1", "b2"]


def test_restart_without_new_files_changes_nothing(spark, tmp_path, batches):
    published = _run(spark, tmp_path, batches, monthly_stream.start_monthly_sales)
    before = spark_rows(monthly_stream.published_monthly_sales(spark, published))
    stream = spark.readStream.schema(batches[0].schema).parquet(str(tmp_path / "landing"))
    monthly_stream.start_monthly_sales(stream, published, str(tmp_path / "checkpoint")).awaitTermination()
    assert spark_rows(monthly_stream.published_monthly_sales(spark, published)) == before


def test_file_catalog_lists_each_entry_once_after_restart(spark, tmp_path):
    schema = "entry_path string, entry_kind string, size_bytes bigint"
    parts = [spark.createDataFrame([("/a/x.csv", "file", 10)], schema),
             spark.createDataFrame([("/a/y.csv", "file", 20)], schema)]
    published = _run(spark, tmp_path, parts, catalog_stream.start_file_catalog)
    stream = spark.readStream.schema(parts[0].schema).parquet(str(tmp_path / "landing"))
    catalog_stream.start_file_catalog(stream, published, str(tmp_path / "checkpoint")).awaitTermination()
    paths = [r["entry_path"] for r in catalog_stream.published_file_catalog(spark, published).collect()]
    assert sorted(paths) == ["/a/x.csv", "/a/y.csv"]


def test_unfinished_version_leaves_the_one_before(spark, tmp_path, batches):
    store = tmp_path / "store"
    refresh.apply_batch(spark, str(store), batches[0], "b0")
    refresh.apply_batch(spark, str(store), batches[1], "b1")
    files = [list((store / f"version={n}").glob("*.parquet")) for n in (1, 2)]
    assert [len(own) for own in files] == [1, 1]
    before = spark_rows(refresh.stored_monthly_totals(spark, str(store)))
    (store / "version=3").mkdir()
    assert spark_rows(refresh.stored_monthly_totals(spark, str(store))) == before


def test_replayed_batch_publishes_one_row(spark, tmp_path):
    published = str(tmp_path / "published")
    for users in (1, 2):
        row = spark.createDataFrame([(1, 1, 1, 1, users)], kpi_stream.KPI_SCHEMA)
        snapshot_writer(published, lambda batch: batch)(row, 0)
    assert spark_rows(kpi_stream.published_kpis(spark, published)) == [(1, 1, 1, 1, 2)]
