"""Laws the reports keep, and the shape of their physical plans."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, spark_rows
from tests.plans import optimized_plan, physical_plan
from tillroll.functions.dates import sale_date
from tillroll.functions.money import money_sums, rounded_total
from tillroll.operators import kpis, sales
from tillroll.plans import catalog as catalog_jobs
from tillroll.plans import kpis as kpi_jobs
from tillroll.plans import sales as sales_jobs
from tillroll.sources.tables import read_table


def test_monthly_totals_do_not_depend_on_partitioning(spark, odd_dir):
    tx = read_table(spark, odd_dir, "transactions")
    base = spark_rows(sales.monthly_sales(tx))
    for shuffled in (tx.repartition(13), tx.repartition(3, "Country"), tx.coalesce(1)):
        assert_rows_equal(spark_rows(sales.monthly_sales(shuffled)), base, ordered=True)


def test_unrounded_group_sums_add_up_to_grand_total(spark, odd_dir):
    tx = read_table(spark, odd_dir, "transactions")
    parts = sales.month_year_parts(tx, sale_date("date_id"), "net_spend_amt")
    row = parts.agg(F.sum("whole_pence"), F.sum("fine_pounds")).first()
    exact = tx.agg(F.sum(F.col("net_spend_amt").cast("decimal(38,8)"))).first()[0]
    assert Decimal(row[0]) / 100 + (row[1] or 0) == exact


def test_distinct_count_equals_distinct_rows(spark, odd_dir):
    tx = read_table(spark, odd_dir, "transactions")
    for column in ("Product_Code", "Country"):
        assert (kpis.distinct_count(tx, column, "n").first()["n"]
                == kpis.distinct_values(tx, column).count())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-10 ** 9, 10 ** 9).map(lambda c: c / 100),
                          st.decimals(-1000, 1000, places=4).map(float)), max_size=30))
def test_exact_total_matches_decimal_arithmetic(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "x double")
    got = df.agg(*money_sums("x")).select(rounded_total()).first()[0]
    present = [Decimal(repr(a)) for a in amounts if a is not None]
    if not present:
        assert got is None
        return
    want = float(sum(present).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP"))
    assert got == want


def _plan(df) -> str:
    return physical_plan(df)


def test_monthly_scan_reads_two_columns(spark, sf_dir):
    plan = physical_plan(sales_jobs.monthly_sales(spark, sf_dir))
    assert "ReadSchema: struct<date_id:string,net_spend_amt:double>" in plan


def test_no_python_in_any_plan(spark, sf_dir):
    frames = [sales_jobs.monthly_sales(spark, sf_dir), sales_jobs.monthly_sales_chart(spark, sf_dir),
              kpi_jobs.kpi_summary(spark, sf_dir), kpi_jobs.kpi_summary_approx(spark, sf_dir),
              catalog_jobs.data_folder_browser(spark, sf_dir), catalog_jobs.directory_catalog(spark, sf_dir)]
    for df in frames:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_monthly_aggregation_combines_before_shuffle(spark, sf_dir):
    plan = _plan(sales_jobs.monthly_sales(spark, sf_dir))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_joins_are_equi_joins(spark, sf_dir):
    frames = [catalog_jobs.directory_catalog(spark, sf_dir), catalog_jobs.data_folder_browser(spark, sf_dir),
              sales_jobs.monthly_sales_by_store(spark, sf_dir), kpi_jobs.card_activity(spark, sf_dir),
              kpi_jobs.kpi_summary(spark, sf_dir)]
    for df in frames:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, plan


def test_sales_are_aggregated_before_joining_registers(spark, sf_dir):
    for df in (sales_jobs.monthly_sales_by_store(spark, sf_dir), kpi_jobs.card_activity(spark, sf_dir)):
        plan = optimized_plan(df)
        join_at = plan.index("Join")
        assert "Aggregate" in plan[join_at:], plan


def test_catalog_joins_broadcast_folder_sets_when_few(spark, sf_dir):
    for df in (catalog_jobs.data_folder_browser(spark, sf_dir), catalog_jobs.directory_catalog(spark, sf_dir)):
        df.collect()
        plan = physical_plan(df)
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan, plan


def test_catalog_joins_shuffle_beyond_the_size_limit(spark, sf_dir, monkeypatch):
    from tillroll.operators import catalog as catalog_ops

    monkeypatch.setattr(catalog_ops, "BROADCAST_PATH_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = catalog_jobs.data_folder_browser(spark, sf_dir)
        plan = physical_plan(df)
        rows = df.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and rows == catalog_jobs.data_folder_browser(spark, sf_dir).count()


def test_series_and_chart_agree_with_monthly_totals(spark, odd_dir):
    tx = read_table(spark, odd_dir, "transactions")
    totals = {(r["year"], r["month"]): r["net_spend_amt"] for r in sales.monthly_totals(tx).collect()
              if r["year"] is not None}
    series = {r["year"]: r["amounts"] for r in sales.monthly_series(sales.monthly_totals(tx)).collect()}
    chart = {(r["year"], r["month"]): r["net_spend_amt"]
             for r in sales.monthly_chart(sales.monthly_totals(tx), excluded_year=2010).collect()}
    for year, amounts in series.items():
        assert [totals.get((year, m)) for m in range(1, 13)] == list(amounts)
    assert chart == {(y, m): totals.get((y, m)) for y in series if y != 2010 for m in range(1, 13)}


def test_sale_date_is_parsed_once_per_row(spark, sf_dir):
    from tillroll.plans import rows as row_jobs

    jobs = [sales_jobs.monthly_sales, sales_jobs.exclude_year, sales_jobs.monthly_series,
            sales_jobs.monthly_sales_chart, sales_jobs.monthly_sales_by_store, sales_jobs.monthly_sales_deduplicated,
            sales_jobs.late_load_report, row_jobs.month_label, row_jobs.date_month, row_jobs.project_rename]
    for job in jobs:
        assert physical_plan(job(spark, sf_dir)).count("RLIKE(trim(date_id") == 1, job.__name__
