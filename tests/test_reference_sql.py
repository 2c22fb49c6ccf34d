"""Each job against its reference SQL, run by DuckDB over the same tables.

Runs on the regular tables and on the ``odd`` copy, which adds NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import data_root, duck_views
from tillroll.plans import catalog, kpis, rows, sales, shoppers, tables

CASES = [
    ("monthly_sales", sales.monthly_sales, sales.MONTHLY_SALES_SQL, True),
    ("order_by_month", sales.order_by_month, sales.ORDER_BY_MONTH_SQL, True),
    ("exclude_year", sales.exclude_year, sales.EXCLUDE_YEAR_SQL, False),
    ("monthly_series", sales.monthly_series, sales.MONTHLY_SERIES_SQL, False),
    ("monthly_sales_chart", sales.monthly_sales_chart, sales.MONTHLY_SALES_CHART_SQL, False),
    ("monthly_sales_patterned", sales.monthly_sales_patterned, sales.MONTHLY_SALES_PATTERNED_SQL, True),
    ("monthly_sales_by_store", sales.monthly_sales_by_store, sales.MONTHLY_SALES_BY_STORE_SQL, False),
    ("monthly_sales_deduplicated", sales.monthly_sales_deduplicated, sales.MONTHLY_SALES_DEDUPLICATED_SQL, True),
    ("late_load_report", sales.late_load_report, sales.LATE_LOAD_REPORT_SQL, True),
    ("project_rename", rows.project_rename, rows.PROJECT_RENAME_SQL, False),
    ("date_month", rows.date_month, rows.DATE_MONTH_SQL, False),
    ("date_year", rows.date_year, rows.DATE_YEAR_SQL, False),
    ("month_label", rows.month_label, rows.MONTH_LABEL_SQL, False),
    ("round_amount", rows.round_amount, rows.ROUND_AMOUNT_SQL, False),
    ("transaction_count", kpis.transaction_count, kpis.TRANSACTION_COUNT_SQL, False),
    ("store_count", kpis.store_count, kpis.STORE_COUNT_SQL, False),
    ("user_count", kpis.user_count, kpis.USER_COUNT_SQL, False),
    ("distinct_values", kpis.distinct_values, kpis.DISTINCT_VALUES_SQL, False),
    ("distinct_products", kpis.distinct_products, kpis.DISTINCT_PRODUCTS_SQL, False),
    ("product_count", kpis.product_count, kpis.PRODUCT_COUNT_SQL, False),
    ("country_count", kpis.country_count, kpis.COUNTRY_COUNT_SQL, False),
    ("kpi_summary", kpis.kpi_summary, kpis.KPI_SUMMARY_SQL, False),
    ("kpi_json", kpis.kpi_json, kpis.KPI_JSON_SQL, False),
    ("country_variants", kpis.country_variants, kpis.COUNTRY_VARIANTS_SQL, False),
    ("card_activity", kpis.card_activity, kpis.CARD_ACTIVITY_SQL, False),
    ("store_kpis", kpis.store_kpis, kpis.STORE_KPIS_SQL, False),
    ("kpi_monthly_change", kpis.kpi_monthly_change, kpis.KPI_MONTHLY_CHANGE_SQL, False),
    ("card_segments", shoppers.card_segments, shoppers.CARD_SEGMENTS_SQL, False),
    ("card_retention", shoppers.card_retention, shoppers.CARD_RETENTION_SQL, False),
    ("products_bought_together", shoppers.products_bought_together, shoppers.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("sales_with_card_tier", shoppers.sales_with_card_tier, shoppers.SALES_WITH_CARD_TIER_SQL, False),
    ("refund_matching", shoppers.refund_matching, shoppers.REFUND_MATCHING_SQL, False),
    ("sales_subtotals", sales.sales_subtotals, sales.SALES_SUBTOTALS_SQL, False),
    ("folder_sizes", catalog.folder_sizes, catalog.FOLDER_SIZES_SQL, False),
    ("transactions_load", tables.transactions_load, tables.TRANSACTIONS_LOAD_SQL, False),
    ("category_association", tables.category_association, tables.CATEGORY_ASSOCIATION_SQL, False),
    ("human_bytes", catalog.human_bytes, catalog.HUMAN_BYTES_SQL, False),
    ("path_basename", catalog.path_basename, catalog.PATH_BASENAME_SQL, False),
    ("file_catalog", catalog.file_catalog, catalog.FILE_CATALOG_SQL, False),
    ("directory_catalog", catalog.directory_catalog, catalog.DIRECTORY_CATALOG_SQL, False),
    ("data_folder_browser", catalog.data_folder_browser, catalog.DATA_FOLDER_BROWSER_SQL, False),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, table_set, name, job, sql, ordered):
    data_dir = os.path.join(data_root(), table_set)
    assert_matches_sql(job(spark, data_dir), duck_views(data_dir), sql, ordered=ordered)
