"""Run a report from the command line (or ``spark-submit``).

Examples::

    python -m tillroll monthly_sales --data-dir /data/retail
    python -m tillroll kpi_summary --data-dir /data/retail --out /reports/kpi --format json
    python -m tillroll describe_csv --csv /exports/transactions/
    python -m tillroll monthly_sales_report --csv /exports/transactions/ --out /reports/monthly
    python -m tillroll browse_folder --root /exports
    python -m tillroll refresh_monthly --batch /loads/2011-12-02/ --batch-id 2011-12-02 --store /shared/monthly

Without ``--out`` the first rows are shown; with it the full result is written
by the executors into a new folder.
"""

from __future__ import annotations

import argparse
import sys

from tillroll.plans import catalog, kpis, refresh, reports, rows, sales, shoppers, tables
from tillroll.session import build_session
from tillroll.operators.catalog import folder_browser
from tillroll.sources.csv import describe_csv
from tillroll.sources.folders import listing_from_folder
from tillroll.sources.inspect import inspect_csv

# Jobs over a data folder holding one Parquet dataset per table.
DATA_FOLDER_JOBS = {
    "monthly_sales": sales.monthly_sales,
    "order_by_month": sales.order_by_month,
    "exclude_year": sales.exclude_year,
    "monthly_series": sales.monthly_series,
    "monthly_sales_chart": sales.monthly_sales_chart,
    "monthly_sales_patterned": sales.monthly_sales_patterned,
    "monthly_sales_by_store": sales.monthly_sales_by_store,
    "monthly_sales_deduplicated": sales.monthly_sales_deduplicated,
    "late_load_report": sales.late_load_report,
    "monthly_json_records": sales.monthly_json_records,
    "project_rename": rows.project_rename,
    "date_month": rows.date_month,
    "date_year": rows.date_year,
    "month_label": rows.month_label,
    "round_amount": rows.round_amount,
    "transaction_count": kpis.transaction_count,
    "store_count": kpis.store_count,
    "user_count": kpis.user_count,
    "distinct_values": kpis.distinct_values,
    "distinct_products": kpis.distinct_products,
    "product_count": kpis.product_count,
    "country_count": kpis.country_count,
    "product_count_approx": kpis.product_count_approx,
    "kpi_summary": kpis.kpi_summary,
    "kpi_summary_approx": kpis.kpi_summary_approx,
    "kpi_json": kpis.kpi_json,
    "country_variants": kpis.country_variants,
    "card_activity": kpis.card_activity,
    "store_kpis": kpis.store_kpis,
    "kpi_monthly_change": kpis.kpi_monthly_change,
    "card_segments": shoppers.card_segments,
    "card_retention": shoppers.card_retention,
    "products_bought_together": shoppers.products_bought_together,
    "sales_with_card_tier": shoppers.sales_with_card_tier,
    "basket_value_spread": shoppers.basket_value_spread,
    "purchase_sequences": shoppers.purchase_sequences,
    "refund_matching": shoppers.refund_matching,
    "card_return_forecast": shoppers.card_return_forecast,
    "category_effects": tables.category_effects,
    "sales_subtotals": sales.sales_subtotals,
    "store_sales_breaks": sales.store_sales_breaks,
    "misspelt_values": tables.misspelt_values,
    "folder_sizes": catalog.folder_sizes,
    "column_profile": tables.column_profile,
    "category_association": tables.category_association,
    "store_sales_forecast": tables.store_sales_forecast,
    "human_bytes": catalog.human_bytes,
    "path_basename": catalog.path_basename,
    "file_catalog": catalog.file_catalog,
    "directory_catalog": catalog.directory_catalog,
    "data_folder_browser": catalog.data_folder_browser,
}

CSV_JOBS = ("describe_csv", "inspect_csv", "monthly_sales_report", "kpi_report")

STORE_JOBS = ("refresh_monthly",)

FOLDER_JOBS = ("browse_folder",)


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted([*DATA_FOLDER_JOBS, *CSV_JOBS, *STORE_JOBS, *FOLDER_JOBS]))
    parser.add_argument("--data-dir", help="folder with transactions.parquet, cards.parquet, …")
    parser.add_argument("--csv", nargs="+", help="CSV input(s); for kpi_report: transactions cards stores")
    parser.add_argument("--single-line", action="store_true",
                        help="no CSV field holds a line break: large files are then read by many tasks")
    parser.add_argument("--out", help="new folder for the full result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--rows", type=int, default=50, help="rows shown without --out")
    parser.add_argument("--batch", help="refresh_monthly: folder of newly loaded transactions (Parquet)")
    parser.add_argument("--batch-id", help="refresh_monthly: the batch's id; a batch is applied once")
    parser.add_argument("--store", help="refresh_monthly: the stored monthly totals folder")
    parser.add_argument("--root", help="browse_folder: the folder to show")
    return parser.parse_args(argv)


def run(argv: list[str]) -> None:
    args = parse_args(argv)
    spark = build_session()
    if args.job == "refresh_monthly":
        if not (args.batch and args.batch_id and args.store):
            raise SystemExit("--batch, --batch-id and --store are required for this job")
        applied = refresh.apply_batch(spark, args.store, spark.read.parquet(args.batch), args.batch_id)
        print(f"batch {args.batch_id} {'applied' if applied else 'was applied before; nothing changed'}")
        refresh.stored_monthly_totals(spark, args.store).show(args.rows, truncate=False)
        return
    if args.job == "browse_folder":
        if not args.root:
            raise SystemExit("--root is required for this job")
        result = folder_browser(listing_from_folder(spark, args.root), args.root.rstrip("/"))
    elif args.job in DATA_FOLDER_JOBS:
        if not args.data_dir:
            raise SystemExit("--data-dir is required for this job")
        result = DATA_FOLDER_JOBS[args.job](spark, args.data_dir)
    elif args.job in ("monthly_sales_report", "kpi_report"):
        if not args.csv or not args.out:
            raise SystemExit("--csv and --out are required for this job")
        if args.job == "monthly_sales_report":
            result = reports.monthly_sales_report(spark, args.csv, args.out, multi_line=not args.single_line)
        else:
            if len(args.csv) != 3:
                raise SystemExit("kpi_report takes --csv TRANSACTIONS CARDS STORES")
            result = reports.kpi_report(spark, *args.csv, args.out, multi_line=not args.single_line)
        result.show(args.rows, truncate=False)
        return
    else:
        if not args.csv:
            raise SystemExit("--csv is required for this job")
        result = describe_csv(spark, args.csv) if args.job == "describe_csv" else inspect_csv(spark, args.csv[0])
    if args.out:
        result.write.format(args.format).option("header", "true").save(args.out)
    else:
        result.show(args.rows, truncate=False)


def main() -> None:
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
