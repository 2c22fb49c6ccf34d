"""Published reports from CSV exports the tests write."""

from __future__ import annotations

import json

from tillroll.plans import reports

TX_HEADER = "transaction_id,date_id,card_id,store_id,Product_Code,Country,quantity,net_spend_amt,loaded_at\n"


def _export(folder, text):
    folder.mkdir()
    (folder / "part-0.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_empty_exports_give_zero_counts_and_no_months(spark, tmp_path):
    tx = _export(tmp_path / "t", TX_HEADER)
    cards = _export(tmp_path / "c", "card_id,issued_on,card_tier,home_store_id,home_country\n")
    stores = _export(tmp_path / "s", "store_id,store_name\n")
    assert tuple(reports.kpi_report(spark, tx, cards, stores, str(tmp_path / "kpi")).first()) == (0, 0, 0, 0, 0)
    assert reports.monthly_sales_report(spark, tx, str(tmp_path / "monthly")).count() == 0


def test_monthly_report_is_published_in_report_order(spark, tmp_path):
    # Made-up till lines: two months of 2011, one of 2010, one line without a usable date.
    tx = _export(tmp_path / "t", TX_HEADER
                 + "1,2011-01-05,,1000,P1,UK,1,2.50,2011-01-06T02:00:00.000Z\n"
                 + "2,2010-12-24 10:00:00,7,1001,P2, France,2,10.00,2010-12-25T02:00:00.000Z\n"
                 + "3,TBC,,1000,P1,UK,1,1.25,2011-02-01T02:00:00.000Z\n"
                 + '4,2011-12-31,,1000,"P3, gift",UK,1,0.125,2012-01-01T02:00:00.000Z\n')
    out = str(tmp_path / "monthly")
    rows = [tuple(r) for r in reports.monthly_sales_report(spark, tx, out).collect()]
    assert rows == [(None, None, 1.25), (1, 2011, 2.5), (12, 2010, 10.0), (12, 2011, 0.13)]
    published = [json.loads(line) for path in sorted((tmp_path / "monthly").glob("part-*"))
                 for line in path.read_text().splitlines()]
    assert published[0] == {"net_spend_amt": 1.25} and published[-1] == {"month": 12, "year": 2011,
                                                                         "net_spend_amt": 0.13}
