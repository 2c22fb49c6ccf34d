"""CSV reading options, type inference and schema reports on small files the tests write."""

from __future__ import annotations

import pytest

from tillroll.plans.reports import monthly_sales_report
from tillroll.sources import csv as csv_source
from tillroll.sources.inspect import inspect_csv, separator_from, sniff_lines

QUOTING = 'id,note\n1,"two\nlines"\n2,"a, b"\n3,"say ""hi"""\n4,\n'

TYPES = (
    "i,l,big,d,b,dt,ts,us,code,empty\n"
    "1,3000000000,12345678901234567890,1.5,true,2011-01-05,2011-01-05 08:26:00,12/1/2010 8:26,007,\n"
    "2,4,5,2,FALSE,2011-02-06,2011-02-06,1/2/2011 9:00,7,\n"
)


def _write(tmp_path, name, text, encoding="utf-8"):
    path = tmp_path / name
    path.write_bytes(text.encode(encoding))
    return str(path)


def test_quoted_fields_stay_whole(spark, tmp_path):
    path = _write(tmp_path, "q.csv", QUOTING)
    rows = csv_source.read_csv(spark, path).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "two\nlines"), (2, "a, b"), (3, 'say "hi"'), (4, None)]


def test_single_line_mode_splits_records(spark, tmp_path):
    path = _write(tmp_path, "q.csv", QUOTING)
    df = csv_source.read_csv(spark, path, multi_line=False)
    assert df.count() == 5 and dict(df.dtypes)["id"] == "string"


def test_inferred_types(spark, tmp_path):
    path = _write(tmp_path, "t.csv", TYPES)
    rows = csv_source.describe_csv(spark, path).collect()
    assert [r["type"] for r in rows] == ["integer", "long", "decimal(20,0)", "double", "boolean",
                                         "date", "timestamp", "string", "integer", "string"]
    assert [r["position"] for r in rows] == list(range(1, 11))
    assert all(r["nullable"] for r in rows)


def test_untyped_and_headerless(spark, tmp_path):
    path = _write(tmp_path, "t.csv", TYPES)
    assert {t for _, t in csv_source.read_csv(spark, path, infer_schema=False).dtypes} == {"string"}
    headerless = csv_source.read_csv(spark, path, header=False)
    assert headerless.columns[:3] == ["_c0", "_c1", "_c2"] and headerless.count() == 3


def test_given_schema_keeps_unparsable_rows(spark, tmp_path):
    path = _write(tmp_path, "s.csv", "a,b\n1,x\nnot a number,2\n3,\n")
    rows = csv_source.read_csv(spark, path, schema="a int, b string").collect()
    assert [tuple(r) for r in rows] == [(1, "x"), (None, "2"), (3, None)]


def test_short_and_long_lines(spark, tmp_path):
    path = _write(tmp_path, "r.csv", "a,b\n3\n4,5,6\n\n7,8\n")
    rows = csv_source.read_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [(3, None), (4, 5), (7, 8)]


def test_repeated_and_missing_header_names(spark, tmp_path):
    path = _write(tmp_path, "h.csv", "a,a,\n1,2,3\n")
    assert csv_source.read_csv(spark, path).columns == ["a0", "a1", "_c2"]


def test_header_only_file(spark, tmp_path):
    path = _write(tmp_path, "e.csv", "x,y\n")
    df = csv_source.read_csv(spark, path)
    assert df.dtypes == [("x", "string"), ("y", "string")] and df.count() == 0


def test_schema_report_per_file(spark, tmp_path):
    a = _write(tmp_path, "alpha.csv", QUOTING)
    b = _write(tmp_path, "beta.csv", TYPES)
    rows = csv_source.csv_schema_report(spark, [a, b]).collect()
    assert {(r["file_name"], r["column_count"]) for r in rows} == {("alpha.csv", 2), ("beta.csv", 10)}


def test_dataset_catalog_skips_marker_files(spark, tmp_path):
    for name in ("one", "two"):
        (tmp_path / "root" / name).mkdir(parents=True)
        _write(tmp_path / "root" / name, "part-0.csv", "x,y\n1,2\n")
        _write(tmp_path / "root" / name, "part-1.csv", "x,y\n3,4.5\n")
        _write(tmp_path / "root" / name, "_SUCCESS", "")
        _write(tmp_path / "root" / name, ".part-0.csv.crc", "junk")
    rows = csv_source.dataset_schema_catalog(spark, str(tmp_path / "root")).collect()
    assert sorted((r["dataset"], r["name"], r["type"]) for r in rows) == [
        ("one", "x", "integer"), ("one", "y", "double"), ("two", "x", "integer"), ("two", "y", "double")]
    summary = csv_source.schema_summary(csv_source.dataset_schema_catalog(spark, str(tmp_path / "root")))
    assert sorted(tuple(r) for r in summary.collect()) == [("one", 2), ("two", 2)]


@pytest.mark.parametrize("modes,sep", [
    ({";": 2, ",": 0}, ";"),
    ({"\t": 1, ",": 1}, ","),
    ({"\t": 3, ",": 1}, "\t"),
    ({"|": 4, ",": 2, ";": 0}, "|"),
    ({}, ","),
])
def test_separator_choice(modes, sep):
    assert separator_from(modes) == sep


def test_separator_from_all_lines(spark, tmp_path):
    text = "a|b|c\n" + "1|2,5|x\n" * 20 + 'q|"multi\nline"|z\n'
    path = _write(tmp_path, "pipes.csv", text)
    assert separator_from(sniff_lines(spark, path)["modes"]) == "|"


@pytest.mark.parametrize("encoding,expected", [
    ("latin-1", "ISO-8859-1"), ("utf-16", "UTF-16"), ("utf-8-sig", "UTF-8"), ("utf-8", "UTF-8")])
def test_inspect_semicolon_file_in_any_encoding(spark, tmp_path, encoding, expected):
    text = "land;seit;anzahl\nÍsland;7/3/2011;1\nTürkiye;31/12/2011;2\n"
    path = _write(tmp_path, "export.csv", text, encoding=encoding)
    rows = {r["name"]: r for r in inspect_csv(spark, path).collect()}
    assert set(rows) == {"land", "seit", "anzahl"}
    assert rows["seit"]["date_layout"] == "d/M/yyyy"
    assert rows["anzahl"]["type"] == "integer"
    assert rows["land"]["encoding"] == expected and rows["land"]["separator"] == ";"


def test_header_detection(spark, tmp_path):
    from tillroll.sources.inspect import has_header

    with_names = _write(tmp_path, "named.csv", "id;when;amount\n1;2011-01-05;2.5\n2;2011-01-06;3\n")
    bare = _write(tmp_path, "bare.csv", "1;2011-01-05;2.5\n2;2011-01-06;3\n")
    assert has_header(spark, with_names, sep=";") and not has_header(spark, bare, sep=";")
    rows = inspect_csv(spark, bare, header=None).collect()
    assert [(r["name"], r["type"]) for r in rows] == [("_c0", "integer"), ("_c1", "date"), ("_c2", "double")]


def test_codes_and_partial_dates_stay_text(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text("code,month,clock,price,day,at\n7D,2011-05,08:26:00,1.5,2011-05-01,2011-05-01 08:26:00\n"
                    "12F,2011-06,09:00:00,2,2011-05-02,2011-05-02\n")
    df = csv_source.read_csv(spark, str(path))
    assert [t for _, t in df.dtypes] == ["string", "string", "string", "double", "date", "timestamp"]
    assert [tuple(r)[:3] for r in df.collect()] == [("7D", "2011-05", "08:26:00"), ("12F", "2011-06", "09:00:00")]


def test_decimal_commas_do_not_hide_semicolons(spark, tmp_path):
    for name, text in (("two", "id;amount\n1;2,5\n2;3,5\n"), ("three", "id;a;b\n1;2,5;3,5\n2;3,5;1,5\n")):
        path = tmp_path / f"{name}.csv"
        path.write_text(text)
        rows = inspect_csv(spark, str(path)).collect()
        assert {r["separator"] for r in rows} == {";"} and len(rows) == text.split("\n")[0].count(";") + 1


def test_numbers_with_decimal_commas_are_numbers(spark, tmp_path):
    path = _write(tmp_path, "comma.csv", "id;amount;total;code;day\n1;2,5;1.234,50;1,2,3;1.2.2011\n2;-3;12;4;31.12.2011\n3;;1.000.000,1;;\n")
    rows = {r["name"]: (r["type"], r["decimal_mark"], r["date_layout"]) for r in inspect_csv(spark, path, header=None).collect()}
    assert rows == {"id": ("integer", None, None), "amount": ("double", ",", None), "total": ("double", ",", None),
                    "code": ("string", None, None), "day": ("string", None, "d.M.yyyy")}


def test_first_line_of_numbers_is_data(spark, tmp_path):
    path = _write(tmp_path, "wide.csv", "1.5,x\n2,y\n3,z\n")
    assert [(r["name"], r["type"]) for r in inspect_csv(spark, path, header=None).collect()] == [("_c0", "double"), ("_c1", "string")]


def test_report_takes_sale_dates_from_their_text(spark, tmp_path):
    path = tmp_path / "transactions.csv"
    path.write_text("date_id,net_spend_amt\n08:26:00,1\n2011-05,2\n2011-1-5,4\n2011-01-31T23:30:00-05:00,8\n")
    got = [tuple(r) for r in monthly_sales_report(spark, str(path), str(tmp_path / "out")).collect()]
    assert got == [(None, None, 7.0), (1, 2011, 8.0)]


def test_path_below_any_root(spark):
    df = spark.createDataFrame([("s3a://bucket/a/b.csv",), ("hdfs://data/data/b.csv",)], "path string")
    assert df.select(csv_source.path_below(df.path, "s3a://bucket")).first()[0] == "a/b.csv"
    assert df.select(csv_source.path_below(df.path, "hdfs://data/data")).collect()[1][0] == "b.csv"


@pytest.mark.parametrize("last,tasks", [('9,"a, ""b"""', 5), ('9,"two\nlines"', 1), ('9,5" pipe', 1)])
def test_large_file_is_shared_by_tasks_if_records_are_lines(spark, tmp_path, monkeypatch, last, tasks):
    path = _write(tmp_path, "large.csv", "id,note\n" + '1,"x, y"\n' * 3000 + last + "\n")
    expected = sorted(map(tuple, csv_source.read_csv(spark, path).collect()))
    monkeypatch.setattr(csv_source, "LARGE_FILE_BYTES", 1000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "6000")
    try:
        found = csv_source.read_csv(spark, path)
        assert found.rdd.getNumPartitions() == tasks
        assert sorted(map(tuple, found.collect())) == expected and len(expected) == 3001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
