"""JSON-lines output: exact round trip, NULL fields omitted, existing folders left alone."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from tillroll.sources.json import read_json_lines, read_json_text, write_json_lines

SCHEMA = "month int, year int, net_spend_amt double"
ROWS = [(None, None, 7.0), (1, 2011, 12345678.9), (4, 2011, None)]


def test_round_trip_keeps_values_and_order(spark, tmp_path):
    out = str(tmp_path / "out")
    write_json_lines(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), out)
    assert [tuple(r) for r in read_json_lines(spark, out, SCHEMA).collect()] == ROWS
    lines = [json.loads(r["record"]) for r in read_json_text(spark, out).collect()]
    assert lines == [{"net_spend_amt": 7.0}, {"month": 1, "year": 2011, "net_spend_amt": 12345678.9},
                     {"month": 4, "year": 2011}]


def test_existing_folder_is_not_overwritten(spark, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    (out / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        write_json_lines(spark.createDataFrame(ROWS, SCHEMA), str(out))
    assert (out / "keep.txt").read_text() == "kept"
