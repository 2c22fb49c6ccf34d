"""The command-line entry point's arguments."""

from __future__ import annotations

import pytest

from tillroll.__main__ import CSV_JOBS, DATA_FOLDER_JOBS, parse_args


def test_every_data_folder_job_is_offered():
    for job in DATA_FOLDER_JOBS:
        assert parse_args([job, "--data-dir", "/d"]).job == job


def test_csv_jobs_take_several_inputs():
    args = parse_args(["kpi_report", "--csv", "t", "c", "s", "--out", "/o"])
    assert args.csv == ["t", "c", "s"] and "kpi_report" in CSV_JOBS


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        parse_args(["drop_everything"])


def test_refresh_takes_batch_id_and_store():
    args = parse_args(["refresh_monthly", "--batch", "/b", "--batch-id", "2011-12-02", "--store", "/s"])
    assert (args.batch, args.batch_id, args.store) == ("/b", "2011-12-02", "/s")


def test_browse_folder_takes_a_root():
    assert parse_args(["browse_folder", "--root", "/exports"]).root == "/exports"
