"""Command-line entry point."""

import os

from ledgerlake.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "warehouse_refresh" in names and "report_purchases" in names
    assert "warehouse_for" not in names


def test_runs_a_job_into_a_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "banks")
    main(["dim_bank", os.path.join(data_root, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 24
