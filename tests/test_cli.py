"""The command-line runner writes a report to a new folder."""

import os

from knockwise.__main__ import available_reports, main


def test_lists_reports():
    names = available_reports()
    assert "precinct_activity" in names and "walk_totals" in names and "scan_table" in names


def test_writes_report(spark, small_dir, tmp_path):
    out = str(tmp_path / "walk_totals")
    assert main(["walk_totals", small_dir, out, "--format", "csv"]) == 0
    assert any(name.endswith(".csv") for name in os.listdir(out))
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["geometry", "pctnum", "county", "attempts", "doors", "contacts"]
