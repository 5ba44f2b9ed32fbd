"""Refreshed reports and walk lists outlive the session and replace earlier ones whole."""

import os

import pytest

from knockwise.plans import refresh
from knockwise.sources.exports import write_csv
from knockwise.sources.tables import read_table


def test_reports_last_and_a_failed_run_changes_none(spark, small_dir, tmp_path, monkeypatch):
    export = write_csv(read_table(spark, small_dir, "canvass_results"), str(tmp_path / "export"))
    config = refresh.RunConfig(small_dir, "refresh_test", str(tmp_path / "reports"), str(tmp_path / "staging"))
    first = refresh.refresh_dashboard(spark, [export], str(tmp_path / "merged-1"), config)
    counts = {r.report: r.row_count for r in first.collect()}
    other = spark.newSession()
    assert {n: refresh.read_report(other, config.reports_path, n).count() for n in counts} == counts and len(counts) == 10

    whole = refresh.dashboard_reports

    def broken(*args):
        reports = whole(*args)
        return reports | {"walk_totals": reports["walk_totals"].selectExpr("raise_error('made up for the test') AS x")}

    monkeypatch.setattr(refresh, "dashboard_reports", broken)
    with pytest.raises(Exception, match="made up for the test"):
        refresh.refresh_dashboard(spark, [export, export], str(tmp_path / "merged-2"), config)
    assert {n: refresh.read_report(other, config.reports_path, n).count() for n in counts} == counts
    with pytest.raises(LookupError):
        refresh.read_report(other, config.reports_path, "no_such_report")


def test_later_walk_lists_replace_earlier_ones(spark, tmp_path):
    # Invented people.
    row = "person_id long, first_name string, last_name string, address string, city string, zip string, pctnum string"
    people = [(1, "Ana", "Ruiz", "1 Oak", "Yuma", "00123", "YU1"), (2, "Bo", "Li", "2 Elm", "Yuma", "00124", "YU2")]
    root = str(tmp_path / "lists")
    refresh.write_walk_lists(spark.createDataFrame(people, row), root)
    assert refresh.read_walk_lists(spark, root).count() == 2
    run = refresh.write_walk_lists(spark.createDataFrame(people[:1], row), root)
    assert [tuple(r) for r in refresh.read_walk_lists(spark, root).collect()] == [("YU1", 1, "Ana", "Ruiz", "1 Oak", "Yuma", "00123")]
    assert [n for n in os.listdir(run) if n.startswith("pctnum")] == ["pctnum=YU1"]
