"""Physical plans: one fact scan per map layer, pushed filters, no Python or cartesian steps."""

import re

import pytest

from knockwise import jobs

FORBIDDEN = ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    """The final adaptive plan after running the query."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    if "== Final Plan ==" in text:
        text = text.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return text


def _scans(plan, table):
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan))


@pytest.mark.parametrize(
    "name, fact",
    [
        ("precinct_activity", "canvass_results"),
        ("precinct_funnel_all", "canvass_results"),
        ("district_activity", "canvass_results"),
        ("walk_totals", "contacts"),
        ("walk_totals_all", "contacts"),
        ("conversation_notes", "contacts"),
    ],
)
def test_single_fact_scan(spark, small_dir, name, fact):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert _scans(plan, fact) == 1, plan
    assert not any(k in plan for k in FORBIDDEN)


def test_filters_reach_the_scans(spark, small_dir):
    plan = _plan(jobs.precinct_activity(spark, small_dir))
    assert re.search(r"registrations\.parquet[^\n]*PushedFilters: \[[^\]]*EqualTo\(state,AZ\)", plan)
    assert re.search(r"precinct_xwalk\.parquet[^\n]*EqualTo\(code_system,voterfile\)", plan)
    plan = _plan(jobs.walk_totals(spark, small_dir))
    contacts = re.search(r"FileScan parquet [^\n]*contacts\.parquet[^\n]*", plan).group(0)
    # The day filter reaches the reader as a timestamp bound, and only the
    # five columns the report uses are read.
    assert "GreaterThanOrEqual(contacted_at,2025-01-02T00:00)" in contacts
    assert "IsNotNull(canvassed_" in contacts
    assert "ReadSchema: struct<crm_id:bigint,contacted_at:timestamp_ntz,contact_type_id:int,result_id:int,canvassed_by:bi" in contacts


def test_no_python_or_cartesian_anywhere(spark, small_dir):
    skip = {"contact_success_model", "support_score_model", "household_components"}
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__]
    for name in sorted(set(names) - skip):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert not any(k in plan for k in FORBIDDEN), name
