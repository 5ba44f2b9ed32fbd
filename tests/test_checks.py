"""Checks look at the files as they are, not at the declared columns.  All rows are invented."""

import datetime as dt

from knockwise import jobs
from knockwise.plans import checks
from knockwise.sources.tables import ALL_TABLES, read_table


def test_a_missing_column_is_reported(spark, tmp_path):
    day = dt.date(2025, 7, 1)
    spark.createDataFrame([(1, day), (None, day)], "person_id long, contact_date date").write.parquet(f"{tmp_path}/canvass_results.parquet")
    found = {r.column_name: (r.present, r.null_rows) for r in jobs.check_required_columns(spark, str(tmp_path)).collect()}
    assert found == {"person_id": (True, 1), "contact_date": (True, 0), "result": (False, None)}


def test_extra_columns_count(spark, small_dir, tmp_path):
    for name in ALL_TABLES:
        read_table(spark, small_dir, name).limit(2).selectExpr("*", "repeat('x', 100) || monotonically_increasing_id() AS more").write.parquet(f"{tmp_path}/{name}.parquet")
    profile = {(r.table_name, r.column_name): r.distinct_values for r in jobs.column_profile(spark, str(tmp_path)).collect()}
    assert {profile[name, "more"] for name in ALL_TABLES} == {2}
    assert all(r.distinct_rows == r.total_rows == 2 for r in jobs.check_duplicate_rows(spark, str(tmp_path)).collect())


def test_white_space_of_any_kind_is_near(spark):
    results = spark.createDataFrame([(1, "Canvassed\t"), (1, "\n canvassed"), (1, "Canvassed"), (1, "Other")], "person_id long, result string")
    codes = spark.createDataFrame([("result", 1, "Canvassed")], "code_type string, code_id int, code_name string")
    near = {r.result: (r.known, r.near_known) for r in checks.check_result_values(results, codes).collect()}
    assert near == {"Canvassed\t": (False, True), "\n canvassed": (False, True), "Canvassed": (True, False), "Other": (False, False)}


def test_rows_without_a_voter_get_the_first_reason(spark):
    """Person 1 is registered in the state, 2 elsewhere, 3 nowhere; 4 is registered but has no person row."""
    results = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4, 4, 4, None, None)], "person_id long")
    persons = spark.createDataFrame([(1,), (1,), (2,), (3,)], "person_id long")
    places = spark.createDataFrame([(1, "AZ"), (1, "AZ"), (2, "az"), (2, None), (4, "AZ")], "person_id long, state string")
    found = {r.reason: (r.row_count, r.distinct_ids) for r in checks.check_join_keys(results, persons, places).collect()}
    assert found == {"null_id": (2, 0), "not_in_voter_file": (3, 1), "no_instate_registration": (3, 2)}
