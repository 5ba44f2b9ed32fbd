"""Counting rules of the reports on small invented tables, and cross-report laws."""

from pyspark.sql import functions as F

from knockwise import jobs
from knockwise.plans import crm, demographics, surveys
from knockwise.sources.tables import Tables
from tests.frames import D, TS, frame


def test_rows_not_people_and_null_ids(spark):
    # Invented visits: person 1 three times, NULL ids only in the 'Refused' group.
    canvass = frame(spark, "canvass_results", [
        (1, D("2025-06-01"), "Canvassed"), (1, D("2025-06-02"), "Canvassed"), (1, D("2025-06-03"), "Canvassed"),
        (None, D("2025-06-01"), "Refused"), (None, None, None),
    ])
    attrs = frame(spark, "person_attributes", [(1, 30, "male", "asian", None, 50.0)])
    got = {(r.canvass_result, r.age_bucket): r.voters for r in demographics.outcomes_by_age(canvass, attrs).collect()}
    assert got == {("Canvassed", "25-34"): 3, ("Not Canvassed", None): 0, (None, None): 0}


def test_income_filters_on_score_not_band(spark):
    # Invented attributes: a NULL band with a score stays; a band without a score drops.
    canvass = frame(spark, "canvass_results", [(1, None, "Canvassed"), (2, None, None), (3, None, "Canvassed")])
    attrs = frame(spark, "person_attributes", [
        (1, None, None, None, None, 40.0), (2, None, None, None, '"$20,000 - $30,000"', 10.0),
        (3, None, None, None, "$20,000 - $30,000", None),
    ])
    got = [tuple(r) for r in demographics.outcomes_by_income(canvass, attrs).collect()]
    assert got == [("Canvassed", None, 1), ("Not Canvassed", "$20,000 - $30,000", 1)]


def test_income_bands_merge_and_keep_their_order(spark):
    # Invented visits and attributes: two attribute rows of one person both count, quoted bands are the same band.
    canvass = frame(spark, "canvass_results", [
        (1, None, "Canvassed"), (1, None, "canvassed"), (2, None, "Canvassed"), (3, None, None), (4, None, "Refused"), (None, None, "Canvassed"),
    ])
    low, high = "Less than $20,000", "Greater than $150,000"
    attrs = frame(spark, "person_attributes", [
        (1, None, None, None, high, 1.0), (1, None, None, None, f'"{high}"', 2.0), (2, None, None, None, low, 0.0),
        (3, None, None, None, "Unmodelled", 5.0), (4, None, None, None, f'"{low}"', 5.0), (None, None, None, None, low, 5.0),
    ])
    got = [tuple(r) for r in demographics.outcomes_by_income(canvass, attrs).collect()]
    assert got == [
        ("Canvassed", low, 1), ("Canvassed", high, 2),
        ("Not Canvassed", low, 1), ("Not Canvassed", high, 2), ("Not Canvassed", "Unmodelled", 1),
    ]


def test_walks_without_household_are_no_doors(spark, tmp_path):
    # Invented walk to a voter without a household.
    tables = {
        "contacts": [(1, 10, TS("2025-03-01 10:00:00"), 1, 14, 7, TS("2025-03-02 10:00:00"))],
        "voter_base": [(10, "Ana", "Ruiz", "Yuma", None, "c1")],
        "precinct_xwalk": [("c1", "YU0001", "crm")],
        "crm_codes": [("contact_type", 1, "Walk"), ("result", 14, "Canvassed")],
        "precinct_geo": [("YU0001", "Yuma", 9, "POINT")],
    }
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in jobs.join_metrics_inner(spark, str(tmp_path)).collect()] == [("YU0001", 1, 0, 1)]


def test_volunteer_list_formatting(spark):
    # Invented people and numbers.
    answers = frame(spark, "survey_responses", [
        (1, "2025 Volunteer Ask", "Yes"), (1, "2025 Volunteer Ask", "Yes"), (2, "2025 Volunteer Ask", "yes"),
        (3, "2025 Volunteer Ask", "Yes"), (4, "2025 Volunteer Ask", "Yes"),
    ])
    persons = frame(spark, "persons", [
        (1, "ANNE-MARIE", "O'NEIL", "1 OAK ST", "1 oak st #b", "TUCSON", "AZ", "01234"),
        (1, "anne-marie", "o'neil", "1 Oak St", "1 OAK ST #B", "tucson", "AZ", "01234"),
        (3, "LEE", "PARK", "9 ELM", "9 ELM", "YUMA", "NM", "85364"),
        (4, "JO", "DOE", "2 ASH", "2 ASH", "MESA", "AZ", None),
    ])
    phones = frame(spark, "phones", [(1, "", "5205550101"), (1, "5205550199", None), (4, None, None)])
    got = sorted(tuple(r) for r in surveys.volunteer_list(answers, persons, phones).collect())
    assert got == [
        (1, "", "Anne-Marie", "O'neil", "1 Oak St #B", "Tucson", "AZ", "01234"),
        (1, "5205550199", "Anne-Marie", "O'neil", "1 Oak St #B", "Tucson", "AZ", "01234"),
    ]


def test_notes_prefixes_differ_from_map(spark):
    contacts = frame(spark, "contacts", [
        (1, 100, TS("2025-03-01 10:00:00"), 1, 14, 7, TS("2025-03-01 11:00:00")),
        (2, 101, TS("2025-03-01 10:00:00"), 1, 14, 7, TS("2025-03-01 11:00:00")),
    ])
    # Invented voters in a PM and a CH precinct.
    base = frame(spark, "voter_base", [(100, "A", "B", "C", "H1", "p"), (101, "D", "E", "F", "H2", "c")])
    xwalk = frame(spark, "precinct_xwalk", [("p", "PM0001", "crm"), ("c", "CH0002", "crm")])
    codes = frame(spark, "crm_codes", [("contact_type", 1, "Walk"), ("result", 14, "Canvassed")])
    notes = frame(spark, "notes", [(1, 101, "x", TS("2025-03-01 00:00:00"))])
    geo = frame(spark, "precinct_geo", [("PM0001", "P", 7, "g"), ("CH0002", "C", 7, "h")])
    assert {r.crm_id for r in crm.conversation_notes(contacts, base, xwalk, codes, notes).collect()} == {100}
    assert {r.pctnum for r in crm.walk_totals(contacts, base, xwalk, codes, geo).collect()} == {"PM0001", "CH0002"}


def test_demographic_totals_agree(spark, data_dir):
    totals = []
    for name in ("outcomes_by_age", "outcomes_by_gender", "outcomes_by_race"):
        df = getattr(jobs, name)(spark, data_dir)
        totals.append({r[0]: r[1] for r in df.groupBy("canvass_result").agg(F.sum("voters")).collect()})
    assert totals[0] == totals[1] == totals[2]
    cube = jobs.outcome_demographic_cube(spark, data_dir)
    per_set = cube.groupBy("by_age", "by_gender", "by_race", "canvass_result").agg(F.sum("voters").alias("v"))
    for row in per_set.collect():
        assert totals[0][row.canvass_result] == row.v


def test_union_size_and_repartition_invariance(spark, data_dir):
    t = Tables(spark, data_dir)
    assert jobs.union_by_name(spark, data_dir).count() == t.registrations.count() + t.voter_base.count()
    from knockwise.plans import precincts

    plain = precincts.precinct_activity(t.canvass_results, t.registrations, t.precinct_xwalk, t.persons, t.precinct_geo)
    shuffled = precincts.precinct_activity(
        t.canvass_results.repartition(7), t.registrations.repartition(3, "state"), t.precinct_xwalk,
        t.persons.repartition(5), t.precinct_geo,
    )
    assert plain.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(plain).count() == 0


def test_funnel_laws_on_tables(spark, data_dir):
    funnel = jobs.precinct_funnel_all(spark, data_dir)
    bad = funnel.where((F.col("canvassed") > F.col("attempted")) | (F.col("doors_canvassed") > F.col("doors_attempted")))
    assert bad.count() == 0
    t = Tables(spark, data_dir)
    base_rows = t.canvass_results.join(t.registrations.where("state = 'AZ'"), "person_id").join(
        t.precinct_xwalk.where("code_system = 'voterfile'").select("precinct_code", "pctnum"), "precinct_code", "left"
    ).count()
    assert funnel.agg(F.sum("attempted")).first()[0] == base_rows
