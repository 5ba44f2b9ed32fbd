"""Turfs in street order, survey weights and comparisons of canvassers, worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from knockwise.operators.numbering import number_rows
from knockwise.plans import canvasser_checks, survey_weights, turfs
from knockwise.sources.tables import Tables
from tests.frames import D, TS, frame


def test_turfs_follow_the_streets(spark):
    # Invented voters: 1-6 live on two streets, 7 was reached, 8 is unlikely to vote, 9 has no street line.
    homes = ["10 Oak St", " 9  oak st", "Oak St", "2 Elm St", "10 OAK ST", "11B Oak St", "12 Oak St", "13 Oak St", None]
    persons = [(i, None, None, home, None, "Yuma", "AZ", None) for i, home in enumerate(homes, 1)]
    persons += [(1, None, None, "1 Other St", None, "Yuma", "CA", None)]
    attributes = [(i, None, None, None, None, 59.9 if i == 8 else 60.0) for i in range(1, 10)]
    tables = [
        frame(spark, "registrations", [(i, "AZ", "v1") for i in range(1, 10)] + [(2, "AZ", "v1")]),
        frame(spark, "precinct_xwalk", [("v1", "YU0001", "voterfile"), ("v1", "YU0002", "crm")]),
        frame(spark, "person_attributes", attributes),
        frame(spark, "canvass_results", [(7, D("2025-06-01"), "Canvassed"), (6, D("2025-06-01"), "canvassed")]),
        frame(spark, "persons", persons),
    ]
    found = turfs.cut_turfs(*tables, turf_size=2).orderBy("turf", "stop").collect()
    assert [(r.turf, r.stop, r.address, r.targets) for r in found] == [
        # "11B" is number 11 in the street "B OAK ST".
        (1, 1, "11B OAK ST", 1), (1, 2, "2 ELM ST", 1),
        (2, 1, "OAK ST", 1), (2, 2, "9 OAK ST", 1),
        (3, 1, "10 OAK ST", 2),
    ]
    assert {(r.pctnum, r.city) for r in found} == {("YU0001", "YUMA")}


def test_numbers_run_on_over_many_tasks(spark):
    """A group that holds nearly all rows is numbered over several tasks."""
    rows = spark.range(20_000).select(F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(-1).alias("g"), "id")
    found = number_rows(rows.repartition(7), "g", ["id"])
    hot = found.where("g = -1").orderBy("id").select("nth").toPandas()["nth"]
    assert hot.tolist() == list(range(1, 19_801))
    assert {r.nth for r in found.where("g >= 0").collect()} == {1}


def test_weighted_respondents_match_the_voters(spark, data_dir):
    t = Tables(spark, data_dir)
    weights = survey_weights.survey_weights(t.registrations, t.person_attributes, t.survey_responses)
    traits = t.person_attributes.groupBy("person_id").agg(*survey_weights._traits())
    voters = traits.join(t.registrations.where("state = 'AZ'").select("person_id").distinct(), "person_id")
    asked = voters.join(weights, "person_id")
    assert asked.count() == weights.count() > 0 and weights.where("weight <= 0").count() == 0
    for trait in survey_weights.TRAITS:
        voters = voters.join(F.broadcast(asked.select(trait).distinct()), trait, "left_semi")
    for trait in survey_weights.TRAITS:
        want = {r[0]: r[1] for r in voters.groupBy(trait).count().collect()}
        got = {r[0]: r[1] for r in asked.groupBy(trait).agg(F.sum("weight")).collect()}
        assert got.keys() == want.keys() and all(abs(got[k] / want[k] - 1) < 1e-6 for k in want)


def test_weights_are_products_of_factors_or_none():
    cells = [("a", "x", "p"), ("a", "y", "p"), ("b", "x", "p"), ("b", "y", "p")]
    people = np.array([1.0, 2, 3, 4])
    found = survey_weights.fit_weights(cells, people, [{"a": 30, "b": 70}, {"x": 50, "y": 50}, {"p": 100}])
    filled = people * found
    assert filled[:2].sum() == pytest.approx(30) and filled[[0, 2]].sum() == pytest.approx(50)
    assert found[0] * found[3] == pytest.approx(found[1] * found[2])
    # No respondent is both b and y, so b can't outweigh x; at equal totals a-x would need the weight 0.
    for b in (70, 50):
        with pytest.raises(survey_weights.NoWeightsError):
            survey_weights.fit_weights(cells[:3], people[:3], [{"a": 100 - b, "b": b}, {"x": 50, "y": 50}, {"p": 100}])


def contact(i, by, voter, at, kind=1, modified="2025-09-01 00:00:00"):
    return (i, voter, TS(at) if at else None, kind, 14, by, TS(modified))


CODES = [("contact_type", 1, "Walk"), ("contact_type", 1, "Walk"), ("contact_type", 2, "Phone"), ("result", 14, "Canvassed")]


def test_double_entries_across_midnight(spark):
    # Invented entries: three quick ones over midnight, one ten minutes later, one a moment too late.
    rows = [
        contact(1, 7, 10, "2025-06-01 23:58:00"), contact(2, 7, 10, "2025-06-01 23:59:59.5"),
        contact(3, 7, 10, "2025-06-02 00:01:00"), contact(4, 7, 10, "2025-06-02 00:11:00"),
        contact(5, 7, 10, "2025-06-02 00:21:00.000001"), contact(6, 8, 10, "2025-06-02 00:21:01"),
        contact(7, 7, 10, "2025-06-02 00:21:00.000001"), contact(7, 7, 10, "2025-06-01 23:58:01", modified="2025-08-01 00:00:00"),
        contact(8, None, 10, "2025-06-02 00:21:02"),
    ]
    found = canvasser_checks.canvasser_duplicate_entries(frame(spark, "contacts", rows)).orderBy("contact_id").collect()
    assert [(r.contact_id, r.previous_contact_id, r.gap_seconds) for r in found] == [
        (2, 1, 119.5), (3, 2, 60.5), (4, 3, 600.0), (7, 5, 0.0)
    ]


def test_overlaps_with_a_very_busy_voter(spark):
    """Against all pairs, with one voter that many canvassers knock again and again."""
    day = dt.datetime(2025, 6, 1)
    rows = [(i, 1 if i % 10 < 3 else i % 40, day + dt.timedelta(days=i * 7 % 60), 1, 14, i % 11, day) for i in range(900)]
    found = canvasser_checks.canvasser_recontact_overlap(frame(spark, "contacts", rows), frame(spark, "crm_codes", CODES))
    knocks = {(r[5], r[1], (r[2] - day).days) for r in rows}
    want = {}
    for a, voter, x in knocks:
        for b, other, y in knocks:
            if a < b and voter == other and abs(x - y) <= 7:
                want.setdefault((a, b), []).append(voter)
    assert {(r.canvasser_a, r.canvasser_b): (r.voters, r.overlaps) for r in found.collect()} == {
        pair: (len(set(voters)), len(voters)) for pair, voters in want.items()
    }


def test_knocks_after_a_call(spark):
    # Invented contacts: a call exactly 14 days before, one just too early, one at the same moment.
    rows = [
        contact(1, 7, 10, "2025-06-01 10:00:00", 2), contact(2, 7, 10, "2025-06-15 10:00:00"),
        contact(3, 7, 11, "2025-06-01 09:59:59", 2), contact(4, 7, 11, "2025-06-15 10:00:00"),
        contact(5, 7, 12, "2025-06-15 10:00:00", 2), contact(6, 7, 12, "2025-06-15 10:00:00"),
        contact(7, 7, 10, "2025-06-10 10:00:00", 99),
    ]
    found = canvasser_checks.knock_success_by_prior_contact(frame(spark, "contacts", rows), frame(spark, "crm_codes", CODES))
    assert {r.channel: (r.knocks, r.successes) for r in found.collect()} == {"Phone": (1, 1), None: (2, 2)}


def test_overlaps_over_more_days_than_a_band(spark):
    """Against all pairs, with gaps that reach over several bands and days before 1970."""
    day = dt.datetime(1970, 1, 20)
    rows = [(i, i % 3, day + dt.timedelta(days=i * 37 % 200 - 60), 1, 14, i % 5, day) for i in range(120)]
    found = canvasser_checks.canvasser_recontact_overlap(
        frame(spark, "contacts", rows), frame(spark, "crm_codes", CODES), days=60
    )
    knocks = {(r[5], r[1], (r[2] - day).days) for r in rows}
    want = {}
    for a, voter, x in knocks:
        for b, other, y in knocks:
            if a < b and voter == other and abs(x - y) <= 60:
                want.setdefault((a, b), []).append(voter)
    assert {(r.canvasser_a, r.canvasser_b): (r.voters, r.overlaps) for r in found.collect()} == {
        pair: (len(set(voters)), len(voters)) for pair, voters in want.items()
    }
