"""Doors, contacts and people counted by hand, with voters who have several rows."""

import datetime as dt

from knockwise.plans import crm, history, notes
from tests.frames import D, TS, frame

SYNCED = TS("2025-09-01 00:00:00")
CODES = [("contact_type", 1, "Walk"), ("contact_type", 2, "Phone"), ("result", 14, "Canvassed"), ("result", 14, "Canvassed")]
# Invented voters: 1 has two homes in precinct P1, 2 shares one of them, 3 has no household, 4 lies in two precincts.
VOTERS = [
    (1, "Ana", "Ruiz", None, "H1", "c1"), (1, "Ana", "Ruiz", None, "H2", "c1"), (1, "Ana", "Ruiz", None, "H2", "c1"),
    (2, "Bo", "Li", None, "H1", "c1"), (3, "Cy", "Day", None, None, "c1"), (4, "Di", "Fox", None, "H4", "c2"),
]
PRECINCTS = [("c1", "P1", "crm"), ("c1", "P1", "crm"), ("c2", "P1", "crm"), ("c2", "P2", "crm"), ("c2", None, "crm")]


def contact(i, voter, at, result=14, by=7, kind=1):
    return (i, voter, TS(at) if at else None, kind, result, by, SYNCED)


CONTACTS = [
    contact(1, 1, "2025-06-02 10:00:00"), contact(2, 1, "2025-06-02 18:00:00", 15), contact(3, 2, "2025-06-02 10:05:00"),
    contact(4, 3, "2025-06-08 10:00:00"), contact(5, 4, "2025-06-09 10:00:00", None), contact(6, 1, None),
    contact(7, 99, "2025-06-03 10:00:00"), contact(8, 1, "2025-06-04 10:00:00", kind=2), contact(9, 2, "2025-06-10 10:00:00", by=None),
]


def tables(spark):
    return frame(spark, "contacts", CONTACTS + CONTACTS[:2]), frame(spark, "voter_base", VOTERS), frame(spark, "crm_codes", CODES)


def test_canvassers_get_each_contact_once_and_every_door(spark):
    found = crm.canvasser_productivity(*tables(spark)).collect()
    assert [(r.canvassed_by, r.attempts, r.successes, r.doors, r.active_days, r.success_rate) for r in found] == [
        # H1 and H2 on June 2, H4 on June 9.
        (7, 7, 5, 3, 4, 5 / 7)
    ]


def test_weeks_of_a_precinct(spark):
    contacts, voters, codes = tables(spark)
    found = crm.weekly_precinct_activity(contacts, voters, frame(spark, "precinct_xwalk", PRECINCTS), codes).collect()
    assert {(r.pctnum, r.week_start, r.contacts, r.successes, r.doors) for r in found} == {
        ("P1", dt.date(2025, 6, 2), 4, 3, 2), ("P1", dt.date(2025, 6, 9), 2, 1, 2), ("P2", dt.date(2025, 6, 9), 1, 0, 1)
    }


def test_history_of_a_household(spark):
    june = [dt.date(2025, 6, day) for day in range(1, 11)]
    assert {tuple(r) for r in crm.household_door_history(*tables(spark)).collect()} == {
        ("H1", 2, 4, 3, 2, june[1], june[9]), ("H2", 1, 2, 1, 1, june[1], june[1]), ("H4", 1, 1, 0, 0, june[8], june[8])
    }


def test_counties_add_up(spark):
    contacts, voters, codes = tables(spark)
    shapes = frame(spark, "precinct_geo", [("P1", "Yuma", 7, "POINT (0 0)")] * 2)
    found = crm.county_rollup(contacts, voters, frame(spark, "precinct_xwalk", PRECINCTS), codes, shapes).collect()
    # All contact rows count here, once for every pair of voter and precinct row.
    p1 = 2 * (3 * 4 + 1 + 1) + 1
    assert {(r.level, r.county, r.pctnum): r.attempts for r in found} == {
        ("precinct", "Yuma", "P1"): p1, ("precinct", None, "P2"): 1, ("county", "Yuma", None): p1, ("county", None, None): 1,
        ("all", None, None): p1 + 1,
    }


def test_days_tried_before_a_conversation(spark):
    rows = [
        (1, D("2025-06-01"), "Not Home"), (1, D("2025-06-01"), "Refused"), (1, D("2025-06-03"), "Canvassed"), (1, D("2025-06-03"), None),
        (1, D("2025-06-05"), "Canvassed"), (2, D("2025-06-01"), "Not Home"), (3, D("2025-06-02"), "Canvassed"), (3, None, "Canvassed"),
    ]
    found = history.attempts_to_first_success(frame(spark, "canvass_results", rows)).collect()
    assert {tuple(r) for r in found} == {(1, D("2025-06-03"), 1), (3, D("2025-06-02"), 0)}


def test_terms_are_found_once_a_note(spark):
    rows = [(1, 5, "Rent! rent, and AGUA", SYNCED)] * 2 + [(2, 5, "rental", SYNCED), (3, 5, None, SYNCED)]
    found = notes.notes_search(frame(spark, "notes", rows)).select("note_id", "term").collect()
    assert sorted(map(tuple, found)) == [(1, "agua"), (1, "rent")]
