"""Voters linked by name, households drawn for an experiment, and conversations rated in notes."""

import random
from collections import Counter

from pyspark.sql import functions as F

from knockwise.operators.asof import latest_event
from knockwise.plans import experiments, linkage, notes
from knockwise.plans.households import household_components
from knockwise.sources.tables import Tables
from tests.frames import TS, frame


def test_latest_event_matches_a_plain_search(spark):
    """Over many bands, with ties, one very busy key and keys without events."""
    rng = random.Random(1)
    events = [(rng.choice([1, 1, 1, 2, 3, None]), rng.randrange(300), i) for i in range(600)]
    rows = [(rng.choice([1, 2, 3, 4]), rng.randrange(-20, 320), i) for i in range(300)]
    found = latest_event(
        spark.createDataFrame(rows, "k int, at long, row int"), spark.createDataFrame(events, "k int, at long, event int"),
        "k", "at", band=25,
    )
    got = {r.row: r.latest.event if r.latest else None for r in found.collect()}
    assert len(got) == len(rows)
    for k, at, row in rows:
        assert got[row] == max(((t, e) for key, t, e in events if key == k and t <= at), default=(0, None))[1]


def test_ratings_are_read_from_whole_notes(spark):
    # Invented notes, each with what should be read from it.
    cases = {
        "Scale 3 to 7": (3, 7), "went from 10\n to  0 ON the scale.": (10, 0), "scale 3 to 7, then scale 4 to 4!": (4, 4),
        "from 1 to 2 on the scale 5 to 6": (5, 6), "x" * 30_000 + " scale 0 to 10 " + "y " * 9_000: (0, 10),
        "upscale 3 to 7": None, "scale 3 to 11": None, "scale 03 to 7": None, "scale 3 to 7th": None, "éscale 3 to 7": None,
        "from 3 to 7": None, "scale 3to 7": None, "": None, None: None, "scale 1 to 2; scale 3 to 12": (1, 2),
    }
    rows = [(i, 1, text, TS("2025-06-01 10:00:00")) for i, text in enumerate(cases)]
    found = {r.note_id: (r.before, r.after) for r in notes.note_ratings(frame(spark, "notes", rows * 2)).collect()}
    assert found == {i: want for i, want in enumerate(cases.values()) if want}


def test_ratings_go_to_the_conversation_before(spark):
    # Invented contacts and notes: voter 1 talks to canvasser 7, then 8; voter 2 was only called or not home.
    later = TS("2025-09-01 00:00:00")
    contacts = [
        (1, 1, TS("2025-06-01 10:00:00"), 1, 14, 7, later), (2, 1, TS("2025-06-20 10:00:00"), 1, 14, 9, TS("2025-08-01 00:00:00")),
        (2, 1, TS("2025-06-20 10:00:00"), 1, 14, 8, later), (3, 1, TS("2025-06-21 10:00:00"), 1, 14, None, later),
        (4, 2, TS("2025-06-01 10:00:00"), 2, 14, 7, later), (5, 2, TS("2025-06-01 10:00:00"), 1, 15, 7, later),
    ]
    codes = [("contact_type", 1, "Walk"), ("contact_type", 2, "Phone"), ("result", 14, "Canvassed"), ("result", 15, "Not Home")]
    written = [
        (1, 1, "scale 2 to 6", TS("2025-06-01 09:59:59")), (2, 1, "scale 2 to 6", TS("2025-06-01 10:00:00")),
        (3, 1, "scale 5 to 4", TS("2025-06-19 10:00:00")), (4, 1, "scale 5 to 5", TS("2025-07-19 10:00:00")),
        (5, 2, "scale 5 to 9", TS("2025-07-19 10:00:00")), (6, None, "scale 5 to 9", TS("2025-07-19 10:00:00")),
    ]
    found = notes.persuasion_by_canvasser(
        frame(spark, "notes", written + written[1:2]), frame(spark, "contacts", contacts), frame(spark, "crm_codes", codes)
    )
    assert {tuple(r) for r in found.collect()} == {(7, 2, 3.5, 5.0, 1, 1), (8, 1, 5.0, 5.0, 0, 0)}


def test_only_unmistakable_voters_are_linked(spark):
    # Invented voters.  Ana is alone, two Bos share a precinct, two CRM rows claim Cy, Di has no precinct.
    def voter(i, first, last, code="c1"):
        return (i, first, last, None, None, code)

    def person(i, first, last):
        return (i, first, last, None, None, None, "AZ", None)

    crm = [
        voter(1, " ana  maria", "Ruiz"), voter(1, "Ana Maria", "Ruiz"), voter(2, "Bo", "Li"), voter(3, "Cy", "Day"), voter(4, "CY", "Day"),
        voter(5, "Di", "Fox", None), voter(6, None, "Fox"), voter(7, "Ed", "Orr"), voter(7, "Ed", "Orr", "c2"),
    ]
    people = [
        person(11, "ANA MARIA", "RUIZ"), person(12, "BO", "LI"), person(13, "BO", "LI"), person(14, "CY", "DAY"), person(15, "DI", "FOX"),
        person(16, "ED", "ORR"), person(17, "Ed", "Orr"), person(17, "Edward", "Orr"),
    ]
    places = [(i, "AZ", "v1") for i in range(11, 17)] + [(17, "CA", "v2"), (11, "AZ", "v1")]
    codes = [("c1", "P1", "crm"), ("c2", "P2", "crm"), ("v1", "P1", "voterfile"), ("v2", "P2", "voterfile"), ("c1", None, "crm")]
    found = linkage.link_crm_to_voter_file(
        frame(spark, "voter_base", crm), frame(spark, "persons", people), frame(spark, "registrations", places),
        frame(spark, "precinct_xwalk", codes),
    )
    assert {r.crm_id: (r.person_id, r.candidates) for r in found.collect()} == {
        1: (11, 1), 2: (None, 2), 3: (None, 1), 4: (None, 1), 5: (None, 0), 6: (None, 0), 7: (None, 2)
    }


def test_households_are_split_in_half_by_chance(spark, data_dir):
    t = Tables(spark, data_dir)

    def draw(seed, turn=lambda df: df):
        found = experiments.assign_field_experiment(
            turn(t.persons), turn(t.phones), turn(t.registrations), t.precinct_xwalk, seed=seed
        )
        return {r.person_id: (r.household_id, r.pctnum, r.arm) for r in found.collect()}

    first = draw(1)
    assert first == draw(1, lambda df: df.orderBy(F.rand(3)))
    households = {}
    for household, pctnum, arm in first.values():
        assert households.setdefault(household, (pctnum, arm)) == (pctnum, arm)
    sizes = Counter(households.values())
    gaps = Counter(sizes[p, "canvass"] - sizes[p, "control"] for p in {p for p, _ in sizes})
    assert set(gaps) == {-1, 0, 1} and 0.5 < gaps[1] / gaps[-1] < 2
    members = household_components(t.persons, t.phones).where("component_size > 1").collect()
    assert all(first[r.person_id][0] == r.component_id for r in members if r.person_id in first)
    second = draw(2)
    assert second.keys() == first.keys()
    moved = {h for who, (h, _, arm) in first.items() if second[who][2] != arm}
    assert 0.4 < len(moved) / len(households) < 0.6
