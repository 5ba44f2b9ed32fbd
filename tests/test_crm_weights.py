"""Dictionary fan-out and scope rules of the CRM walk reports."""

from knockwise.plans import crm
from tests.frames import TS, frame


def _tables(spark, extra_canvassed_row=False):
    # Invented contacts, voters and notes.
    contacts = frame(spark, "contacts", [
        (1, 100, TS("2025-03-01 10:00:00"), 1, 14, 7, TS("2025-03-01 11:00:00")),
        (2, 100, TS("2025-03-01 11:00:00"), 1, 1, 7, TS("2025-03-01 12:00:00")),
        (3, 101, TS("2025-03-02 10:00:00"), 1, 14, 7, TS("2025-03-02 11:00:00")),
        (4, 102, TS("2025-03-02 10:00:00"), 1, 14, None, TS("2025-03-02 11:00:00")),
        (5, 101, TS("2025-01-01 23:00:00"), 1, 14, 7, TS("2025-01-02 11:00:00")),
        (6, 103, TS("2025-03-02 10:00:00"), 2, 14, 7, TS("2025-03-02 11:00:00")),
        (7, 104, TS("2025-03-03 10:00:00"), 1, 1, 7, TS("2025-03-03 11:00:00")),
    ])
    base = frame(spark, "voter_base", [
        (100, "A", "B", "C", "H1", "c1"), (101, "D", "E", "F", "H1", "c1"), (102, "G", "H", "I", None, "c1"),
        (103, "J", "K", "L", "H3", "c1"), (104, "M", "N", "O", "H4", "c2"),
    ])
    xwalk = frame(spark, "precinct_xwalk", [("c1", "PM0001", "crm"), ("c2", "YU0002", "crm"), ("c1", "XX", "voterfile")])
    codes = [("contact_type", 1, "Walk"), ("contact_type", 2, "Phone"), ("result", 14, "Canvassed"), ("result", 1, "Not Home")]
    if extra_canvassed_row:
        codes.append(("result", 14, "Canvassed"))
    geo = frame(spark, "precinct_geo", [("PM0001", "Palo", 7, "g1"), ("YU0002", "Yuma", 7, "g2")])
    return contacts, base, xwalk, frame(spark, "crm_codes", codes), geo


def test_walk_totals_scope(spark):
    contacts, base, xwalk, codes, geo = _tables(spark)
    got = [tuple(r) for r in crm.walk_totals(contacts, base, xwalk, codes, geo).collect()]
    # Contact 4 has no canvasser, 5 is on the start day, 6 is a phone call,
    # and YU0002 has attempts but no conversation.
    assert got == [("g1", "PM0001", "Palo", 3, 2, 2)]


def test_repeated_result_row_doubles_contacts_only(spark):
    contacts, base, xwalk, codes, geo = _tables(spark, extra_canvassed_row=True)
    got = [tuple(r) for r in crm.walk_totals(contacts, base, xwalk, codes, geo).collect()]
    assert got == [("g1", "PM0001", "Palo", 3, 2, 4)]
    everything = {r.pctnum: (r.attempts, r.contacts, r.county) for r in crm.walk_totals_all(contacts, base, xwalk, codes, geo).collect()}
    assert everything == {"PM0001": (3, 4, "Palo"), "YU0002": (1, 0, "Yuma")}


def test_conversation_notes_pairs_every_note(spark):
    contacts, base, xwalk, codes, geo = _tables(spark)
    notes = frame(spark, "notes", [
        (1, 100, "first", TS("2024-01-01 00:00:00")), (2, 100, "second", TS("2026-01-01 00:00:00")),
        (2, 100, "second", TS("2026-01-01 00:00:00")),
    ])
    rows = crm.conversation_notes(contacts, base, xwalk, codes, notes).collect()
    assert sorted((r.crm_id, r.note_text) for r in rows if r.crm_id == 100) == [(100, "first"), (100, "second")]
    assert [r.note_text for r in rows if r.crm_id == 101] == [None]
