"""A hand-worked map-layer example covering every NULL and fan-out rule."""

from knockwise.plans import precincts
from tests.frames import D, frame


def _tables(spark):
    # Invented people, addresses and precincts.
    xwalk = frame(spark, "precinct_xwalk", [("a", "P1", "voterfile"), ("b", "P2", "voterfile"), ("a", "Q9", "crm")])
    geo = frame(spark, "precinct_geo", [("P1", "North", 7, "g1"), ("P2", "South", 7, "g2")])
    regs = frame(spark, "registrations", [
        (1, "AZ", "a"), (1, "NM", "b"), (2, "AZ", "a"), (3, "AZ", "a"), (4, "AZ", "b"), (5, "AZ", "z"), (6, "AZ", "a"),
    ])
    persons = frame(spark, "persons", [
        (1, None, None, "1 Oak", None, None, "AZ", None),
        (2, None, None, "1 Oak", None, None, "AZ", None),
        (3, None, None, "2 Oak", None, None, "AZ", None),
        (3, None, None, "9 Elm", None, None, "AZ", None),
        (4, None, None, "4 Pine", None, None, "AZ", None),
        (5, None, None, "5 Ash", None, None, "AZ", None),
        (6, None, None, None, None, None, "AZ", None),
    ])
    canvass = frame(spark, "canvass_results", [
        (1, D("2025-07-15"), "Canvassed"), (2, D("2025-07-15"), "Canvassed"), (3, D("2025-07-15"), "Not Home"),
        (6, D("2025-07-15"), None), (3, D("2025-07-16"), "Canvassed"), (6, D("2025-07-17"), "Canvassed"),
        (6, D("2025-07-18"), "Canvassed"), (4, D("2025-07-15"), "Not Home"), (5, D("2025-07-15"), "Canvassed"),
        (1, None, "Canvassed"), (7, D("2025-07-15"), "Canvassed"), (None, D("2025-07-15"), "Canvassed"),
    ])
    return canvass, regs, xwalk, persons, geo


def test_worked_example(spark):
    canvass, regs, xwalk, persons, geo = _tables(spark)
    out = precincts.precinct_activity(canvass, regs, xwalk, persons, geo, state="AZ", cutoff="2025-07-15")
    assert out.columns == [
        "pctnum", "canvassed", "attempted", "doors_attempted", "doors_canvassed", "campaign_phase", "county", "geometry",
    ]
    got = sorted(map(tuple, out.collect()), key=repr)
    want = sorted([
        ("P1", 2, 4, 3, 1, "pre-primary", "North", "g1"),
        ("P1", 1, 1, 2, 2, "post-primary", "North", "g1"),
        ("P1", 1, 1, 0, 0, "post-primary", "North", "g1"),
        ("P1", 1, 1, 0, 0, "post-primary", "North", "g1"),
        (None, 1, None, None, None, "pre-primary", None, None),
        ("P1", 1, None, None, None, None, "North", "g1"),
    ], key=repr)
    assert got == want


def test_funnel_laws(spark):
    canvass, regs, xwalk, persons, geo = _tables(spark)
    out = precincts.precinct_funnel(canvass, regs, xwalk, persons).collect()
    assert all(r.canvassed <= r.attempted and r.doors_canvassed <= r.doors_attempted for r in out)
    # Base rows: every canvass row of a person with an in-state registration.
    assert sum(r.attempted for r in out) == 10
    p2 = [r for r in out if r.pctnum == "P2"]
    assert [(r.attempted, r.canvassed, r.doors_attempted) for r in p2] == [(1, 0, 1)]


def test_district_layer_drops_unknown_precincts(spark):
    canvass, regs, xwalk, persons, geo = _tables(spark)
    out = precincts.district_activity(canvass, regs, xwalk, geo, district=7).collect()
    assert {r.pctnum for r in out} == {"P1"}
    assert sorted(((r.canvassed, r.attempted) for r in out), key=repr) == sorted([(2, 4), (1, 1), (1, 1), (1, 1), (1, None)], key=repr)


def test_empty_fact_keeps_schema(spark):
    canvass, regs, xwalk, persons, geo = _tables(spark)
    out = precincts.precinct_activity(canvass.limit(0), regs, xwalk, persons, geo)
    assert out.count() == 0 and len(out.columns) == 8
