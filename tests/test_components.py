"""Household components against a brute-force union-find."""

import os
import re
from collections import Counter

from pyspark.sql.classic.dataframe import DataFrame

from knockwise.operators.components import linked_components
from knockwise.plans.households import household_components
from knockwise.sources.tables import read_table
from tests.conftest import data_root
from tests.frames import frame


def _brute(persons, phones):
    pop = {p[0] for p in persons}
    parent = {p: p for p in pop}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(s):
        return re.sub(r"\s+", " ", s).strip().upper() if s is not None else None

    keys = {}
    for p, a, c in persons:
        a, c = norm(a), norm(c)
        if a and c:
            keys.setdefault(("A", a, c), []).append(p)
    for p, cell, land in phones:
        if p in pop:
            for n in (cell, land):
                digits = re.sub(r"\D", "", n or "")
                if len(digits) >= 10:
                    keys.setdefault(("P", digits), []).append(p)
    for members in keys.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {p: find(p) for p in pop}
    sizes = Counter(roots.values())
    return {p: (roots[p], sizes[roots[p]]) for p in pop}


def test_small_chain_with_odd_rows(spark):
    # Invented people, addresses and phone numbers.
    people = [
        (1, None, None, "1 Oak St", None, "Tucson", "AZ", None),
        (2, None, None, " 1  OAK st ", None, "TUCSON", "AZ", None),
        (3, None, None, "9 Elm", None, "Yuma", "AZ", None),
        (4, None, None, None, None, "Yuma", "AZ", None),
        (5, None, None, "", None, "", "AZ", None),
        (6, None, None, "5 Ash", None, None, "AZ", None),
        (6, None, None, "5 Ash", None, None, "AZ", None),
    ]
    numbers = [(2, "(520) 555-0101", None), (3, "5205550101", ""), (4, None, "555-0101"), (5, "", None),
               (9, "5205550101", None), (6, None, "602.555.0199"), (4, "+1 602 555 0199", None)]
    persons = frame(spark, "persons", people)
    phones = frame(spark, "phones", numbers)
    got = {r.person_id: (r.component_id, r.component_size) for r in household_components(persons, phones).collect()}
    want = _brute([(p[0], p[3], p[5]) for p in people], [(p[0], p[1], p[2]) for p in numbers])
    assert got == want
    assert got[1] == (1, 3) and got[5] == (5, 1)


def test_matches_brute_force_on_tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    persons = read_table(spark, folder, "persons")
    phones = read_table(spark, folder, "phones")
    got = {r.person_id: (r.component_id, r.component_size) for r in household_components(persons, phones).collect()}
    want = _brute(
        [tuple(r) for r in persons.select("person_id", "address_line1", "city").collect()],
        [tuple(r) for r in phones.select("person_id", "cell_phone", "land_phone").collect()],
    )
    assert got == want


def test_long_chains_settle_in_few_rounds(spark, monkeypatch):
    # A chain 1 - 300 - 299 - ... - 2: the smallest id is 299 links away from the last.
    chain = [1, *range(300, 1, -1)]
    links = [*zip(chain, chain[1:]), (400, 401), (401, 400), (7, 7), (None, 3)]
    rounds = []
    whole = DataFrame.checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda self: rounds.append(1) or whole(self))
    found = linked_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys(range(1, 301), 1) | {400: 400, 401: 400}
    assert len(rounds) <= 20


def test_no_links(spark):
    assert linked_components(spark.createDataFrame([], "a long, b long")).count() == 0
