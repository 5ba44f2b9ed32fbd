"""Linking CRM voters to voter-file people, who share no id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.operators.dimensions import CRM_CODES, VOTERFILE_CODES, crosswalk, small
from knockwise.plans.households import clean_text


def _named(people: DataFrame) -> DataFrame:
    """``people`` with cleaned names, without those who lack one."""
    names = {"first": clean_text("first_name"), "last": clean_text("last_name")}
    return people.withColumns(names).where("first != '' AND last != ''")


def _sightings(placed: DataFrame, who: str) -> DataFrame:
    """Per id, the sorted array of its different (first, last, pctnum)."""
    return placed.groupBy(who).agg(F.array_sort(F.collect_set(F.struct("first", "last", "pctnum"))).alias("seen_as"))


def _alike(sightings: DataFrame, who: str, size: str) -> DataFrame:
    """Ids seen under exactly the same names and precincts as one row: the lowest, and how many they are."""
    same = sightings.groupBy("seen_as").agg(F.min(who).alias(who), F.count(F.lit(1)).alias(size))
    return same.select(who, size, F.explode("seen_as").alias("seen"))


def link_crm_to_voter_file(
    voter_base: DataFrame, persons: DataFrame, registrations: DataFrame, precinct_xwalk: DataFrame
) -> DataFrame:
    """(crm_id, person_id, candidates): CRM voters with the one voter-file person of their name and precinct.

    Names are compared upper-cased and with single spaces.  Any of a person's
    names counts in any of their precincts.  ``candidates`` is the number of
    people who match; ``person_id`` is set only if there is one and no other
    CRM voter matches them.

    People who can't be told apart by name and precinct are matched as one
    row with a count, so a name that thousands share makes no more pairs than
    a rare one.
    """
    crm_codes, file_codes = (
        small(crosswalk(precinct_xwalk, system, mapped_only=True).distinct(), source=precinct_xwalk)
        for system in (CRM_CODES, VOTERFILE_CODES)
    )
    voters = _sightings(_named(voter_base).join(crm_codes, "precinct_code"), "crm_id")
    names = _named(persons).select("person_id", "first", "last").distinct()
    precincts = registrations.join(file_codes, "precinct_code").select("person_id", "pctnum").distinct()
    people = _sightings(names.join(precincts, "person_id"), "person_id")

    pairs = (
        _alike(voters, "crm_id", "voters")
        .join(_alike(people, "person_id", "people"), "seen")
        .select("crm_id", "voters", "person_id", "people")
        .distinct()
    )
    rivals = pairs.groupBy("person_id").agg(F.sum("voters").alias("rivals"))
    matched = (
        pairs.join(rivals, "person_id")
        .groupBy("crm_id")
        .agg(F.sum("people").alias("candidates"), F.min("person_id").alias("person_id"), F.max("rivals").alias("rivals"))
    )
    only = F.when((F.col("candidates") == 1) & (F.col("rivals") == 1), F.col("person_id"))
    found = matched.select(F.col("crm_id").alias("lowest"), only.alias("person_id"), "candidates")
    lowest = voters.groupBy("seen_as").agg(F.min("crm_id").alias("lowest"))
    linked = voters.join(lowest, "seen_as").join(found, "lowest").select("crm_id", "person_id", "candidates")
    return (
        voter_base.select("crm_id")
        .distinct()
        .join(linked, "crm_id", "left")
        .select("crm_id", "person_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))
    )
