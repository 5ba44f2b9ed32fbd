"""Field experiments: who is canvassed and who is left alone for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.operators.numbering import number_rows
from knockwise.plans.history import in_state_members
from knockwise.plans.households import household_components
from knockwise.plans.precincts import DEFAULT_STATE


def assign_field_experiment(
    persons: DataFrame,
    phones: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    *,
    seed: int,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """(person_id, household_id, pctnum, arm): half of each precinct's households to ``canvass``, half to ``control``.

    People who share an address or phone, over any number of hops, are one
    household and get one arm.  It counts in the first of its members'
    precincts by name; households without an in-state precinct are left out.
    The households of a precinct are put in a random order that depends on
    ``seed`` and their ids alone, and get the arms in turn.  A coin per
    precinct says which arm begins, and so which gets the odd household.
    """
    members = household_components(persons, phones).select("person_id", F.col("component_id").alias("household_id"))
    households = (
        members.join(in_state_members(registrations, precinct_xwalk, state), "person_id")
        .groupBy("household_id")
        .agg(F.min("pctnum").alias("pctnum"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "household_id"))
    )
    coin = F.pmod(F.xxhash64(F.lit(seed), "pctnum"), F.lit(2))
    arm = F.when((F.col("nth") + coin) % 2 == 0, "canvass").otherwise("control")
    drawn = number_rows(households, "pctnum", ["draw", "household_id"]).select("household_id", "pctnum", arm.alias("arm"))
    return members.join(drawn, "household_id").select("person_id", "household_id", "pctnum", "arm")
