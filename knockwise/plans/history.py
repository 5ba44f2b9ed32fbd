"""Per-voter contact histories and the reports derived from them.

Every report here first reduces canvass rows to one row per (person, day)
with map-side partial aggregation, so windows over a person's days hold
at most one row per calendar day, however many times a hot id repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwise.functions.labels import as_date, is_success
from knockwise.plans.households import address_key
from knockwise.plans.precincts import DEFAULT_CUTOFF, DEFAULT_STATE, person_precincts


def person_days(canvass_results: DataFrame) -> DataFrame:
    """(person_id, contact_date, rows, success) for rows with an id and a date."""
    return (
        canvass_results.where(F.col("person_id").isNotNull() & F.col("contact_date").isNotNull())
        .groupBy("person_id", "contact_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(F.coalesce(is_success("result"), F.lit(False))).alias("success"))
    )


def person_contact_history(canvass_results: DataFrame) -> DataFrame:
    """One profile row per person: attempts, successes, days, first and last date."""
    return (
        canvass_results.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(is_success("result")).alias("successes"),
            F.count_distinct("contact_date").alias("contact_days"),
            F.min("contact_date").alias("first_date"),
            F.max("contact_date").alias("last_date"),
        )
        .withColumn("ever_canvassed", F.col("successes") > 0)
    )


def repeat_visit_outcomes(canvass_results: DataFrame) -> DataFrame:
    """Success rate of the first, second, third... visit day to a person."""
    days = person_days(canvass_results)
    w = Window.partitionBy("person_id").orderBy("contact_date")
    numbered = days.withColumn("visit_number", F.row_number().over(w))
    return (
        numbered.groupBy("visit_number")
        .agg(F.count(F.lit(1)).alias("people"), F.count_if("success").alias("successes"))
        .withColumn("success_rate", F.col("successes") / F.col("people"))
    )


def attempts_to_first_success(canvass_results: DataFrame) -> DataFrame:
    """First conversation day of each reached person and the days tried before it."""
    first = F.min(F.when(F.col("success"), F.col("contact_date"))).over(Window.partitionBy("person_id"))
    return (
        person_days(canvass_results)
        .withColumn("first_success_date", first)
        .where("first_success_date IS NOT NULL")
        .groupBy("person_id", "first_success_date")
        .agg(F.count_if(F.col("contact_date") < F.col("first_success_date")).alias("prior_days"))
    )


def recontact_gaps(canvass_results: DataFrame) -> DataFrame:
    """How many adjacent visit-day pairs are separated by each number of days."""
    days = person_days(canvass_results)
    w = Window.partitionBy("person_id").orderBy("contact_date")
    gaps = days.select(F.date_diff("contact_date", F.lag("contact_date").over(w)).alias("gap_days"))
    return gaps.where(F.col("gap_days").isNotNull()).groupBy("gap_days").agg(F.count(F.lit(1)).alias("pairs"))


def daily_trend(canvass_results: DataFrame) -> DataFrame:
    """Daily attempts, successes and people, with the running total of successes.

    The running total is a window over the per-day result, one row per day.
    """
    daily = (
        canvass_results.where(F.col("contact_date").isNotNull())
        .groupBy("contact_date")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(is_success("result")).alias("successes"),
            F.count_distinct("person_id").alias("people"),
        )
    )
    # One row per calendar day reaches this window.
    w = Window.orderBy("contact_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_successes", F.sum("successes").over(w))


def in_state_members(registrations: DataFrame, precinct_xwalk: DataFrame, state: str) -> DataFrame:
    """Distinct (person_id, pctnum) of everyone registered in the state's mapped precincts."""
    return person_precincts(registrations, precinct_xwalk, state, mapped_only=True).distinct()


def registered_universe_coverage(
    registrations: DataFrame, precinct_xwalk: DataFrame, canvass_results: DataFrame, *, state: str = DEFAULT_STATE
) -> DataFrame:
    """Per precinct: registered people, people tried and people reached."""
    tried = (
        canvass_results.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.max(F.coalesce(is_success("result"), F.lit(False))).alias("reached"))
    )
    members = in_state_members(registrations, precinct_xwalk, state).join(tried, "person_id", "left")
    return (
        members.groupBy("pctnum")
        .agg(
            F.count(F.lit(1)).alias("registered"),
            F.count("reached").alias("attempted_people"),
            F.count_if("reached").alias("canvassed_people"),
        )
        .withColumn("coverage", F.col("attempted_people") / F.col("registered"))
    )


def uncontacted_targets(
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    person_attributes: DataFrame,
    canvass_results: DataFrame,
    *,
    state: str = DEFAULT_STATE,
    min_propensity: float = 60,
) -> DataFrame:
    """Likely voters registered in-state who have never been tried, per precinct."""
    scores = (
        person_attributes.where(F.col("propensity").isNotNull())
        .groupBy("person_id")
        .agg(F.max("propensity").alias("propensity"))
        .where(F.col("propensity") >= min_propensity)
    )
    tried = canvass_results.where(F.col("person_id").isNotNull()).select("person_id").distinct()
    targets = scores.join(tried, "person_id", "left_anti")
    return in_state_members(registrations, precinct_xwalk, state).join(targets, "person_id").select(
        "person_id", "pctnum", "propensity"
    )


def walk_list_rows(
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    person_attributes: DataFrame,
    canvass_results: DataFrame,
    persons: DataFrame,
    *,
    state: str = DEFAULT_STATE,
    min_propensity: float = 60,
) -> DataFrame:
    """Printable walk-list rows of never-tried likely voters, per precinct."""
    targets = uncontacted_targets(
        registrations, precinct_xwalk, person_attributes, canvass_results,
        state=state, min_propensity=min_propensity,
    )
    people = persons.select(
        "person_id", "first_name", "last_name", F.col("address_line1").alias("address"), "city",
        F.col("mail_zip").alias("zip"),
    )
    return (
        targets.join(people, "person_id")
        .select("pctnum", "person_id", "first_name", "last_name", "address", "city", "zip")
        .distinct()
    )


def target_coverage_by_phase(
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    person_attributes: DataFrame,
    canvass_results: DataFrame,
    *,
    state: str = DEFAULT_STATE,
    min_propensity: float = 60,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Likely-voter targets per precinct and when they were first reached.

    Targets are people mapped to the precinct through an in-state
    registration whose largest turnout score is at least ``min_propensity``.
    ``reached_pre`` counts targets with a 'Canvassed' row on or before the
    primary, ``reached_post`` those reached only after it, ``unreached`` the
    rest (undated conversations do not count as reached).
    """
    cut = F.lit(as_date(cutoff))
    scores = (
        person_attributes.where(F.col("propensity").isNotNull())
        .groupBy("person_id")
        .agg(F.max("propensity").alias("propensity"))
        .where(F.col("propensity") >= min_propensity)
        .select("person_id")
    )
    reached = (
        canvass_results.where(is_success("result") & F.col("contact_date").isNotNull())
        .groupBy("person_id")
        .agg(F.min("contact_date").alias("first_reached"))
    )
    targets = in_state_members(registrations, precinct_xwalk, state).join(scores, "person_id")
    placed = targets.join(reached, "person_id", "left")
    return placed.groupBy("pctnum").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(F.col("first_reached") <= cut).alias("reached_pre"),
        F.count_if(F.col("first_reached") > cut).alias("reached_post"),
        F.count_if(F.col("first_reached").isNull()).alias("unreached"),
    )


def turf_completion(
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    persons: DataFrame,
    canvass_results: DataFrame,
    *,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Per precinct, how many registered households were knocked and reached.

    A household is a normalised (street line, city) pair of the voter file;
    people without one are left out.  A household is knocked when any of its
    in-state registrants has a canvass row, and reached when one has a
    'Canvassed' row.  Visits are reduced per person before any join.
    """
    tried = (
        canvass_results.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.max(F.coalesce(is_success("result"), F.lit(False))).alias("reached"))
    )
    homes = persons.select("person_id", address_key().alias("home")).where(F.col("home").isNotNull()).distinct()
    per_home = (
        in_state_members(registrations, precinct_xwalk, state)
        .join(homes, "person_id")
        .join(tried, "person_id", "left")
        .groupBy("pctnum", "home")
        .agg(F.count("reached").alias("tried"), F.max("reached").alias("reached"))
    )
    return per_home.groupBy("pctnum").agg(
        F.count(F.lit(1)).alias("households"),
        F.count_if(F.col("tried") > 0).alias("knocked"),
        F.count_if("reached").alias("reached"),
    ).select(
        "pctnum", "households", "knocked", "reached",
        (F.col("knocked") / F.col("households")).alias("knocked_share"),
        (F.col("reached") / F.col("households")).alias("reached_share"),
    )
