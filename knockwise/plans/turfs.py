"""Walkable turfs: the doors still worth a visit, cut into runs along the streets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.functions.labels import is_success
from knockwise.operators.numbering import number_rows
from knockwise.plans.history import in_state_members
from knockwise.plans.households import clean_text
from knockwise.plans.precincts import DEFAULT_STATE


def target_doors(
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    person_attributes: DataFrame,
    canvass_results: DataFrame,
    persons: DataFrame,
    *,
    state: str = DEFAULT_STATE,
    min_propensity: float = 60,
) -> DataFrame:
    """(pctnum, city, address, targets): doors of likely voters never reached in conversation.

    A door is a cleaned (city, street line) pair of an in-state address;
    people without one have no door.
    """
    likely = (
        person_attributes.groupBy("person_id")
        .agg(F.max("propensity").alias("propensity"))
        .where(F.col("propensity") >= min_propensity)
        .select("person_id")
    )
    reached = canvass_results.where(is_success("result")).select("person_id").distinct()
    homes = persons.where(F.col("state") == state).select(
        "person_id", clean_text("city").alias("city"), clean_text("address_line1").alias("address")
    )
    return (
        in_state_members(registrations, precinct_xwalk, state)
        .join(likely.join(reached, "person_id", "left_anti"), "person_id")
        .join(homes.where("city != '' AND address != ''").distinct(), "person_id")
        .groupBy("pctnum", "city", "address")
        .agg(F.count(F.lit(1)).alias("targets"))
    )


def cut_turfs(*tables: DataFrame, turf_size: int = 25, **params) -> DataFrame:
    """Each precinct's target doors in street order, ``turf_size`` to a turf.

    Doors follow city, street, house number (0 without one) and address.
    ``turf`` and ``stop``, the door's place in its turf, count from 1; a
    precinct's last turf takes what remains.  Takes the tables and parameters
    of :func:`target_doors`.
    """
    if turf_size < 1:
        raise ValueError("a turf needs at least one door")
    number = F.regexp_extract("address", r"^\d+", 0)
    doors = target_doors(*tables, **params).select(
        "*",
        F.trim(F.substring("address", F.length(number) + 1, F.length("address"))).alias("street"),
        F.coalesce(number.try_cast("decimal(38,0)"), F.lit(0)).alias("number"),
    )
    walked = number_rows(doors, "pctnum", ["city", "street", "number", "address"])
    place = F.col("nth") - 1
    return walked.select(
        "pctnum",
        (F.floor(place / turf_size) + 1).cast("int").alias("turf"),
        (place % turf_size + 1).cast("int").alias("stop"),
        "city",
        "address",
        "targets",
    )
