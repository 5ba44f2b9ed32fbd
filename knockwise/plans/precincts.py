"""Precinct map layers from the voter-file canvass results.

A canvass row reaches a precinct through the person's in-state voter
registrations and the vendor-code crosswalk.  Every registration row of the
person counts (two in-state registrations count a visit twice) and a code
missing from the crosswalk leaves the precinct NULL.

Plan shape: canvass rows are first reduced to one row per (person, day)
with their attempt and success counts, so a person visited hundreds of
times, or a hot id holding a large share of the table, is collapsed by the
map-side partial aggregate before anything is shuffled.  The reduced rows
are joined to the person's precincts (registrations shuffled on person_id,
crosswalk broadcast), then to the person's registration addresses, and one
two-level aggregate yields attempts, successes and distinct doors together,
so the fact table is scanned once per report and distinct counts need no
row-copying Expand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwise.functions.labels import is_success, phase_tag
from knockwise.operators.dimensions import VOTERFILE_CODES, crosswalk, small

# Default campaign parameters: the state whose registrations place a voter,
# and the primary date splitting pre- from post-primary activity.
DEFAULT_STATE = "AZ"
DEFAULT_CUTOFF = dt.date(2025, 7, 15)
KEYS = ["pctnum", "contact_date"]


def visits_by_person_day(canvass_results: DataFrame) -> DataFrame:
    """(person_id, contact_date, attempted, canvassed) for rows with a person id."""
    return (
        canvass_results.where(F.col("person_id").isNotNull())
        .groupBy("person_id", "contact_date")
        .agg(
            F.count(F.lit(1)).alias("attempted"),
            F.count_if(is_success("result")).alias("canvassed"),
        )
    )


def person_precincts(
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    state: str = DEFAULT_STATE,
    mapped_only: bool = False,
) -> DataFrame:
    """(person_id, pctnum) per in-state registration row and crosswalk match.

    Unmapped codes give a NULL pctnum unless ``mapped_only``.  Repeats are
    kept: they multiply the visits joined to them.
    """
    homes = registrations.where(F.col("state") == state).select("person_id", "precinct_code")
    xw = small(crosswalk(precinct_xwalk, VOTERFILE_CODES, mapped_only=mapped_only), source=precinct_xwalk)
    how = "inner" if mapped_only else "left"
    return homes.join(xw, "precinct_code", how).select("person_id", "pctnum")


def precinct_day_base(
    canvass_results: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    state: str = DEFAULT_STATE,
    mapped_only: bool = False,
) -> DataFrame:
    """Per-person daily visit counts placed in every in-state precinct of the person."""
    return visits_by_person_day(canvass_results).join(
        person_precincts(registrations, precinct_xwalk, state, mapped_only), "person_id"
    )


def _counts(base: DataFrame, keys: list[str]) -> DataFrame:
    return base.groupBy(*keys).agg(
        F.sum("attempted").alias("attempted"), F.sum("canvassed").alias("canvassed")
    )


def _person_addresses(persons: DataFrame) -> DataFrame:
    """(person_id, address, first): distinct non-NULL registration addresses per person.

    ``first`` marks the smallest address of the person, so exactly one joined
    row per person carries the visit counts while every row contributes a
    door.  Both steps are grouped aggregates with map-side partial results,
    so a person id repeated across a large share of the table is reduced
    before any shuffle instead of being sorted in one task.
    """
    pairs = (
        persons.where(F.col("address_line1").isNotNull())
        .select("person_id", F.col("address_line1").alias("address"))
        .distinct()
    )
    firsts = pairs.groupBy("person_id").agg(F.min("address").alias("__first"))
    return pairs.join(firsts, "person_id").select(
        "person_id", "address", (F.col("address") == F.col("__first")).alias("first")
    )


def door_counts(base: DataFrame, persons: DataFrame, keys: list[str]) -> DataFrame:
    """Attempts, successes and ``reached`` per group and address, NULL included.

    Each base row is joined to every address of its person (or kept once
    with a NULL address).  Counts are taken from the first address row only.
    """
    rows = base.join(_person_addresses(persons), "person_id", "left")
    first = F.coalesce(F.col("first"), F.lit(True))
    return rows.groupBy(*keys, "address").agg(
        F.sum(F.when(first, F.col("attempted"))).alias("attempted"),
        F.sum(F.when(first, F.col("canvassed"))).alias("canvassed"),
        F.max(F.col("canvassed") > 0).alias("reached"),
    )


def door_totals(doors: DataFrame, keys: list[str]) -> DataFrame:
    """Attempts, successes and distinct doors per group, from one row per address."""
    zero = F.lit(0).cast("long")
    return doors.groupBy(*keys).agg(
        F.coalesce(F.sum("attempted"), zero).alias("attempted"),
        F.coalesce(F.sum("canvassed"), zero).alias("canvassed"),
        F.count("address").alias("doors_attempted"),
        F.count(F.when(F.col("reached"), F.col("address"))).alias("doors_canvassed"),
    )


def _funnel(base: DataFrame, persons: DataFrame, keys: list[str]) -> DataFrame:
    """Attempts, successes and distinct doors per group in one pass over ``base``."""
    return door_totals(door_counts(base, persons, keys), keys)


def precinct_funnel(
    canvass_results: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    persons: DataFrame,
    *,
    state: str = DEFAULT_STATE,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Complete funnel per (pctnum, contact_date), NULL keys included as values.

    Returns pctnum, contact_date, campaign_phase, attempted, canvassed,
    doors_attempted, doors_canvassed.  Groups without a success are kept and
    door counts are 0 where no address is known.
    """
    base = precinct_day_base(canvass_results, registrations, precinct_xwalk, state)
    return _funnel(base, persons, KEYS).select(
        "pctnum",
        "contact_date",
        phase_tag("contact_date", cutoff).alias("campaign_phase"),
        "attempted",
        "canvassed",
        "doors_attempted",
        "doors_canvassed",
    )


def precinct_activity_daily(
    canvass_results: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    persons: DataFrame,
    precinct_geo: DataFrame,
    *,
    state: str = DEFAULT_STATE,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Map layer per precinct and day, anchored on days with a success.

    Groups with NULL precinct or day keep their success count but have NULL
    attempt and door counts, because the metrics line up on equal keys and
    NULL equals nothing.  Each matching geometry row gives one output row.
    """
    base = precinct_day_base(canvass_results, registrations, precinct_xwalk, state)
    return map_layer(_funnel(base, persons, KEYS), precinct_geo, cutoff=cutoff)


def map_layer(funnel: DataFrame, precinct_geo: DataFrame, *, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """The map layer of precinct-day totals: groups with a success, their phase and geometry."""
    known = F.col("pctnum").isNotNull() & F.col("contact_date").isNotNull()
    layer = funnel.where(F.col("canvassed") >= 1).select(
        "pctnum",
        "contact_date",
        "canvassed",
        F.when(known, F.col("attempted")).alias("attempted"),
        F.when(known, F.col("doors_attempted")).alias("doors_attempted"),
        F.when(known, F.col("doors_canvassed")).alias("doors_canvassed"),
        phase_tag("contact_date", cutoff).alias("campaign_phase"),
    )
    geo = small(precinct_geo.select("pctnum", "county", "geometry"), source=precinct_geo)
    return layer.join(geo, "pctnum", "left").select(
        "pctnum", "contact_date", "canvassed", "attempted", "doors_attempted",
        "doors_canvassed", "campaign_phase", "county", "geometry",
    )


def precinct_activity(*tables: DataFrame, **params) -> DataFrame:
    """Map layer of attempts, successes and doors per precinct-day, day not returned.

    Rows that look identical belong to different days and are kept.
    """
    return precinct_activity_daily(*tables, **params).drop("contact_date")


def _district_layer(
    canvass_results: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    precinct_geo: DataFrame,
    geo_filter,
    state: str,
    cutoff: dt.date | str,
) -> DataFrame:
    base = precinct_day_base(canvass_results, registrations, precinct_xwalk, state)
    counts = (
        _counts(base, KEYS)
        .where((F.col("canvassed") >= 1) & F.col("pctnum").isNotNull())
        .select(
            "pctnum",
            "canvassed",
            F.when(F.col("contact_date").isNotNull(), F.col("attempted")).alias("attempted"),
            phase_tag("contact_date", cutoff).alias("campaign_phase"),
        )
    )
    geo = small(precinct_geo.where(geo_filter).select("pctnum", "district", "county", "geometry"), source=precinct_geo)
    return counts.join(geo, "pctnum")


def district_activity(
    canvass_results: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    precinct_geo: DataFrame,
    *,
    state: str = DEFAULT_STATE,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
    district: int = 7,
) -> DataFrame:
    """Attempts and successes per precinct-day for the precincts of one district."""
    return _district_layer(
        canvass_results, registrations, precinct_xwalk, precinct_geo,
        F.col("district") == district, state, cutoff,
    ).select("pctnum", "canvassed", "attempted", "campaign_phase", "county", "geometry")


def activity_all_districts(
    canvass_results: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    precinct_geo: DataFrame,
    *,
    state: str = DEFAULT_STATE,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """The district layer for every district at once, labelled by district."""
    return _district_layer(
        canvass_results, registrations, precinct_xwalk, precinct_geo,
        F.col("district").isNotNull(), state, cutoff,
    ).select("district", "pctnum", "canvassed", "attempted", "campaign_phase", "county", "geometry")


def phase_comparison(
    canvass_results: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    *,
    state: str = DEFAULT_STATE,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Attempts and successes per precinct before and after the cutoff, side by side."""
    base = precinct_day_base(canvass_results, registrations, precinct_xwalk, state)
    cut = F.lit(cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(cutoff))
    d = F.col("contact_date")
    zero = F.lit(0).cast("long")

    def total(cond, metric):
        return F.coalesce(F.sum(F.when(cond, F.col(metric))), zero)

    return base.groupBy("pctnum").agg(
        total(d <= cut, "attempted").alias("pre_attempted"),
        total(d <= cut, "canvassed").alias("pre_canvassed"),
        total(d > cut, "attempted").alias("post_attempted"),
        total(d > cut, "canvassed").alias("post_canvassed"),
        total(d.isNull(), "attempted").alias("undated_rows"),
    )


def cumulative_precinct_attempts(
    canvass_results: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    *,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Daily and running attempt and success totals per mapped precinct.

    The running sum is a window over one precinct's days, after the daily
    aggregate, so each window partition holds at most one row per calendar day.
    """
    base = precinct_day_base(canvass_results, registrations, precinct_xwalk, state, mapped_only=True)
    daily = _counts(base.where(F.col("contact_date").isNotNull()), KEYS)
    w = Window.partitionBy("pctnum").orderBy("contact_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "pctnum", "contact_date", "attempted", "canvassed",
        F.sum("attempted").over(w).alias("cum_attempted"),
        F.sum("canvassed").over(w).alias("cum_canvassed"),
    )


def county_activity_daily(
    canvass_results: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    persons: DataFrame,
    precinct_geo: DataFrame,
    *,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Attempts, conversations and distinct doors per county and day.

    Canvass rows are placed like the precinct map layer (every in-state
    registration, mapped precincts only), then each precinct's county is
    looked up among the distinct (pctnum, county) pairs of the geometry
    table.  Rows without a county or a day are left out.  Doors are distinct
    registration addresses per county and day, so an address reached from
    two precincts of one county counts once.
    """
    counties = small(precinct_geo.select("pctnum", "county").distinct(), source=precinct_geo)
    base = (
        precinct_day_base(canvass_results, registrations, precinct_xwalk, state, mapped_only=True)
        .where(F.col("contact_date").isNotNull())
        .join(counties, "pctnum")
    )
    return _funnel(base, persons, ["county", "contact_date"]).select(
        "county", "contact_date", "attempted", "canvassed", "doors_attempted", "doors_canvassed"
    )
