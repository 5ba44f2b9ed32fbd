"""Reports over the CRM contact feed.

Scoped walk rows pair each contact row with every voter-base row of its
CRM id and every crosswalk row of that vendor precinct code.  Contacts are
reduced first, per (crm_id, day), to attempt and success counts that are
already weighted by the code dictionary: the dictionary holds a handful of
rows, is broadcast, and each repeated dictionary row counts as a separate
pairing.  Only the reduced rows reach the voter-base shuffle, so a CRM id
with a large share of all contacts costs one row per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwise.functions.labels import month_start, starts_with_any, week_start
from knockwise.operators.dimensions import (
    CANVASSED,
    CONTACT_TYPE,
    CRM_CODES,
    RESULT,
    WALK,
    code_names,
    code_weight,
    crosswalk,
    small,
    with_weight,
)
from knockwise.operators.spreading import join_spread
from knockwise.operators.versions import latest_versions

# Default scope of the CRM walk reports: contacts on days after the new year,
# in precincts whose canonical id starts with a county prefix (three
# counties on the map, two for the conversation notes).
DEFAULT_AFTER = dt.date(2025, 1, 1)
MAP_PREFIXES = ("YU", "PM", "CH")
NOTES_PREFIXES = ("YU", "PM")


def _date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def weighted_walks(
    contacts: DataFrame,
    crm_codes: DataFrame,
    *,
    after: dt.date | str | None = DEFAULT_AFTER,
    distinct_codes: bool = False,
    require_canvasser: bool = True,
) -> DataFrame:
    """Walk contact rows with their dictionary weights.

    Adds ``day``, ``walk_w`` (number of 'Walk' dictionary rows of the type,
    at least 1) and ``success_w`` (number of 'Canvassed' dictionary rows of
    the result, possibly 0).  With ``distinct_codes`` repeated dictionary
    rows count once.
    """
    c = contacts.withColumn("day", F.col("contacted_at").cast("date"))
    if after is not None:
        c = c.where(F.col("day") > F.lit(_date(after)))
    if require_canvasser:
        c = c.where(F.col("canvassed_by").isNotNull())
    c = with_weight(
        c, code_weight(crm_codes, CONTACT_TYPE, WALK, distinct_codes), "contact_type_id", "walk_w", source=crm_codes
    )
    return with_weight(
        c, code_weight(crm_codes, RESULT, CANVASSED, distinct_codes), "result_id", "success_w", how="left",
        source=crm_codes,
    )


def place_by_crm(
    rows: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    *,
    prefixes: Sequence[str] | None = MAP_PREFIXES,
    base_columns: Sequence[str] = ("household_id",),
) -> DataFrame:
    """Pair rows with every voter-base row of their crm_id and every mapped precinct."""
    vb = voter_base.select("crm_id", "precinct_code", *base_columns)
    xw = crosswalk(precinct_xwalk, CRM_CODES, mapped_only=True)
    if prefixes:
        xw = xw.where(starts_with_any("pctnum", prefixes))
    return rows.join(vb, "crm_id").join(small(xw, source=precinct_xwalk), "precinct_code").drop("precinct_code")


def walk_scope_daily(
    contacts: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    crm_codes: DataFrame,
    *,
    after: dt.date | str | None = DEFAULT_AFTER,
    prefixes: Sequence[str] | None = MAP_PREFIXES,
    distinct_codes: bool = False,
) -> DataFrame:
    """(crm_id, day, attempts, contacts, household_id, pctnum) for scoped walk rows.

    ``attempts`` and ``contacts`` are weighted pair counts, so summing them
    over any grouping gives the number of scoped rows and of scoped rows
    paired with a 'Canvassed' dictionary row.
    """
    walks = weighted_walks(contacts, crm_codes, after=after, distinct_codes=distinct_codes)
    reduced = walks.groupBy("crm_id", "day").agg(
        F.sum("walk_w").alias("attempts"),
        F.sum(F.col("walk_w") * F.col("success_w")).alias("contacts"),
    )
    return place_by_crm(reduced, voter_base, precinct_xwalk, prefixes=prefixes)


def _precinct_totals(scoped: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scoped.groupBy(*keys).agg(
        F.sum("attempts").alias("attempts"),
        F.count_distinct("household_id", "day").alias("doors"),
        F.sum("contacts").alias("contacts"),
    )


def walk_totals(
    contacts: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    crm_codes: DataFrame,
    precinct_geo: DataFrame,
    *,
    after: dt.date | str = DEFAULT_AFTER,
    prefixes: Sequence[str] = MAP_PREFIXES,
) -> DataFrame:
    """Walk attempts, distinct doors and conversations per precinct with geometry.

    Only precincts with at least one conversation and a geometry row appear;
    each geometry row of the precinct gives one output row.
    """
    scoped = walk_scope_daily(contacts, voter_base, precinct_xwalk, crm_codes, after=after, prefixes=prefixes)
    totals = _precinct_totals(scoped, ["pctnum"]).where(F.col("contacts") >= 1)
    geo = small(precinct_geo.select("pctnum", "county", "geometry"), source=precinct_geo)
    return totals.join(geo, "pctnum").select("geometry", "pctnum", "county", "attempts", "doors", "contacts")


def walk_totals_all(
    contacts: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    crm_codes: DataFrame,
    precinct_geo: DataFrame,
    *,
    after: dt.date | str = DEFAULT_AFTER,
    prefixes: Sequence[str] = MAP_PREFIXES,
) -> DataFrame:
    """Walk totals for every reached precinct, with or without success or geometry."""
    scoped = walk_scope_daily(contacts, voter_base, precinct_xwalk, crm_codes, after=after, prefixes=prefixes)
    totals = _precinct_totals(scoped, ["pctnum"])
    geo = small(precinct_geo.select("pctnum", "county", "geometry"), source=precinct_geo)
    return totals.join(geo, "pctnum", "left").select(
        "pctnum", "county", "geometry", "attempts", "doors", "contacts"
    )


def walk_totals_daily(
    contacts: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    crm_codes: DataFrame,
    *,
    after: dt.date | str = DEFAULT_AFTER,
    prefixes: Sequence[str] = MAP_PREFIXES,
) -> DataFrame:
    """Walk attempts, doors and conversations per precinct and day."""
    scoped = walk_scope_daily(contacts, voter_base, precinct_xwalk, crm_codes, after=after, prefixes=prefixes)
    return scoped.groupBy("pctnum", F.col("day").alias("contact_date")).agg(
        F.sum("attempts").alias("attempts"),
        F.count_distinct("household_id").alias("doors"),
        F.sum("contacts").alias("contacts"),
    )


def approx_doors_by_precinct(
    contacts: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    crm_codes: DataFrame,
    *,
    after: dt.date | str = DEFAULT_AFTER,
    prefixes: Sequence[str] = MAP_PREFIXES,
    rsd: float = 0.02,
) -> DataFrame:
    """HyperLogLog++ estimate of distinct (household, day) doors per precinct.

    The sketch is merged map-side, so the estimate needs no shuffle of
    distinct pairs; the set of precincts is exact.
    """
    scoped = walk_scope_daily(contacts, voter_base, precinct_xwalk, crm_codes, after=after, prefixes=prefixes)
    # One 64-bit value per (household, day) pair; NULL households are no door.
    door = F.when(F.col("household_id").isNotNull(), F.xxhash64("household_id", "day"))
    return scoped.groupBy("pctnum").agg(
        F.approx_count_distinct(door, rsd).cast("double").alias("doors_estimate")
    )


def conversation_notes(
    contacts: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    crm_codes: DataFrame,
    notes: DataFrame,
    *,
    after: dt.date | str = DEFAULT_AFTER,
    prefixes: Sequence[str] = NOTES_PREFIXES,
) -> DataFrame:
    """Distinct successful walk conversations with voter names and every note.

    Visits are reduced to distinct (day, crm_id, canvasser, name, city) and
    notes to distinct (crm_id, text) before the one-to-many note join.  Two
    distinct inputs joined on crm_id give distinct output rows, so the wide
    joined rows, which carry whole note texts, are never shuffled again.  The
    visits of a voter with very many are dealt over several tasks.
    """
    walks = weighted_walks(contacts, crm_codes, after=after).where(F.col("success_w") > 0)
    visits = walks.select(F.col("day").alias("contact_date"), "crm_id", "canvassed_by").distinct()
    named = place_by_crm(
        visits, voter_base, precinct_xwalk, prefixes=prefixes,
        base_columns=("first_name", "last_name", "city"),
    ).drop("pctnum").distinct()
    texts = notes.where(F.col("crm_id").isNotNull()).select("crm_id", "note_text").distinct()
    return join_spread(named, texts, ["crm_id"], "left").select(
        "contact_date", "crm_id", "first_name", "last_name", "city", "note_text", "canvassed_by"
    )


def county_rollup(
    contacts: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    crm_codes: DataFrame,
    precinct_geo: DataFrame,
    *,
    after: dt.date | str = DEFAULT_AFTER,
) -> DataFrame:
    """Walk attempts and conversations per precinct, per county and overall."""
    scoped = walk_scope_daily(
        contacts, voter_base, precinct_xwalk, crm_codes, after=after, prefixes=None, distinct_codes=True
    )
    per_precinct = scoped.groupBy("pctnum").agg(
        F.sum("attempts").alias("attempts"), F.sum("contacts").alias("contacts")
    )
    counties = small(precinct_geo.select("pctnum", "county").distinct(), source=precinct_geo)
    placed = per_precinct.join(counties, "pctnum", "left")
    rolled = placed.rollup("county", "pctnum").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("contacts").alias("contacts"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "precinct").when(F.col("gid") == 1, "county").otherwise("all")
    return rolled.select(level.alias("level"), "county", "pctnum", "attempts", "contacts")


def top_precincts_by_contacts(
    contacts: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    crm_codes: DataFrame,
    *,
    k: int = 10,
    after: dt.date | str = DEFAULT_AFTER,
) -> DataFrame:
    """The k precincts with the most successful walk conversations.

    Per-precinct totals are small; the top k are taken with a global order
    and limit on them, which Spark runs as a per-partition top-k.
    """
    scoped = walk_scope_daily(
        contacts, voter_base, precinct_xwalk, crm_codes, after=after, prefixes=None, distinct_codes=True
    )
    per_precinct = scoped.groupBy("pctnum").agg(F.sum("contacts").alias("contacts")).where(
        F.col("contacts") > 0
    )
    top = per_precinct.orderBy(F.desc("contacts"), F.asc("pctnum")).limit(k)
    w = Window.orderBy(F.desc("contacts"), F.asc("pctnum"))
    return top.select(F.row_number().over(w).alias("rank"), "pctnum", "contacts")


def current_walks(
    contacts: DataFrame, crm_codes: DataFrame, *, require_canvasser: bool = True, require_time: bool = True
) -> DataFrame:
    """Latest version of each contact, kept if it is a walk, with a 0/1 success flag."""
    current = latest_versions(contacts)
    if require_time:
        current = current.where(F.col("contacted_at").isNotNull())
    walks = weighted_walks(
        current, crm_codes, after=None, distinct_codes=True, require_canvasser=require_canvasser
    )
    return walks.withColumn("success", F.col("success_w") > 0).drop("walk_w", "success_w")


def _households(voters: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``household_id`` and ``counts``: the different households of each key.

    A key without a household keeps one row.  ``counts`` marks one row per key,
    so that sums over the others' copies are not doubled.
    """
    return (
        voters.groupBy(*keys)
        .agg(F.collect_set("household_id").alias("households"))
        .select(*keys, F.posexplode_outer("households").alias("place", "household_id"))
        .select(*keys, "household_id", (F.coalesce("place", F.lit(0)) == 0).alias("counts"))
    )


def _once(total: str) -> Column:
    return F.sum(F.when(F.coalesce("counts", F.lit(True)), F.col(total)).otherwise(0)).alias(total)


def canvasser_productivity(contacts: DataFrame, voter_base: DataFrame, crm_codes: DataFrame) -> DataFrame:
    """Walk attempts, successes, doors, active days and success rate per canvasser."""
    walks = current_walks(contacts, crm_codes, require_time=False)
    visits = walks.groupBy("canvassed_by", "crm_id", "day").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("success").alias("successes")
    )
    doors = (
        visits.join(_households(voter_base, "crm_id"), "crm_id", "left")
        .groupBy("canvassed_by", "day", "household_id")
        .agg(_once("attempts"), _once("successes"))
    )
    totals = doors.groupBy("canvassed_by").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("successes").alias("successes"),
        F.count_if(F.col("day").isNotNull() & F.col("household_id").isNotNull()).alias("doors"),
        F.count_distinct("day").alias("active_days"),
    )
    return totals.withColumn("success_rate", F.col("successes") / F.col("attempts"))


def canvasser_daily(contacts: DataFrame, crm_codes: DataFrame) -> DataFrame:
    """Walk attempts, successes and first/last contact time per canvasser and day."""
    walks = current_walks(contacts, crm_codes)
    out = walks.groupBy("canvassed_by", F.col("day").alias("contact_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("success").alias("successes"),
        F.min("contacted_at").alias("first_contact_at"),
        F.max("contacted_at").alias("last_contact_at"),
    )
    span = F.timestamp_diff("MICROSECOND", F.col("first_contact_at"), F.col("last_contact_at")) / F.lit(
        3_600_000_000.0
    )
    return out.withColumn("span_hours", span)


def success_rate_by_hour(contacts: DataFrame, crm_codes: DataFrame) -> DataFrame:
    """Walk success rate per weekday (1 = Monday) and hour, date-only entries excluded."""
    walks = current_walks(contacts, crm_codes, require_canvasser=False).where(
        F.col("contacted_at") != F.col("day").cast("timestamp_ntz")
    )
    weekday = ((F.dayofweek("contacted_at") + 5) % 7 + 1).alias("weekday")
    out = walks.groupBy(weekday, F.hour("contacted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("success").alias("successes")
    )
    return out.withColumn("success_rate", F.col("successes") / F.col("attempts"))


def contact_type_mix(contacts: DataFrame, crm_codes: DataFrame) -> DataFrame:
    """Weekly contact volume and successes per contact channel."""
    current = latest_versions(contacts).where(F.col("contacted_at").isNotNull())
    types = small(code_names(crm_codes, CONTACT_TYPE), source=crm_codes).withColumnRenamed("code_name", "contact_type")
    success = code_weight(crm_codes, RESULT, CANVASSED, distinct=True)
    rows = current.join(types, current["contact_type_id"] == types["code_id"], "left").drop("code_id")
    rows = with_weight(rows, success, "result_id", "success_w", how="left", source=crm_codes)
    return rows.groupBy(week_start("contacted_at").alias("week_start"), "contact_type").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("success_w") > 0).alias("successes")
    )


def weekly_precinct_activity(
    contacts: DataFrame, voter_base: DataFrame, precinct_xwalk: DataFrame, crm_codes: DataFrame
) -> DataFrame:
    """Weekly walk contacts, successes and doors per precinct from current contacts."""
    precincts = small(crosswalk(precinct_xwalk, CRM_CODES, mapped_only=True), source=precinct_xwalk)
    placed = _households(voter_base.join(precincts, "precinct_code"), "crm_id", "pctnum")
    doors = (
        _voter_days(contacts, crm_codes)
        .join(placed, "crm_id")
        .groupBy("pctnum", "day", "household_id")
        .agg(_once("contacts"), _once("successes"))
    )
    return doors.groupBy("pctnum", week_start("day").alias("week_start")).agg(
        F.sum("contacts").alias("contacts"), F.sum("successes").alias("successes"), F.count("household_id").alias("doors")
    )


def _voter_days(contacts: DataFrame, crm_codes: DataFrame) -> DataFrame:
    """Walk contacts and successes per voter and day, from current contacts."""
    walks = current_walks(contacts, crm_codes, require_canvasser=False)
    return walks.groupBy("crm_id", "day").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if("success").alias("successes")
    )


def household_door_history(contacts: DataFrame, voter_base: DataFrame, crm_codes: DataFrame) -> DataFrame:
    """Door knocks, walk contacts and conversations per household, with first and last day."""
    homes = voter_base.where(F.col("household_id").isNotNull()).select("crm_id", "household_id").distinct()
    return (
        _voter_days(contacts, crm_codes)
        .join(homes, "crm_id")
        .groupBy("household_id")
        .agg(
            F.count_distinct("day").alias("doors"),
            F.sum("contacts").alias("contacts"),
            F.sum("successes").alias("successes"),
            F.count_distinct(F.when(F.col("successes") > 0, F.col("crm_id"))).alias("people_reached"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def top_canvassers_monthly(contacts: DataFrame, crm_codes: DataFrame, *, k: int = 5) -> DataFrame:
    """Each month's k canvassers with the most walk conversations."""
    walks = current_walks(contacts, crm_codes)
    monthly = walks.groupBy(month_start("contacted_at").alias("month_start"), "canvassed_by").agg(
        F.count_if("success").alias("successes"), F.count(F.lit(1)).alias("attempts")
    )
    w = Window.partitionBy("month_start").orderBy(
        F.desc("successes"), F.desc("attempts"), F.asc("canvassed_by")
    )
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month_start", "rank", "canvassed_by", "successes", "attempts")
    )


def approx_people_reached(contacts: DataFrame, crm_codes: DataFrame, *, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct voters reached in a walk conversation per week."""
    walks = weighted_walks(contacts, crm_codes, after=None, require_canvasser=False).where(
        F.col("crm_id").isNotNull() & F.col("contacted_at").isNotNull() & (F.col("success_w") > 0)
    )
    return walks.groupBy(week_start("contacted_at").alias("week_start")).agg(
        F.approx_count_distinct("crm_id", rsd).cast("double").alias("people_estimate")
    )


def sample_contacts_for_review(
    contacts: DataFrame, crm_codes: DataFrame, *, k: int = 3, seed: int = 7
) -> DataFrame:
    """Up to k random successful walk contacts per canvasser and month.

    Each contact gets a seeded hash of its id as a random key; the k
    smallest keys per group are taken with a window over that group's
    contacts, so every contact is equally likely and a seed repeats its sample.
    """
    walks = current_walks(contacts, crm_codes).where(F.col("success"))
    keyed = walks.select(
        "contact_id", "canvassed_by", month_start("contacted_at").alias("month_start"), "crm_id",
        "contacted_at", F.xxhash64(F.lit(seed), "contact_id").alias("__key"),
    )
    w = Window.partitionBy("canvassed_by", "month_start").orderBy("__key", "contact_id")
    return (
        keyed.withColumn("__n", F.row_number().over(w))
        .where(F.col("__n") <= k)
        .select("contact_id", "canvassed_by", "month_start", "crm_id", "contacted_at")
    )
