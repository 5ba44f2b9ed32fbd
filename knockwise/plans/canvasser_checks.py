"""Contacts compared with others of the same voter that lie close in time.

A voter or a bulk-entry account can hold a large share of all contacts, so no
comparison gathers all rows of one voter.  Time is cut into bands at least as
long as the distance looked at, and rows that a later band may need are
copied into it: every pair of neighbours then meets within one band.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwise.functions.labels import clock_micros
from knockwise.operators.dimensions import (
    CANVASSED,
    CONTACT_TYPE,
    RESULT,
    WALK,
    code_names,
    code_weight,
    small,
    with_weight,
)
from knockwise.operators.spreading import join_spread
from knockwise.operators.versions import latest_versions
from knockwise.plans.crm import current_walks

DAY = dt.timedelta(days=1)
# The days of a band and the gaps looked at together fit the bits of a long.
_BAND_DAYS = 48
_GAPS = 16


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _bands(at: Column, band: int, reach: int) -> Column:
    """The band of a time, and the next one if it starts within ``reach``."""
    own = F.floor(at / band)
    return F.when(at - own * band >= band - reach, F.array(own, own + 1)).otherwise(F.array(own))


def canvasser_duplicate_entries(contacts: DataFrame, *, within: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Contacts that follow one by the same canvasser for the same voter ``within`` this time.

    Only the latest version of each contact counts.  Contacts are ordered by
    time, then id, and each is compared with the one just before it.
    """
    current = latest_versions(contacts).where(
        F.col("canvassed_by").isNotNull() & F.col("crm_id").isNotNull() & F.col("contacted_at").isNotNull()
    )
    reach = _micros(within)
    band = max(reach, _micros(DAY))
    rows = current.select("contact_id", "canvassed_by", "crm_id", "contacted_at", clock_micros("contacted_at").alias("at"))
    rows = rows.withColumn("band", F.explode(_bands(F.col("at"), band, reach)))
    order = Window.partitionBy("canvassed_by", "crm_id", "band").orderBy("at", "contact_id")
    gap = F.col("at") - F.col("before.at")
    return (
        rows.withColumn("before", F.lag(F.struct("contact_id", "at")).over(order))
        .where((F.col("band") == F.floor(F.col("at") / band)) & (gap <= reach))
        .select(
            "contact_id",
            F.col("before.contact_id").alias("previous_contact_id"),
            "canvassed_by",
            "crm_id",
            "contacted_at",
            (gap / 1_000_000).alias("gap_seconds"),
        )
    )


def _day_bits(walks: DataFrame, canvasser: str, days: str) -> DataFrame:
    """One row per voter, band and canvasser; bit n of ``days`` is set for a walk n days after the band's start."""
    bit = F.expr(f"shiftleft(1L, CAST(day - band * {_BAND_DAYS} AS INT))")
    return walks.groupBy("crm_id", "band", F.col("canvassed_by").alias(canvasser)).agg(F.bit_or(bit).alias(days))


def canvasser_recontact_overlap(contacts: DataFrame, crm_codes: DataFrame, *, days: int = 7) -> DataFrame:
    """Pairs of canvassers who knocked the same voters at most ``days`` apart.

    A knock is a canvasser's day at a voter.  ``overlaps`` counts pairs of
    knocks, ``voters`` the voters who have any.

    The days of a canvasser at a voter are the bits of one number per band of
    days.  Two canvassers of a very busy voter thus meet once per band instead
    of once per pair of days.
    """
    walks = current_walks(contacts, crm_codes).where(F.col("crm_id").isNotNull())
    walks = walks.select("crm_id", "canvassed_by", F.datediff("day", F.lit(dt.date(1970, 1, 1))).alias("day"))
    own = F.floor(F.col("day") / _BAND_DAYS)
    first = _day_bits(walks.withColumn("band", own), "canvasser_a", "days_a")
    met = []
    for gap in range(-days, days + 1, _GAPS):
        # Day ``gap`` after the band's first day is bit 0, so shifting days_a by n finds the days gap + n later.
        gaps = min(_GAPS, days + 1 - gap)
        moved = walks.withColumn("day", F.col("day") - gap)
        bands = F.sequence(F.floor((F.col("day") - gaps + 1) / _BAND_DAYS), own)
        second = _day_bits(moved.withColumn("band", F.explode(bands)), "canvasser_b", "days_b")
        pairs = join_spread(first, second, ["crm_id", "band"]).where("canvasser_a < canvasser_b")
        overlaps = " + ".join(f"bit_count(shiftleft(days_a, {n}) & days_b)" for n in range(gaps))
        met.append(pairs.selectExpr("canvasser_a", "canvasser_b", "crm_id", f"CAST({overlaps} AS LONG) AS overlaps"))
    pairs = reduce(DataFrame.unionByName, met)
    per_voter = pairs.where("overlaps > 0").groupBy("canvasser_a", "canvasser_b", "crm_id").agg(
        F.sum("overlaps").alias("overlaps")
    )
    return per_voter.groupBy("canvasser_a", "canvasser_b").agg(
        F.count(F.lit(1)).alias("voters"), F.sum("overlaps").alias("overlaps")
    )


def knock_success_by_prior_contact(
    contacts: DataFrame, crm_codes: DataFrame, *, within: dt.timedelta = dt.timedelta(days=14)
) -> DataFrame:
    """Success of knocks by the channel of the voter's latest other contact ``within`` this time before.

    A knock is a contact of type 'Walk'; other contacts count if their type
    has a name.  ``channel`` is NULL for knocks without an earlier contact.
    """
    types = code_names(crm_codes, CONTACT_TYPE).groupBy("code_id").agg(
        F.min("code_name").alias("channel"), F.max(F.col("code_name") == WALK).alias("knock")
    )
    current = latest_versions(contacts).where(F.col("crm_id").isNotNull() & F.col("contacted_at").isNotNull())
    rows = current.join(small(types, source=crm_codes), F.col("contact_type_id") == F.col("code_id"))
    rows = with_weight(
        rows, code_weight(crm_codes, RESULT, CANVASSED, distinct=True), "result_id", "success", how="left", source=crm_codes
    )
    reach = _micros(within)
    at = clock_micros("contacted_at")
    rows = rows.select("crm_id", "contact_id", "channel", "knock", "success", at.alias("at"))
    own = F.floor(F.col("at") / reach)
    rows = rows.withColumn("band", F.explode(F.when(F.col("knock"), F.array(own)).otherwise(F.array(own, own + 1))))
    earlier = Window.partitionBy("crm_id", "band").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    other = F.when(~F.col("knock"), F.struct("at", "contact_id", "channel"))
    knocks = rows.withColumn("prior", F.max(other).over(earlier)).where("knock")
    recent = F.when(F.col("at") - F.col("prior.at") <= reach, F.col("prior.channel"))
    return (
        knocks.groupBy(recent.alias("channel"))
        .agg(F.count(F.lit(1)).alias("knocks"), F.count_if(F.col("success") > 0).alias("successes"))
        .withColumn("success_rate", F.col("successes") / F.col("knocks"))
    )
