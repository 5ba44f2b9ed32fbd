"""Building-block reports: each applies one step of the larger reports to the tables.

These are the scans, filters, recodes, joins, counts, sorts and unions the
dashboard reports are made of, each run on its own over the outreach tables
so it can be checked on its own.  Most are one or two Spark built-ins; the
reports in the other modules combine them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwise.functions.labels import (
    INCOME_ORDER,
    age_bucket,
    as_date,
    category_rank,
    gender_label,
    is_success,
    outcome_label,
    outcome_label_default,
    phase_tag,
    race_label,
    starts_with_any,
    strip_quotes,
)
from knockwise.functions.text import title_case
from knockwise.operators.dimensions import CONTACT_TYPE, CRM_CODES, RESULT, small
from knockwise.plans import crm, precincts
from knockwise.sources.staging import publish
from knockwise.sources.tables import Tables

CUTOFF = dt.date(2025, 7, 15)
AFTER = dt.date(2025, 1, 1)


# Scans, views and parameters -------------------------------------------------

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The canvass table as stored, read with its declared schema."""
    return Tables(spark, folder).canvass_results


def publish_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the walk map layer as a view and read it back through the catalog."""
    publish(crm.walk_totals(*_crm_tables(spark, folder)), "walk_totals_view")
    return spark.table("walk_totals_view")


def _crm_tables(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes, t.precinct_geo


# The district layer as SQL text with named parameters.  Table names are
# bound with IDENTIFIER, values with :name markers, so one statement serves
# every district, state and primary date.
DISTRICT_LAYER_SQL = """
WITH person_days AS (
  SELECT person_id, contact_date, count(*) AS attempted, count_if(result = 'Canvassed') AS canvassed
  FROM IDENTIFIER(:canvass) GROUP BY person_id, contact_date
),
base AS (
  SELECT s.contact_date, s.attempted, s.canvassed, x.pctnum
  FROM person_days s
  JOIN IDENTIFIER(:registrations) r ON s.person_id = r.person_id AND r.state = :state
  LEFT JOIN (SELECT precinct_code, pctnum FROM IDENTIFIER(:xwalk) WHERE code_system = 'voterfile') x
    ON r.precinct_code = x.precinct_code
),
counted AS (
  SELECT pctnum, contact_date, sum(canvassed) AS canvassed, sum(attempted) AS attempted
  FROM base GROUP BY pctnum, contact_date
)
SELECT c.pctnum, c.canvassed,
       CASE WHEN c.contact_date IS NOT NULL THEN c.attempted END AS attempted,
       CASE WHEN c.contact_date <= :cutoff THEN 'pre-primary'
            WHEN c.contact_date > :cutoff THEN 'post-primary' END AS campaign_phase,
       g.county, g.geometry
FROM counted c JOIN IDENTIFIER(:geo) g ON c.pctnum = g.pctnum
WHERE c.canvassed >= 1 AND g.district = :district
"""


def parameterized_report(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    *,
    state: str = "AZ",
    cutoff: dt.date | str = CUTOFF,
    district: int = 7,
) -> DataFrame:
    """Run the district layer from SQL text, binding tables and values as parameters."""
    names = {}
    for role, df in tables.items():
        view = f"knockwise_param_{role}"
        df.createOrReplaceTempView(view)
        names[role] = view
    args = {**names, "state": state, "cutoff": as_date(cutoff), "district": district}
    return spark.sql(DISTRICT_LAYER_SQL, args=args)


def parameterized_district_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return parameterized_report(
        spark,
        {"canvass": t.canvass_results, "registrations": t.registrations, "xwalk": t.precinct_xwalk,
         "geo": t.precinct_geo},
    )


# Projections and filters -------------------------------------------------------

def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Contact details of each person row under call-list column names."""
    p = Tables(spark, folder).persons
    return p.select(
        "person_id", "first_name", "last_name", F.col("delivery_address").alias("address"), "city", "state",
        F.col("mail_zip").alias("zip"),
    )


def project_star(spark: SparkSession, folder: str) -> DataFrame:
    """All attribute columns of people who appear in the canvass results."""
    t = Tables(spark, folder)
    seen = t.canvass_results.select("person_id").distinct().alias("s")
    a = t.person_attributes.alias("a")
    return a.join(seen, F.col("a.person_id") == F.col("s.person_id")).select("a.*")


def named_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Successes and attempts per precinct-day, lined up by key in one aggregate.

    Unlike the map layer, the keys are matched NULL-safely, so groups with an
    unknown precinct or day keep their attempts.
    """
    t = Tables(spark, folder)
    base = precincts.precinct_day_base(t.canvass_results, t.registrations, t.precinct_xwalk)
    totals = base.groupBy("pctnum", "contact_date").agg(
        F.sum("canvassed").alias("canvassed"), F.sum("attempted").alias("attempted")
    )
    return totals.where("canvassed >= 1")


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Survey answers to one question with one answer."""
    s = Tables(spark, folder).survey_responses
    return s.where((F.col("question") == "2025 Volunteer Ask") & (F.col("response") == "Yes"))


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts that name the canvasser who entered them."""
    return Tables(spark, folder).contacts.where(F.col("canvassed_by").isNotNull())


def filter_after_date(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts whose day is strictly after the start date (the start day itself is out)."""
    c = Tables(spark, folder).contacts
    return c.where(F.col("contacted_at").cast("date") > F.lit(AFTER))


def filter_any_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """CRM crosswalk rows of precincts in the three map counties."""
    xw = Tables(spark, folder).precinct_xwalk
    return xw.where((F.col("code_system") == CRM_CODES) & starts_with_any("pctnum", crm.MAP_PREFIXES))


# Labels ----------------------------------------------------------------------------

def outcome_label_report(spark: SparkSession, folder: str) -> DataFrame:
    c = Tables(spark, folder).canvass_results
    return c.select("person_id", "contact_date", "result", outcome_label("result").alias("canvass_result"))


def outcome_label_default_report(spark: SparkSession, folder: str) -> DataFrame:
    c = Tables(spark, folder).canvass_results
    return c.select("person_id", "contact_date", "result", outcome_label_default("result").alias("canvass_result"))


def bucket_ranges(spark: SparkSession, folder: str) -> DataFrame:
    a = Tables(spark, folder).person_attributes
    return a.select("person_id", "age", age_bucket("age").alias("age_bucket"))


def recode_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    a = Tables(spark, folder).person_attributes
    return a.select("person_id", F.col("gender").alias("raw_gender"), gender_label("gender").alias("gender"))


def recode_map(spark: SparkSession, folder: str) -> DataFrame:
    a = Tables(spark, folder).person_attributes
    return a.select("person_id", F.col("race").alias("raw_race"), race_label("race").alias("race"))


def phase_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    days = Tables(spark, folder).canvass_results.select("contact_date").distinct()
    return days.select("contact_date", phase_tag("contact_date", CUTOFF).alias("campaign_phase"))


# Joins -----------------------------------------------------------------------------

def join_left_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every canvass row with each attribute row of its person, unmatched rows kept."""
    t = Tables(spark, folder)
    return t.canvass_results.join(
        t.person_attributes.select("person_id", "age", "gender", "race"), "person_id", "left"
    )


def join_scoped(spark: SparkSession, folder: str) -> DataFrame:
    """Canvass rows paired with the person's in-state registrations."""
    t = Tables(spark, folder)
    regs = t.registrations.where(F.col("state") == "AZ").select("person_id", "precinct_code")
    return t.canvass_results.join(regs, "person_id")


def join_crosswalk_left(spark: SparkSession, folder: str) -> DataFrame:
    """Canvass rows placed in precincts; codes missing from the crosswalk keep a NULL precinct."""
    t = Tables(spark, folder)
    places = precincts.person_precincts(t.registrations, t.precinct_xwalk)
    return t.canvass_results.join(places, "person_id")


def join_crosswalk_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts placed in precincts through the voter base; unmapped contacts drop."""
    t = Tables(spark, folder)
    rows = t.contacts.select("contact_id", "crm_id")
    return crm.place_by_crm(rows, t.voter_base, t.precinct_xwalk, prefixes=None, base_columns=())


def join_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Contact type and result names of every contact row; each dictionary row pairs."""
    t = Tables(spark, folder)
    types = t.crm_codes.where(F.col("code_type") == CONTACT_TYPE).select(
        F.col("code_id").alias("contact_type_id"), F.col("code_name").alias("contact_type")
    )
    results = t.crm_codes.where(F.col("code_type") == RESULT).select(
        F.col("code_id").alias("result_id"), F.col("code_name").alias("result")
    )
    return (
        t.contacts.select("contact_id", "modified_at", "contact_type_id", "result_id")
        .join(small(types, source=t.crm_codes), "contact_type_id", "left")
        .join(small(results, source=t.crm_codes), "result_id", "left")
        .select("contact_id", "modified_at", "contact_type", "result")
    )


def join_one_to_many(spark: SparkSession, folder: str) -> DataFrame:
    """Each voter-base row with every note on the voter; voters without notes keep a NULL note."""
    t = Tables(spark, folder)
    return t.voter_base.select("crm_id", "first_name").join(
        t.notes.select("crm_id", "note_id", "note_text"), "crm_id", "left"
    )


def join_metrics_left(spark: SparkSession, folder: str) -> DataFrame:
    """Precinct-day successes with attempts lined up on equal keys (NULL keys match nothing)."""
    t = Tables(spark, folder)
    base = precincts.precinct_day_base(t.canvass_results, t.registrations, t.precinct_xwalk)
    totals = base.groupBy("pctnum", "contact_date").agg(
        F.sum("canvassed").alias("canvassed"), F.sum("attempted").alias("attempted")
    )
    known = F.col("pctnum").isNotNull() & F.col("contact_date").isNotNull()
    return totals.where("canvassed >= 1").withColumn("attempted", F.when(known, F.col("attempted")))


def join_metrics_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Walk attempts, doors and conversations of precincts with a conversation.

    Walks to voters without a household are attempts at no door, so a precinct may have 0 doors.
    """
    contacts, voter_base, xwalk, codes, _ = _crm_tables(spark, folder)
    scoped = crm.walk_scope_daily(contacts, voter_base, xwalk, codes)
    totals = scoped.groupBy("pctnum").agg(
        F.sum("attempts").alias("attempts"),
        F.count_distinct("household_id", "day").alias("doors"),
        F.sum("contacts").alias("contacts"),
    )
    return totals.where(F.col("contacts") >= 1)


def join_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per precinct with county and shape added after aggregation."""
    t = Tables(spark, folder)
    base = precincts.precinct_day_base(t.canvass_results, t.registrations, t.precinct_xwalk, mapped_only=True)
    per = base.groupBy("pctnum").agg(F.sum("attempted").alias("attempted"))
    geo = small(t.precinct_geo.select("pctnum", "county", "geometry"), source=t.precinct_geo)
    return per.join(geo, "pctnum", "left")


def join_inline_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each income band in the data with its 0-based position in the band list (NULL if unlisted)."""
    bands = Tables(spark, folder).person_attributes.select(strip_quotes("income_bin").alias("income_bin")).distinct()
    return bands.select("income_bin", (category_rank("income_bin", INCOME_ORDER) - 1).alias("pos"))


def unnest_with_offset(spark: SparkSession, folder: str) -> DataFrame:
    """The band list as (pos, band) rows, joined to the bands found in the data."""
    listed = (
        Tables(spark, folder).person_attributes.sparkSession.range(1)
        .select(F.posexplode(F.array(*[F.lit(b) for b in INCOME_ORDER])).alias("pos", "income_bin"))
    )
    found = Tables(spark, folder).person_attributes.select(strip_quotes("income_bin").alias("income_bin")).distinct()
    return found.join(F.broadcast(listed), "income_bin").select("pos", "income_bin")


# Counts ----------------------------------------------------------------------------

def count_by(spark: SparkSession, folder: str) -> DataFrame:
    """Canvass rows with an id per raw result label (a NULL-id-only group shows 0)."""
    c = Tables(spark, folder).canvass_results
    return c.groupBy("result").agg(F.count("person_id").alias("voters"))


def count_by_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Canvass rows per outcome and month, grouped on the computed values."""
    c = Tables(spark, folder).canvass_results
    return c.groupBy(
        outcome_label("result").alias("canvass_result"), F.date_format("contact_date", "yyyy-MM").alias("month")
    ).agg(F.count("person_id").alias("voters"))


def count_successes(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and successes per day in one aggregate."""
    c = Tables(spark, folder).canvass_results
    return c.groupBy("contact_date").agg(
        F.count("person_id").alias("attempted"),
        F.count(F.when(is_success("result"), F.col("person_id"))).alias("canvassed"),
    )


def count_doors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (household, day) doors per map precinct; NULL households are no door."""
    contacts, voter_base, xwalk, codes, _ = _crm_tables(spark, folder)
    scoped = crm.walk_scope_daily(contacts, voter_base, xwalk, codes)
    return scoped.groupBy("pctnum").agg(F.count_distinct("household_id", "day").alias("doors"))


def count_doors_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (household, day) doors with a conversation per map precinct."""
    contacts, voter_base, xwalk, codes, _ = _crm_tables(spark, folder)
    scoped = crm.walk_scope_daily(contacts, voter_base, xwalk, codes)
    return scoped.groupBy("pctnum").agg(
        F.count_distinct(F.when(F.col("contacts") > 0, F.col("household_id")), "day").alias("doors_reached")
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct voter-base name rows; NULLs compare equal."""
    vb = Tables(spark, folder).voter_base
    return vb.select("crm_id", "first_name", "last_name", "city").distinct()


# Sorts and unions ---------------------------------------------------------------

def sort_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Canvass rows per result and day, sorted on both keys with NULLs first."""
    c = Tables(spark, folder).canvass_results
    return (
        c.groupBy("result", "contact_date")
        .agg(F.count("person_id").alias("voters"))
        .orderBy(F.asc_nulls_first("result"), F.asc_nulls_first("contact_date"))
    )


def sort_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Income bands in band-list order, unlisted bands and NULL last."""
    bands = Tables(spark, folder).person_attributes.select(strip_quotes("income_bin").alias("income_bin")).distinct()
    rank = F.coalesce(category_rank("income_bin", INCOME_ORDER), F.lit(999))
    return bands.orderBy(rank, F.asc_nulls_first("income_bin"))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor precinct codes in use, voter file and CRM stacked by column name."""
    t = Tables(spark, folder)
    voterfile = t.registrations.select("person_id", "state", "precinct_code")
    base = t.voter_base.select("precinct_code", "crm_id")
    return voterfile.unionByName(base, allowMissingColumns=True)


# Scalar functions ---------------------------------------------------------------

def case_searched(spark: SparkSession, folder: str) -> DataFrame:
    """Support level of each candidate-support answer: first matching branch wins."""
    s = Tables(spark, folder).survey_responses.where(F.col("question") == "Candidate Support")
    r = F.col("response")
    level = (
        F.when(r.isin("strong support", "lean support"), "support")
        .when(r == "weak support", "soft")
        .when(r == "oppose", "oppose")
    )
    return s.select("person_id", "response", level.alias("support_level"))


def case_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Sort position of each outcome label: 1 for 'Canvassed', 2 otherwise."""
    labels = Tables(spark, folder).canvass_results.select(outcome_label_default("result").alias("canvass_result")).distinct()
    return labels.select("canvass_result", F.when(F.col("canvass_result") == "Canvassed", 1).otherwise(2).alias("position"))


def coalesce_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Number to call per phones row: the cell number when present (even empty), else the landline."""
    p = Tables(spark, folder).phones
    return p.select("person_id", F.coalesce("cell_phone", "land_phone").alias("phone_number"))


def strip_quotes_report(spark: SparkSession, folder: str) -> DataFrame:
    a = Tables(spark, folder).person_attributes
    return a.select("person_id", F.col("income_bin").alias("raw_income_bin"), strip_quotes("income_bin").alias("income_bin"))


def title_case_report(spark: SparkSession, folder: str) -> DataFrame:
    p = Tables(spark, folder).persons
    return p.select(
        "person_id", title_case("first_name").alias("first_name"), title_case("last_name").alias("last_name"),
        title_case("city").alias("city"),
    )


def concat_key(spark: SparkSession, folder: str) -> DataFrame:
    """Door key of each contact: household id and day; NULL when either is NULL."""
    t = Tables(spark, folder)
    rows = t.contacts.select("contact_id", "crm_id", F.col("contacted_at").cast("date").alias("day"))
    homes = t.voter_base.select("crm_id", "household_id")
    return rows.join(homes, "crm_id").select(
        "contact_id", F.concat(F.col("household_id"), F.col("day").cast("string")).alias("door_key")
    )


def cast_date(spark: SparkSession, folder: str) -> DataFrame:
    c = Tables(spark, folder).contacts
    return c.select("contact_id", "contacted_at", F.col("contacted_at").cast("date").alias("contact_date"))


def compare_date_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each canvass day is on or before the primary date (NULL without a day)."""
    c = Tables(spark, folder).canvass_results
    return c.select("person_id", "contact_date", (F.col("contact_date") <= F.lit(CUTOFF)).alias("on_or_before"))
