"""Door survey reports: tallies, call lists and per-precinct support."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwise.functions.text import title_case
from knockwise.functions.labels import survey_response_label
from knockwise.operators.dimensions import small
from knockwise.plans.precincts import DEFAULT_STATE, person_precincts

SUPPORT_QUESTION = "Candidate Support"
VOLUNTEER_QUESTION = "2025 Volunteer Ask"
ISSUE_QUESTION = "Top Issue"


def survey_tally(survey_responses: DataFrame, *, candidate: str = "Candidate") -> DataFrame:
    """Answers per question and relabelled response, sorted with NULLs first."""
    return (
        survey_responses.groupBy(
            "question", survey_response_label("response", candidate).alias("response")
        )
        .agg(F.count("person_id").alias("responses"))
        .orderBy(F.asc_nulls_first("question"), F.asc_nulls_first("response"))
    )


def volunteer_list(
    survey_responses: DataFrame,
    persons: DataFrame,
    phones: DataFrame,
    *,
    question: str = VOLUNTEER_QUESTION,
    answer: str = "Yes",
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Distinct call-list rows of in-state people who said yes and have a phone.

    Yes-sayers are reduced to distinct ids before the joins, so repeated
    answers never fan out.  The cell number wins whenever it is non-NULL,
    even when empty.
    """
    yes = (
        survey_responses.where((F.col("question") == question) & (F.col("response") == answer))
        .select("person_id")
        .where(F.col("person_id").isNotNull())
        .distinct()
    )
    people = persons.where(F.col("state") == state).select(
        "person_id", "first_name", "last_name", "delivery_address", "city", "state", F.col("mail_zip").alias("zip")
    )
    numbers = phones.select(
        "person_id", F.coalesce("cell_phone", "land_phone").alias("phone_number")
    ).where(F.col("phone_number").isNotNull())
    return (
        yes.join(people, "person_id")
        .join(numbers, "person_id")
        # Names are formatted only for those who made it into the list.
        .select(
            "person_id",
            "phone_number",
            title_case("first_name").alias("first_name"),
            title_case("last_name").alias("last_name"),
            title_case("delivery_address").alias("address"),
            title_case("city").alias("city"),
            "state",
            "zip",
        )
        .distinct()
    )


def support_by_precinct(
    survey_responses: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    *,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Candidate-support answer counts per mapped precinct.

    Answers are counted per person first, then the person's counts are
    added to each precinct the person is registered in.
    """
    r = F.col("response")
    per_person = (
        survey_responses.where(
            (F.col("question") == SUPPORT_QUESTION) & F.col("person_id").isNotNull()
        )
        .groupBy("person_id")
        .agg(
            F.count_if(r == "strong support").alias("strong"),
            F.count_if(r == "lean support").alias("lean"),
            F.count_if(r == "weak support").alias("weak"),
            F.count_if(r.isin("unsure", "Undecided")).alias("undecided"),
            F.count_if(r == "oppose").alias("oppose"),
            F.count(F.lit(1)).alias("total"),
        )
    )
    metrics = ["strong", "lean", "weak", "undecided", "oppose", "total"]
    joined = per_person.join(person_precincts(registrations, precinct_xwalk, state, mapped_only=True), "person_id")
    out = joined.groupBy("pctnum").agg(*[F.sum(m).alias(m) for m in metrics])
    return out.select(
        "pctnum", "strong", "lean", "weak", "undecided", "oppose",
        (F.col("total") - F.col("strong") - F.col("lean") - F.col("weak") - F.col("undecided") - F.col("oppose")).alias("other"),
        "total",
        ((F.col("strong") + F.col("lean")) / F.col("total")).alias("support_share"),
    )


def volunteer_yield_by_precinct(
    survey_responses: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    *,
    question: str = VOLUNTEER_QUESTION,
    answer: str = "Yes",
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Volunteer asks made and accepted per mapped precinct."""
    per_person = (
        survey_responses.where((F.col("question") == question) & F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("asked"), F.count_if(F.col("response") == answer).alias("yes"))
    )
    joined = per_person.join(person_precincts(registrations, precinct_xwalk, state, mapped_only=True), "person_id")
    out = joined.groupBy("pctnum").agg(F.sum("asked").alias("asked"), F.sum("yes").alias("yes"))
    return out.withColumn("yes_rate", F.col("yes") / F.col("asked"))


def issue_ranking_by_county(
    survey_responses: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    precinct_geo: DataFrame,
    *,
    k: int = 3,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """The k most named top issues per county, ties broken by the issue text.

    The ranking window runs over one county's distinct issues, after the
    aggregate, so its partitions stay small whatever the input size.
    """
    per_person = (
        survey_responses.where(
            (F.col("question") == ISSUE_QUESTION)
            & F.col("response").isNotNull()
            & F.col("person_id").isNotNull()
        )
        .groupBy("person_id", "response")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counties = small(precinct_geo.select("pctnum", "county").distinct(), source=precinct_geo)
    placed = per_person.join(
        person_precincts(registrations, precinct_xwalk, state, mapped_only=True), "person_id"
    ).join(counties, "pctnum")
    mentions = placed.groupBy("county", "response").agg(F.sum("n").alias("mentions"))
    w = Window.partitionBy("county").orderBy(F.desc("mentions"), F.asc("response"))
    return (
        mentions.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("county", "rank", "response", "mentions")
    )
