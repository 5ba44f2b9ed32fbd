"""Demographic breakdowns of canvass results and survey answers.

Counts are of fact rows paired with every attribute row of the person
(visits, not people, unless a report says otherwise).  See
``knockwise.operators.breakdown`` for how hot persons are pre-aggregated
before the person join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwise.functions.labels import (
    INCOME_ORDER,
    SUCCESS,
    age_bucket,
    category_rank,
    gender_label,
    is_success,
    outcome_label,
    outcome_label_default,
    race_label,
    strip_quotes,
    survey_response_label,
)
from knockwise.operators.breakdown import weighted_breakdown


def _by_outcome(canvass_results, person_attributes, raw: str, label) -> DataFrame:
    return weighted_breakdown(
        canvass_results,
        {"canvass_result": outcome_label("result")},
        person_attributes,
        {raw: F.col(raw)},
        {"__label": label(F.col(raw))},
    )


def outcomes_by_age(canvass_results: DataFrame, person_attributes: DataFrame) -> DataFrame:
    """Canvass rows by outcome and age band, sorted on both (NULLs first)."""
    out = _by_outcome(canvass_results, person_attributes, "age", age_bucket)
    return out.select("canvass_result", F.col("__label").alias("age_bucket"), "voters").orderBy(
        F.asc_nulls_first("canvass_result"), F.asc_nulls_first("age_bucket")
    )


def outcomes_by_gender(canvass_results: DataFrame, person_attributes: DataFrame) -> DataFrame:
    """Canvass rows by outcome and gender ('male', 'female', else 'unknown')."""
    out = _by_outcome(canvass_results, person_attributes, "gender", gender_label)
    return out.select("canvass_result", F.col("__label").alias("gender"), "voters").orderBy(
        F.asc_nulls_first("canvass_result"), F.asc_nulls_first("gender")
    )


def outcomes_by_race(canvass_results: DataFrame, person_attributes: DataFrame) -> DataFrame:
    """Canvass rows by outcome and relabelled race."""
    out = _by_outcome(canvass_results, person_attributes, "race", race_label)
    return out.select("canvass_result", F.col("__label").alias("race"), "voters").orderBy(
        F.asc_nulls_first("canvass_result"), F.asc_nulls_first("race")
    )


def outcomes_by_income(canvass_results: DataFrame, person_attributes: DataFrame) -> DataFrame:
    """Canvass rows of scored people by outcome and income band, in band order.

    Only attribute rows with a turnout score take part (the income band itself
    may be NULL); a NULL result counts as 'Not Canvassed'.
    """
    scored = person_attributes.where(F.col("propensity").isNotNull())
    out = weighted_breakdown(
        canvass_results,
        {"canvass_result": outcome_label_default("result")},
        scored,
        {"income_bin": strip_quotes("income_bin")},
        how="inner",
    )
    rank = F.coalesce(
        category_rank("income_bin", INCOME_ORDER),
        F.when(F.col("income_bin").isNull(), F.lit(len(INCOME_ORDER) + 1)),
        F.lit(len(INCOME_ORDER) + 2),
    )
    return out.orderBy(
        F.when(F.col("canvass_result") == SUCCESS, 1).otherwise(2), rank, F.asc_nulls_first("income_bin")
    ).select("canvass_result", "income_bin", "voters")


def propensity_distribution(canvass_results: DataFrame, person_attributes: DataFrame) -> DataFrame:
    """Canvass rows per raw turnout score, ascending."""
    scored = person_attributes.where(F.col("propensity").isNotNull())
    out = weighted_breakdown(
        canvass_results, {}, scored, {"propensity": F.col("propensity")}, how="inner"
    )
    return out.orderBy("propensity")


def outcomes_by_age_people(canvass_results: DataFrame, person_attributes: DataFrame) -> DataFrame:
    """Distinct people by canvass outcome and age band.

    Both sides are reduced to distinct (person, label) pairs first, so each
    person appears at most once per output group and a plain count is the
    distinct count.
    """
    visits = (
        canvass_results.where(F.col("person_id").isNotNull())
        .select("person_id", outcome_label("result").alias("canvass_result"))
        .distinct()
    )
    ages = person_attributes.select("person_id", age_bucket("age").alias("age_bucket")).distinct()
    return (
        visits.join(ages, "person_id", "left")
        .groupBy("canvass_result", "age_bucket")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def outcome_demographic_cube(canvass_results: DataFrame, person_attributes: DataFrame) -> DataFrame:
    """Canvass rows by outcome for every subset of {age band, gender, race}.

    The finest breakdown is computed once; the eight grouping sets are then
    taken over that small result, so the grouping-set expansion never
    touches fact rows.
    """
    finest = weighted_breakdown(
        canvass_results,
        {"canvass_result": outcome_label("result")},
        person_attributes,
        {"age": F.col("age"), "gender": F.col("gender"), "race": F.col("race")},
        {
            "age_bucket": age_bucket(F.col("age")),
            "gender_label": gender_label(F.col("gender")),
            "race_label": race_label(F.col("race")),
        },
    ).select(
        "canvass_result", "age_bucket",
        F.col("gender_label").alias("gender"), F.col("race_label").alias("race"), "voters",
    )
    dims = ["age_bucket", "gender", "race"]
    sets = [
        ["canvass_result"] + [d for i, d in enumerate(dims) if mask & (1 << i)] for mask in range(8)
    ]
    cube = finest.groupingSets(sets, "canvass_result", *dims).agg(
        F.sum("voters").cast("long").alias("voters"),
        *[(F.grouping(d) == 0).alias(f"by_{d.split('_')[0]}") for d in dims],
    )
    return cube.select(
        "canvass_result", "age_bucket", "gender", "race", "by_age", "by_gender", "by_race", "voters"
    )


def propensity_bands(canvass_results: DataFrame, person_attributes: DataFrame) -> DataFrame:
    """Attempts, successes and people per ten-point turnout band (0..90)."""
    band = F.least(F.greatest(F.floor(F.col("propensity") / 10) * 10, F.lit(0)), F.lit(90)).cast("int")
    visits = canvass_results.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(is_success("result")).alias("successes")
    )
    bands = (
        person_attributes.where(F.col("propensity").isNotNull())
        .groupBy("person_id", band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return (
        visits.join(bands, "person_id")
        .groupBy("band_start")
        .agg(
            F.sum(F.col("attempts") * F.col("w")).alias("attempts"),
            F.sum(F.col("successes") * F.col("w")).alias("successes"),
            F.count(F.lit(1)).alias("people"),
        )
    )


def support_by_age(
    survey_responses: DataFrame, person_attributes: DataFrame, *, candidate: str = "Candidate"
) -> DataFrame:
    """Relabelled candidate-support answers by age band."""
    answers = survey_responses.where(F.col("question") == "Candidate Support")
    out = weighted_breakdown(
        answers,
        {"response": survey_response_label("response", candidate)},
        person_attributes,
        {"age": F.col("age")},
        {"age_bucket": age_bucket(F.col("age"))},
        count_name="responses",
    )
    return out.select("age_bucket", "response", "responses")


def weighted_quantiles(values: DataFrame, group: str, value: str, weight: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact lower quantiles of a weighted multiset per group.

    For quantile q of a group with total weight N, returns the smallest value
    whose cumulative weight reaches q * N.  ``values`` holds one row per
    (group, value) with its weight, so each window partition holds one row
    per distinct value of the group.
    """
    ordered = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    running = values.select(
        group, value,
        F.sum(weight).over(ordered).alias("__cum"),
        F.sum(weight).over(whole).alias("__total"),
    )
    return running.groupBy(group).agg(
        F.first("__total").alias("row_count"),
        *[
            F.min(F.when(F.col("__cum") >= F.lit(q) * F.col("__total"), F.col(value))).alias(name)
            for name, q in quantiles.items()
        ],
    )


def propensity_quantiles(
    canvass_results: DataFrame,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    person_attributes: DataFrame,
    *,
    state: str = "AZ",
) -> DataFrame:
    """Median and 90th percentile turnout score of canvass rows per precinct.

    Each canvass row counts once per in-state mapped precinct of the person
    and per scored attribute row.  Visits, precincts and scores are reduced
    per person first; the quantiles are exact, from cumulative weights over
    each precinct's distinct scores.
    """
    from knockwise.plans.precincts import person_precincts

    visits = canvass_results.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    scores = (
        person_attributes.where(F.col("propensity").isNotNull())
        .groupBy("person_id", "propensity")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    places = person_precincts(registrations, precinct_xwalk, state, mapped_only=True)
    weighted = (
        visits.join(scores, "person_id")
        .join(places, "person_id")
        .groupBy("pctnum", "propensity")
        .agg(F.sum(F.col("n") * F.col("w")).alias("weight"))
    )
    out = weighted_quantiles(weighted, "pctnum", "propensity", "weight", {"p50": 0.5, "p90": 0.9})
    return out.select("pctnum", F.col("row_count").cast("long").alias("row_count"), "p50", "p90")
