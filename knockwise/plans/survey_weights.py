"""Weights that make survey respondents match the registered voters.

Respondents and voters are counted per age band, gender and race.  The
weights are the only ones that meet the voters' totals and are a product of
one factor per trait.  Their logarithms minimise a convex function of the
counts, which Newton steps solve on the table of trait combinations.  Its
size depends on the number of distinct trait values, not of people.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwise.functions.labels import age_bucket, gender_label
from knockwise.plans.precincts import DEFAULT_STATE

TRAITS = ("age", "gender", "race")
# A solution is rejected if a weight is this much smaller than the largest:
# then the totals are met only in the limit, by weights that vanish.
SMALLEST_SHARE = 1e-9


class NoWeightsError(ValueError):
    """No positive weights of the required form meet all totals."""


def _traits() -> list[Column]:
    labels = {"age": age_bucket("age"), "gender": gender_label("gender"), "race": F.col("race")}
    return [F.min(F.coalesce(labels[t], F.lit("unknown"))).alias(t) for t in TRAITS]


def fit_weights(cells: list[tuple], people: np.ndarray, totals: list[dict]) -> np.ndarray:
    """The weight of every cell, a combination of trait values held by ``people`` respondents.

    ``totals`` has for each trait the number that the weights of each value
    must sum to.  Raises :class:`NoWeightsError` if no weights do.
    """
    columns = {(i, value): k for k, (i, value) in enumerate((i, v) for i, t in enumerate(totals) for v in sorted(t))}
    member = np.zeros((len(cells), len(columns)))
    for row, cell in enumerate(cells):
        for i, value in enumerate(cell):
            member[row, columns[i, value]] = 1
    wanted = np.array([totals[i][value] for i, value in columns], float)
    factors = np.full(len(columns), np.log(max(totals[0].values()) / people.sum()) / len(totals))

    def excess(logs: np.ndarray) -> float:
        return float(people @ np.exp(np.minimum(member @ logs, 500)) - wanted @ logs)

    for _ in range(200):
        filled = people * np.exp(member @ factors)
        slope = member.T @ filled - wanted
        if np.abs(slope / wanted).max() < 1e-10:
            weights = np.exp(member @ factors)
            if weights.min() < SMALLEST_SHARE * weights.max():
                break
            return weights
        step = np.linalg.lstsq(member.T @ (member * filled[:, None]), -slope, rcond=1e-14)[0]
        size, now = 1.0, excess(factors)
        while size > 1e-8 and excess(factors + size * step) > now + 1e-4 * size * float(slope @ step) + 1e-12 * abs(now):
            size /= 2
        factors = factors + size * step
    raise NoWeightsError("no weights match the voters' totals by age, gender and race")


def survey_weights(
    registrations: DataFrame, person_attributes: DataFrame, survey_responses: DataFrame, *, state: str = DEFAULT_STATE
) -> DataFrame:
    """person_id and weight of every registered respondent of ``state``.

    Unknown traits count as the value 'unknown'; of several values the first
    in text order counts.  Voters with a trait value that no respondent has
    are left out of the totals.
    """
    voters = registrations.where(F.col("state") == state).select("person_id").distinct()
    answered = survey_responses.where(F.col("response").isNotNull()).select("person_id").distinct()
    known = person_attributes.groupBy("person_id").agg(*_traits()).join(voters, "person_id", "left_semi")
    known = known.join(answered.withColumn("asked", F.lit(True)), "person_id", "left")
    counted = known.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("voters"), F.count("asked").alias("people")).collect()
    cells = sorted((tuple(r[t] for t in TRAITS), r["people"]) for r in counted if r["people"])
    reached = [{cell[i] for cell, _ in cells} for i in range(len(TRAITS))]
    totals: list[dict] = [{} for _ in TRAITS]
    for r in counted:
        if all(r[t] in values for t, values in zip(TRAITS, reached)):
            for t, total in zip(TRAITS, totals):
                total[r[t]] = total.get(r[t], 0) + r["voters"]
    weights = fit_weights([c for c, _ in cells], np.array([n for _, n in cells], float), totals) if cells else []
    table = known.sparkSession.createDataFrame(
        [(*cell, float(w)) for (cell, _), w in zip(cells, weights)], "age string, gender string, race string, weight double"
    )
    return known.where("asked").join(F.broadcast(table), list(TRAITS)).select("person_id", "weight")
