"""Pre-aggregated breakdowns equal a plain join-and-count on random small tables."""

import random

from pyspark.sql import functions as F

from knockwise.functions.labels import age_bucket, gender_label, outcome_label
from knockwise.operators.breakdown import weighted_breakdown
from tests.frames import frame

RESULTS = ["Canvassed", "canvassed", "Not Home", "Canvassed ", None]
GENDERS = ["male", "female", "Male", None, "nonbinary"]


def _random_tables(spark, seed):
    rnd = random.Random(seed)
    ids = [None, 1, 2, 3, 4, 5, 6]
    # One hot person holds about a third of the visits.
    visits = [(rnd.choice(ids) if rnd.random() > 0.33 else 1, None, rnd.choice(RESULTS)) for _ in range(120)]
    attrs = [(rnd.choice(ids[1:5]), rnd.choice([None, 15, 30, 70]), rnd.choice(GENDERS), None, None, None)
             for _ in range(9)]
    return frame(spark, "canvass_results", visits), frame(spark, "person_attributes", attrs)


def test_matches_naive_join(spark):
    for seed in range(4):
        canvass, attrs = _random_tables(spark, seed)
        fast = weighted_breakdown(
            canvass, {"canvass_result": outcome_label("result")}, attrs,
            {"age": F.col("age"), "gender": F.col("gender")},
            {"age_bucket": age_bucket(F.col("age")), "g": gender_label(F.col("gender"))},
        )
        naive = (
            canvass.join(attrs, "person_id", "left")
            .groupBy(outcome_label("result").alias("canvass_result"), age_bucket("age").alias("age_bucket"),
                     gender_label("gender").alias("g"))
            .agg(F.count("person_id").alias("voters"))
        )
        key = repr
        assert sorted(map(tuple, fast.collect()), key=key) == sorted(map(tuple, naive.collect()), key=key)
