"""Predictive scores for field planning, trained with Spark ML.

Both models are logistic regressions over a handful of engineered
features; training and scoring run as distributed Spark ML jobs, and the
fitted pipeline is saved so later runs can score new rows without
retraining.

* contact_success_model: will a walk contact end in a conversation?  Uses
  the hour and weekday of the knock, date-only entries, and each
  canvasser's smoothed success rate and volume, both measured on training
  rows only.
* support_score_model: does a voter support the candidate?  Uses modelled
  age, gender, race, income band and turnout score, and whether the voter
  is registered in the campaign's state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.functions.labels import strip_quotes, wall_clock
from knockwise.plans.crm import current_walks

CONTACT_SPLIT = dt.date(2025, 8, 1)
SMOOTHING = 100.0


def _score(model: PipelineModel, rows: DataFrame, key: str) -> DataFrame:
    return model.transform(rows).select(key, vector_to_array("probability")[1].alias("score"))


def contact_features(contacts: DataFrame, crm_codes: DataFrame, split: dt.date = CONTACT_SPLIT) -> DataFrame:
    """Current walk contacts with label, train flag and calendar features."""
    walks = current_walks(contacts, crm_codes, require_canvasser=False)
    return walks.select(
        "contact_id",
        "canvassed_by",
        F.col("success").cast("double").alias("label"),
        (F.col("contacted_at") < wall_clock(split)).alias("is_train"),
        F.hour("contacted_at").alias("hour"),
        ((F.dayofweek("contacted_at") + 5) % 7).alias("weekday"),
        (F.col("contacted_at") == F.col("day").cast("timestamp_ntz")).cast("double").alias("date_only"),
    )


def canvasser_rates(train: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Smoothed success rate and log volume per canvasser, from training rows."""
    prior = train.agg(F.avg("label").alias("p"))
    per = train.groupBy("canvassed_by").agg(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n"))
    p = F.lit(prior.first()[0] or 0.0)
    return per.select(
        "canvassed_by",
        ((F.col("s") + F.lit(smoothing) * p) / (F.col("n") + F.lit(smoothing))).alias("canvasser_rate"),
        F.log1p("n").alias("canvasser_volume"),
    )


def _with_rates(rows: DataFrame, rates: DataFrame, prior: float) -> DataFrame:
    """Attach canvasser rates; unseen or missing canvassers get the prior and no volume."""
    return rows.join(rates, "canvassed_by", "left").fillna({"canvasser_rate": prior, "canvasser_volume": 0.0})


def contact_success_model(
    contacts: DataFrame,
    crm_codes: DataFrame,
    *,
    split: dt.date = CONTACT_SPLIT,
    model_path: str | None = None,
) -> DataFrame:
    """Score every walk contact on or after ``split`` with a model trained before it.

    With ``model_path`` (a folder that must not exist yet) the fitted pipeline
    and the canvasser rates it needs are saved for later scoring.
    """
    # Training reads the features several times (encoder fit, prior, solver
    # passes, scoring); a reliable checkpoint computes them once and cuts
    # the lineage back to the contact table.
    rows = contact_features(contacts, crm_codes, split).checkpoint()
    train = rows.where("is_train")
    rates = canvasser_rates(train)
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["hour_vec", "weekday_vec", "date_only", "canvasser_rate", "canvasser_volume"],
                outputCol="features",
            ),
            LogisticRegression(regParam=0.05, maxIter=50),
        ]
    )
    model = pipeline.fit(_with_rates(train, rates, prior))
    if model_path:
        # A new folder per trained model: saving never replaces an earlier model.
        model.write().save(os.path.join(model_path, "pipeline"))
        rates.write.mode("errorifexists").parquet(os.path.join(model_path, "canvasser_rates"))
        average = rows.sparkSession.createDataFrame([(float(prior),)], "rate double")
        average.write.mode("errorifexists").parquet(os.path.join(model_path, "average_rate"))
    test = rows.where(~F.col("is_train"))
    return _score(model, _with_rates(test, rates, prior), "contact_id")


def score_contacts(contacts: DataFrame, crm_codes: DataFrame, model_path: str) -> DataFrame:
    """Score every current walk contact with a model that :func:`contact_success_model` saved.

    Canvassers unknown to the model count as average.
    """
    read = contacts.sparkSession.read.parquet
    model = PipelineModel.load(os.path.join(model_path, "pipeline"))
    rates = read(os.path.join(model_path, "canvasser_rates"))
    average = read(os.path.join(model_path, "average_rate")).first()["rate"]
    return _score(model, _with_rates(contact_features(contacts, crm_codes), rates, average), "contact_id")


def voter_features(person_attributes: DataFrame, registrations: DataFrame, state: str = "AZ") -> DataFrame:
    """One feature row per person of person_attributes."""
    attrs = person_attributes.groupBy("person_id").agg(
        F.avg("age").alias("age"),
        F.avg("propensity").alias("propensity"),
        F.coalesce(F.max("gender"), F.lit("missing")).alias("gender"),
        F.coalesce(F.max("race"), F.lit("missing")).alias("race"),
        F.coalesce(F.max(strip_quotes("income_bin")), F.lit("missing")).alias("income"),
    )
    instate = (
        registrations.groupBy("person_id")
        .agg(F.max((F.col("state") == state).cast("double")).alias("instate"))
    )
    return attrs.join(instate, "person_id", "left").fillna({"instate": 0.0}).select(
        "*",
        F.col("age").isNull().cast("double").alias("age_missing"),
        F.col("propensity").isNull().cast("double").alias("propensity_missing"),
    )


def support_labels(survey_responses: DataFrame) -> DataFrame:
    """1 when any candidate-support answer is strong or lean support, else 0."""
    answers = survey_responses.where(
        (F.col("question") == "Candidate Support") & F.col("response").isNotNull() & F.col("person_id").isNotNull()
    )
    return answers.groupBy("person_id").agg(
        F.max(F.col("response").isin("strong support", "lean support").cast("double")).alias("label")
    )


def is_training_person(person_id: str = "person_id"):
    return F.pmod(F.col(person_id), F.lit(5)) != 0


def support_score_model(
    survey_responses: DataFrame,
    person_attributes: DataFrame,
    registrations: DataFrame,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score every voter with a support model trained on people whose id is not divisible by 5.

    With ``model_path`` (a folder that must not exist yet) the fitted
    pipeline is saved for later scoring.
    """
    features = voter_features(person_attributes, registrations).checkpoint()
    labelled = support_labels(survey_responses).join(features, "person_id").where(is_training_person())
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in ("gender", "race", "income")
    ]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["age", "propensity"], outputCols=["age_f", "propensity_f"], strategy="median"),
            *indexers,
            OneHotEncoder(
                inputCols=["gender_idx", "race_idx", "income_idx"],
                outputCols=["gender_vec", "race_vec", "income_vec"],
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=[
                    "age_f", "age_missing", "propensity_f", "propensity_missing", "instate",
                    "gender_vec", "race_vec", "income_vec",
                ],
                outputCol="features",
            ),
            LogisticRegression(regParam=0.001, maxIter=50),
        ]
    )
    model = pipeline.fit(labelled)
    if model_path:
        model.write().save(model_path)
    return _score(model, features, "person_id")
