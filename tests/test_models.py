"""Held-out quality of the two scoring models."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from knockwise.plans import models
from knockwise.sources.tables import Tables


def _auc(df):
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(df)


def test_contact_success_model_holds_out(spark, data_dir, tmp_path):
    t = Tables(spark, data_dir)
    scores = models.contact_success_model(t.contacts, t.crm_codes, model_path=str(tmp_path / "contact"))
    test = models.contact_features(t.contacts, t.crm_codes).where(~F.col("is_train")).select("contact_id", "label")
    joined = scores.join(test, "contact_id")
    assert scores.count() == test.count() == joined.count()
    assert _auc(joined) >= 0.58
    means = joined.agg(F.avg("score"), F.avg("label")).first()
    assert abs(means[0] - means[1]) <= 0.05
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert os.path.isdir(tmp_path / "contact" / "pipeline")
    # The saved model gives later contacts the same scores, and one to a canvasser it never saw.
    later = t.contacts.withColumn("canvassed_by", F.coalesce(F.when(F.col("contact_id") % 50 > 0, F.col("canvassed_by")), F.lit(-5)))
    again = models.score_contacts(later, t.crm_codes, str(tmp_path / "contact")).withColumnRenamed("score", "again")
    both = again.join(scores, "contact_id")
    assert both.count() == scores.count() and both.where("again IS NULL").count() == 0
    assert both.where("contact_id % 50 > 0 AND abs(again - score) > 1e-9").count() == 0


def test_support_model_holds_out(spark, data_dir, tmp_path):
    t = Tables(spark, data_dir)
    scores = models.support_score_model(
        t.survey_responses, t.person_attributes, t.registrations, model_path=str(tmp_path / "support")
    )
    assert scores.count() == t.person_attributes.select("person_id").distinct().count()
    held_out = models.support_labels(t.survey_responses).where(~models.is_training_person())
    joined = scores.join(held_out, "person_id")
    assert _auc(joined) >= 0.58
    means = joined.agg(F.avg("score"), F.avg("label")).first()
    assert abs(means[0] - means[1]) <= 0.05
