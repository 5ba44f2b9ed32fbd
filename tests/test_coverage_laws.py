"""Coverage reports add up."""

from pyspark.sql import functions as F

from knockwise import jobs


def test_target_phases_partition_the_targets(spark, data_dir):
    df = jobs.target_coverage_by_phase(spark, data_dir)
    bad = df.where(F.col("targets") != F.col("reached_pre") + F.col("reached_post") + F.col("unreached"))
    assert df.count() > 0 and bad.count() == 0


def test_turf_completion_is_monotone(spark, data_dir):
    df = jobs.turf_completion(spark, data_dir)
    bad = df.where((F.col("reached") > F.col("knocked")) | (F.col("knocked") > F.col("households")))
    assert df.count() > 0 and bad.count() == 0
    assert df.where((F.col("knocked_share") < 0) | (F.col("knocked_share") > 1)).count() == 0


def test_registered_coverage_is_a_share(spark, data_dir):
    df = jobs.registered_universe_coverage(spark, data_dir)
    bad = df.where(
        (F.col("canvassed_people") > F.col("attempted_people")) | (F.col("attempted_people") > F.col("registered"))
    )
    assert bad.count() == 0
