"""Joins on very frequent keys run in many tasks and lose or repeat no row."""

from pyspark.sql import functions as F

from knockwise.operators.spreading import join_spread


def test_a_frequent_key_is_joined_in_several_tasks(spark):
    left = spark.range(3000).select(F.when(F.col("id") < 2990, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("a"))
    right = spark.createDataFrame([(1, "x"), (1, "y"), (2995, "z")], "k long, b string")
    found = join_spread(left, right, ["k"], "left")
    assert sorted(found.collect(), key=repr) == sorted(left.join(right, "k", "left").collect(), key=repr)
    assert found.where("k = 1").select(F.spark_partition_id().alias("task")).distinct().count() > 1
