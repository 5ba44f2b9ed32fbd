"""Joins whose output is far larger than their input, spread over many tasks.

Adaptive execution merges small shuffle partitions by their bytes.  A join that
makes thousands of rows out of each input row would then run in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that meet the other side's rows of that key in one task.
ROWS_TOGETHER = 500


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` into as many tasks as shuffles may have, however few its bytes."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_spread(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Inner or left join on ``keys`` in which no task holds all rows of a very frequent key.

    The left rows of a frequent key are dealt over several parts, and each
    part gets a copy of the key's right rows.  The frequent keys are broadcast;
    there is at most one for every ``ROWS_TOGETHER`` left rows.
    """
    frequent = left.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / ROWS_TOGETHER).alias("__parts")).where("__parts > 1")
    parts = F.coalesce("__parts", F.lit(1).cast("long"))
    others = [c for c in left.columns if c not in keys]
    dealt = left.join(F.broadcast(frequent), keys, "left").withColumn("__part", F.pmod(F.xxhash64(*others), parts))
    copied = right.join(F.broadcast(frequent), keys, "left").withColumn(
        "__part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    )
    joined = spread(dealt.drop("__parts"), *keys, "__part").join(copied.drop("__parts"), [*keys, "__part"], how)
    return joined.drop("__part")
