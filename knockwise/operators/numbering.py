"""Numbering the rows of large groups.

``row_number`` sorts each group in one task.  Here rows are sorted by range
over all tasks, so one group may span many of them; each row's number follows
from its place in its task and from how many rows of its group lie in earlier
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwise.operators.dimensions import small
from knockwise.session import checkpoint_root

# Spark's increasing ids hold the task above this many bits.
_TASK_SHIFT = 33


def number_rows(df: DataFrame, group: str, order: Sequence[str], name: str = "nth") -> DataFrame:
    """Add ``name``, each row's position from 1 in its ``group`` by ``order``.

    The order must tell all rows of a group apart.  Rows without a group are
    left out.
    """
    checkpoint_root(df.sparkSession)
    keys = [group, *order]
    placed = (
        df.where(F.col(group).isNotNull())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("__at", F.monotonically_increasing_id())
        .withColumn("__task", F.shiftright("__at", _TASK_SHIFT))
        .checkpoint()
    )
    runs = placed.groupBy(group, "__task").agg(F.min("__at").alias("__start"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        group, "__task", (F.col("__start") - F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - 1).alias("__offset")
    )
    numbered = placed.join(small(offsets), [group, "__task"])
    return numbered.select(*df.columns, (F.col("__at") - F.col("__offset")).alias(name))
