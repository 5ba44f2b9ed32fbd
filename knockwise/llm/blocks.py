"""Dealing out rows that are to be compared within shared keys.

A key that holds very many rows would be one long task.  ``deal_blocks``
splits such a key into parts and pairs every part with every other, so that
each pair of rows still meets exactly once as rows of two parts, or within
one part.  ``sorted_groups`` then hands the rows of whole groups to a
function on pandas frames, a bounded number of rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.llm.common import broadcast_if_small, save

_ROWS_AT_ONCE = 50_000


def deal_blocks(rows: DataFrame, key: str, *, spread: str, part_rows: int) -> DataFrame:
    """``rows`` with ``part``, ``first`` and ``second``, sorted by group within partitions.

    A group is all rows of one ``key``, ``first`` and ``second``; it holds
    the rows of parts ``first`` and ``second``, about ``part_rows`` each.
    ``spread`` names the column whose hash decides a row's part.
    """
    crowded = save(
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > part_rows)
        .select(key, F.ceil(F.col("n") / part_rows).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    return (
        rows.join(broadcast_if_small(crowded), key, "left")
        .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), spread), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("first", F.least("part", "other"))
        .withColumn("second", F.greatest("part", "other"))
        .drop("other", "parts")
        .repartition(key, "first", "second")
        .sortWithinPartitions(key, "first", "second")
    )


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of whole groups from sorted batches, with ascending ``group`` numbers."""
    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows += len(batch)
        if rows < _ROWS_AT_ONCE:
            continue
        whole = _numbered(held, keys)
        last = whole["group"].iloc[-1]
        ready = whole[whole["group"] != last]
        held = [whole[whole["group"] == last].drop(columns="group")]
        rows = len(held[0])
        if len(ready):
            yield ready
    if held:
        yield _numbered(held, keys)


def _numbered(frames: list[pd.DataFrame], keys: list[str]) -> pd.DataFrame:
    whole = pd.concat(frames, ignore_index=True)
    changed = (whole[keys] != whole[keys].shift()).any(axis=1)
    return whole.assign(group=changed.cumsum())


def merge_labels(label: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Labels after joining the given pairs; a label is an index that labels itself."""
    if not links:
        return label
    left = np.concatenate([x for x, _ in links])
    right = np.concatenate([y for _, y in links])
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, deeper := label[label]):
            label = deeper
