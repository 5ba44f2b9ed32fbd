"""Resolving versioned rows: the CRM sync re-delivers a contact id each time
it changes, with a later ``modified_at``.

The latest version is picked with a grouped ``max_by``, which Spark
computes with map-side partial aggregation: an id synced thousands of times
is reduced inside each task before the shuffle, unlike a window that would
sort and ship every version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame, key: str | Sequence[str] = "contact_id", order: str = "modified_at"
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    ``key`` is a column name or a list of them.  Rows equal in key and order
    are assumed identical copies.  All columns are copied from the winning
    row, NULLs included.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    # One max_by per column: rows tied on the order value are identical, so
    # every column comes from the same version.  Fixed-width columns keep
    # the aggregation buffer fixed-width, so Spark runs a hash aggregate.
    latest = df.groupBy(*keys).agg(
        *[(F.max(order) if c == order else F.max_by(c, order)).alias(c) for c in others]
    )
    return latest.select(*df.columns)


def upsert_latest(
    current: DataFrame, batch: DataFrame, key: str | Sequence[str] = "contact_id", order: str = "modified_at"
) -> DataFrame:
    """Merge a batch of versions into a current table, newest version winning.

    A batch row replaces the stored row only when its ``order`` value is
    later; a new key is inserted; an older or equal batch row changes
    nothing.  Equal-order rows are identical, so the result is the latest
    version over both inputs.
    """
    return latest_versions(current.unionByName(batch.select(*current.columns)), key, order)
