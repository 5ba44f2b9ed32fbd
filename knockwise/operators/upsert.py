"""Keyed upserts into Parquet folders without a transactional table format.

A batch of new versions is reduced to the newest per key and written as a
part of its own; stored rows are never touched.  Reading takes the newest
version of every key over all parts.  Now and then the parts are folded into
one, so neither a write nor a read grows with the number of batches.  A batch
that is merged again, after a failure or on purpose, changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from knockwise.operators.versions import latest_versions
from knockwise.sources.folders import FolderTable


def read_current(
    spark: SparkSession, path: str, *, key: str | Sequence[str] = "contact_id", order: str = "modified_at"
) -> DataFrame:
    """The newest version of every key.  Raises if nothing was ever stored."""
    stored = FolderTable(spark, path).read()
    if stored is None:
        raise FileNotFoundError(f"no stored rows under {path}")
    return latest_versions(stored, key, order)


def upsert_versions(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    *,
    key: str | Sequence[str] = "contact_id",
    order: str = "modified_at",
    number: int | None = None,
) -> None:
    """Merge ``batch`` into the table at ``path`` by ``key``.

    A batch row replaces the stored row for its key only when its ``order``
    value is later; new keys are inserted; older or equal versions change
    nothing.  Rows equal in key and order are treated as identical copies.
    ``number`` is the batch's place in a stream; a repeated one replaces the
    batch's earlier write.  A table takes either numbered batches or
    unnumbered ones, not both.
    """
    table = FolderTable(spark, path)
    table.write(latest_versions(batch, key, order), "part", number)
    table.fold(lambda rows: latest_versions(rows, key, order))
