"""Exact duplicates by progressive refinement.

Texts are grouped by length, then by a hash of their first characters, and
only texts that still share a group are hashed in full.  The first two steps
yield the (length, prefix) groups with more than one row.  They are broadcast
as a bit filter of a size that suits their number, so that the pass over the
texts tells survivors from unique texts without a shuffle.  The few unique
texts that the filter takes for survivors are merely hashed in vain.

A NULL text counts as empty.  Of equal texts the row with the largest id
stays (NULL ids come last); of rows that also share the id, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.llm.common import broadcast_if_small, may_hold, save, text_or_empty

PREFIX_CHARS = 256


def _survivors(docs: DataFrame, text_col: str) -> DataFrame:
    """The rows packed in ``row`` with their group and whether it ``survives`` the first steps."""
    text = text_or_empty(f"`{text_col}`")
    tagged = docs.select(
        F.struct("*").alias("row"),
        F.octet_length(text).alias("size"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix"),
    )
    # One grouping takes the first two steps: it splits the lengths by prefix.
    repeated = tagged.groupBy("size", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    key = F.xxhash64("size", "prefix").alias("key")
    return may_hold(tagged.withColumn("key", key), "key", save(repeated.select(key)), "survives").drop("key")


def find_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its columns but the text, and its group.

    Adds ``copies``, a struct of ``keep_id`` (id of the row that stays),
    ``group_size`` and ``kept``, in place of any column of that name.
    """
    rest = [F.col(f"row.`{c}`") for c in docs.columns if c not in (text_col, "copies")]
    hashed = _survivors(docs, text_col).select(
        F.struct(*rest, F.lit(0).alias("__")).alias("row"),
        F.col(f"row.`{id_col}`").alias("id"),
        "size",
        "prefix",
        F.when(F.col("survives"), F.sha2(text_or_empty(f"row.`{text_col}`"), 256)).alias("full"),
    )
    alone = hashed.where("full IS NULL").select(
        "row", F.struct(F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")).alias("copies")
    )
    # Saved, so that the numbers that tell repeated rows apart stay what they are.
    rows = save(hashed.where("full IS NOT NULL").withColumn("number", F.monotonically_increasing_id()))
    # Saved, so that the join below can split a group that very many rows share.
    groups = save(
        rows.groupBy("size", "prefix", "full").agg(
            F.max(F.struct(F.col("id").isNotNull().alias("known"), "id", "number")).alias("best"),
            F.count(F.lit(1)).alias("group_size"),
        )
    )
    grouped = rows.join(broadcast_if_small(groups), ["size", "prefix", "full"]).select(
        "row",
        F.struct(F.col("best.id").alias("keep_id"), "group_size", (F.col("number") == F.col("best.number")).alias("kept")).alias(
            "copies"
        ),
    )
    return alone.unionByName(grouped).select("row.*", "copies").drop("__")


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Unique texts never leave their task; of the others one candidate per
    group and task is shuffled.
    """
    tagged = _survivors(docs, text_col)
    known = F.col(f"row.`{id_col}`")
    # Maps can't be hashed; rows that differ in nothing else are interchangeable.
    tie = F.xxhash64(*(F.col(f"row.`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()))
    best = (
        tagged.where("survives")
        .groupBy("size", "prefix", F.sha2(text_or_empty(f"row.`{text_col}`"), 256).alias("full"))
        .agg(F.max_by("row", F.struct(known.isNotNull(), known, tie)).alias("row"))
    )
    return tagged.where("NOT survives").select("row.*").unionByName(best.select("row.*"))
