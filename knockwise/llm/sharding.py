"""Sharding documents evenly by bytes, with equal texts in one shard.

The Karmarkar-Karp method starts with every indivisible group as a partial
partition of its own and repeatedly combines the two with the largest
spread, the fullest shards of one with the emptiest of the other.

Equal texts share a hash, so the hash slots of all texts are groups that can
be dealt whole.  There is a fixed number of slots, which makes the differencing
a small problem at any size of the corpus, and enough of them to leave the
shards within a few bytes of each other unless a single text outweighs a
shard.  Documents are then looked up by slot and never move to be assigned.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knockwise.llm.common import save, text_or_empty

GROUPS = 1 << 15
# Rows that are numbered together.
CELL_ROWS = 20_000


def karmarkar_karp(weights: list[int], shards: int) -> list[int]:
    """A shard for every weight."""
    slots = range(shards)
    heap = [(-w, i, (w, *[0] * (shards - 1))) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        _, a, one = heapq.heappop(heap)
        _, b, two = heapq.heappop(heap)
        sums = [one[s] + two[shards - 1 - s] for s in slots]
        order = sorted(slots, key=lambda s: -sums[s])
        low = sums[order[-1]]
        ranked = tuple(sums[s] - low for s in order)
        heapq.heappush(heap, (-ranked[0], len(weights) + len(joined), ranked))
        joined.append((a, b, order))
    # From the last combination back to the single weights: where does each
    # slot of a partial partition end up?
    place = {len(weights) + len(joined) - 1: list(slots)}
    for node in range(len(weights) + len(joined) - 1, len(weights) - 1, -1):
        a, b, order = joined[node - len(weights)]
        final = place.pop(node)
        first, second = [0] * shards, [0] * shards
        for rank, s in enumerate(order):
            first[s] = final[rank]
            second[shards - 1 - s] = final[rank]
        place[a], place[b] = first, second
    return [place[i][0] for i in range(len(weights))]


def assign_shards(docs: DataFrame, *, shards: int = 8, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` plus a struct ``placed`` of ``size`` and ``shard``.

    ``size`` is the text's UTF-8 bytes plus 1 (1 for NULL).  ``placed`` takes
    the place of any column of that name.  Repeated rows share a shard.
    """
    text = F.col(f"`{text_col}`")
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "placed")).alias("row"),
        size.alias("size"),
        F.pmod(F.xxhash64(text_or_empty(f"`{text_col}`")), F.lit(GROUPS)).cast("int").alias("group"),
    )
    sums = packed.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").collect()  # at most GROUPS rows
    shard_of = karmarkar_karp([r["size"] for r in sums], shards)
    table = docs.sparkSession.createDataFrame([(r["group"], s) for r, s in zip(sums, shard_of)], "group int, shard int")
    return packed.join(F.broadcast(table), "group").select("row.*", F.struct("size", "shard").alias("placed"))


def number_rows(rows: DataFrame, shard: str, by: str) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each ``shard``.

    Rows are numbered within hash cells of bounded size; a running sum over
    the cells' counts gives each its first number.  ``rows`` is read twice.
    """
    cells = 1 + rows.count() // CELL_ROWS
    celled = rows.withColumn("cell", F.pmod(F.xxhash64(F.lit("cell"), by), F.lit(cells)))
    before = Window.partitionBy(shard).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        celled.groupBy(shard, "cell")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(shard, "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    nth = F.row_number().over(Window.partitionBy(shard, "cell").orderBy(by, *(c for c in rows.columns if c != by))) - 1
    return celled.withColumn("nth", nth).join(starts, [shard, "cell"]).withColumn("slot", F.col("start") + F.col("nth")).drop("cell", "nth", "start")


def shard_index(docs: DataFrame, *, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document: ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot``."""
    rows = assign_shards(docs, shards=shards, text_col=text_col).select(
        F.col(f"`{id_col}`").alias("id"),
        "placed.size",
        F.crc32(text_or_empty(f"`{text_col}`")).alias("text_crc32"),
        "placed.shard",
    )
    return number_rows(save(rows), "shard", "id")
