"""The trie of all conversations' shared beginnings, built as a burst trie.

A node stands for a distinct sequence of first turns.  Conversations with
equal turns are first put together, with their number.  The rest is held in
containers under the heads of the trie.  At first one container holds
everything; a container with too many different conversations bursts: its
head becomes a node of its own, and the conversations are dealt to new
containers by their next turn.  What remains are containers that fit a task.
Each is sorted and swept into nodes there, level by level.  The heads get
their figures from the containers and heads below them.

A conversation travels as its path: for every turn 16 bytes that identify
role and text, and 4 with the length of the text.  Texts themselves are read
once.  The number of bursts in a row is the number of first turns that more
than ``container`` different conversations share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwise.llm.blocks import sorted_groups
from knockwise.llm.common import broadcast_if_small, save, save_table

ENTRY = np.dtype([("high", "u8"), ("low", "u8"), ("size", ">u4")])
NODES = (
    "conv long, depth long, parent_conv long, n_convs long, n_children long, n_leaves long, saved long, "
    "ends_at string, above binary"
)


def _prefix(path: Column | str, turns: Column | int) -> Column:
    return F.substring(path, F.lit(1), F.lit(turns) * ENTRY.itemsize)


def add_paths(conversations: DataFrame, *, id_col: str = "conversation", turns_col: str = "turns") -> DataFrame:
    """``conv``, ``path`` and ``ends_at`` (a hash of the path) of every conversation.

    ``turns`` is an array of structs with ``role`` and ``text`` in order.
    NULL roles and texts count as empty, a NULL array as no turns.
    """

    def entry(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        # The role's length keeps apart what one concatenation would mix up.
        name = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
        return F.concat(name, F.lpad(F.hex(F.length(text)), 8, "0"))

    turns = F.coalesce(F.transform(F.col(f"`{turns_col}`"), entry), F.array().cast("array<string>"))
    paths = conversations.select(F.col(f"`{id_col}`").cast("long").alias("conv"), F.unhex(F.array_join(turns, "")).alias("path"))
    return paths.withColumn("ends_at", F.md5("path"))


def _burst(paths: DataFrame, container: int) -> tuple[DataFrame, list[DataFrame]]:
    """The conversations in their final containers, and the burst heads of every depth."""
    waiting = save_table(
        paths.groupBy("path", "ends_at")
        .agg(F.min("conv").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("path", "ends_at", "first", "n", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("parent"))
    )
    settled, heads = [], []
    while True:
        depth = len(heads)
        tagged = waiting.withColumn("head", _prefix("path", depth))
        whole = F.octet_length("path") == depth * ENTRY.itemsize
        crowded = save(
            tagged.groupBy("head")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("n").alias("n_convs"),
                F.min("first").alias("conv"),
                F.max("parent").alias("above_conv"),
                F.max(F.when(whole, F.col("ends_at"))).alias("ends_at"),
            )
            .where(F.col("rows") > container)
        )
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, [*settled, waiting]), heads
        heads.append(crowded.withColumn("depth", F.lit(depth).cast("long")))
        burst = broadcast_if_small(crowded.select("head", F.col("conv").alias("next_parent")))
        settled.append(tagged.join(burst, "head", "left_anti").drop("head"))
        waiting = save_table(
            tagged.join(burst, "head")
            .where(~whole)
            .select("path", "ends_at", "first", "n", (F.col("depth") + 1).alias("depth"), F.col("next_parent").alias("parent"))
        )


def sweep(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of whole containers, whose rows are sorted by ``path``."""
    paths = rows["path"].tolist()
    first, count, top, parent = (rows[c].to_numpy(np.int64) for c in ("first", "n", "depth", "parent"))
    ends_at = rows["ends_at"].to_numpy(object)
    turns = np.frombuffer(b"".join(paths), ENTRY)
    high, low, size = (np.ascontiguousarray(turns[c]) for c in ENTRY.names)
    length = np.fromiter(map(len, paths), np.int64, len(paths)) // ENTRY.itemsize
    begin = length.cumsum() - length
    # Whether a row shares all turns so far with the row before it.
    alike = np.ones(len(paths), bool)
    alike[0] = False
    node_of, levels, known = np.zeros(len(paths), np.int64), [], 0
    reaching = np.arange(len(paths))
    for depth in range(int(length.max()) + 1):
        if depth:
            reaching = reaching[length[reaching] >= depth]
            before = np.maximum(reaching - 1, 0)
            both = alike[reaching] & (length[before] >= depth)
            at, at_before = begin[reaching] + depth - 1, np.where(both, begin[before] + depth - 1, 0)
            alike[reaching] = both & (high[at] == high[at_before]) & (low[at] == low[at_before])
        inside = reaching[top[reaching] <= depth]
        if not len(inside):
            continue
        new = ~alike[inside]
        starts = np.flatnonzero(new)
        lead = inside[starts]
        is_top = top[lead] == depth
        level = {
            "conv": np.minimum.reduceat(first[inside], starts),
            "n_convs": np.add.reduceat(count[inside], starts),
            "size": size[begin[lead] + depth - 1].astype(np.int64) if depth else np.zeros(len(lead), np.int64),
            "lead": lead,
            "ends_at": np.where(length[lead] == depth, ends_at[lead], None),
            "depth": np.full(len(lead), depth),
            "up": np.where(is_top, -1, node_of[lead]),
        }
        node_of[inside] = known + new.cumsum() - 1
        known += len(lead)
        levels.append(level)
    node = {c: np.concatenate([level[c] for level in levels]) for c in levels[0]}
    children = np.bincount(node["up"][node["up"] >= 0], minlength=known)
    leaves, saved = (children == 0).astype(np.int64), (node["n_convs"] - 1) * node["size"]
    end = known
    for level in reversed(levels):
        end -= len(level["lead"])
        below = np.arange(end, end + len(level["lead"]))
        below = below[node["up"][below] >= 0]
        np.add.at(leaves, node["up"][below], leaves[below])
        np.add.at(saved, node["up"][below], saved[below])
    inner = node["up"] >= 0
    above_conv = np.where(inner, node["conv"][node["up"]], parent[node["lead"]])
    tops = zip(inner, node["lead"], node["depth"])
    return pd.DataFrame(
        {
            "conv": node["conv"],
            "depth": node["depth"],
            "parent_conv": pd.arrays.IntegerArray(above_conv, node["depth"] == 0),
            "n_convs": node["n_convs"],
            "n_children": children,
            "n_leaves": leaves,
            "saved": saved,
            "ends_at": node["ends_at"],
            "above": [None if i or not d else paths[r][: (d - 1) * ENTRY.itemsize] for i, r, d in tops],
        }
    )


def build_trie(paths: DataFrame, *, container: int = 10_000) -> DataFrame:
    """One row per node of the trie of ``paths``, as made by :func:`add_paths`.

    ``conv``, the smallest conversation that starts with the node's turns,
    and ``depth`` identify a node; ``parent_conv`` is its parent's ``conv``,
    NULL for the root.  ``n_convs`` counts its conversations, ``n_children``
    and ``n_leaves`` the nodes right below and those without children in its
    subtree.  ``saved`` sums over the subtree what a shared turn spares: the
    length of a node's last text for every conversation but one.
    ``ends_at`` is the hash of the conversations that end here, else NULL.
    Repeated rows are conversations of their own; no rows make no trie.
    """
    contained, heads = _burst(paths, container)

    def swept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in sorted_groups(batches, ["head"]):
            yield sweep(rows)

    held = contained.withColumn("head", _prefix("path", F.col("depth"))).repartition("head").sortWithinPartitions("path")
    columns = ["head", "path", "ends_at", "first", "n", "depth", "parent"]
    nodes = held.select(*columns).mapInPandas(swept, NODES)
    if not heads:
        return nodes.drop("above")
    nodes = save_table(nodes)
    burst = reduce(DataFrame.unionByName, heads)
    last = F.conv(F.hex(F.substring("head", F.octet_length("head") - 3, F.lit(4))), 16, 10).cast("long")
    own = (F.col("n_convs") - 1) * F.when(F.col("depth") > 0, last).otherwise(0)
    is_root = F.col("depth") == 0
    burst = save(burst.withColumn("own", own).withColumn("above", F.when(~is_root, _prefix("head", F.col("depth") - 1))))
    below = nodes.where("above IS NOT NULL").select("above", "depth", "n_leaves", "saved")
    zero = F.lit(0).cast("long")
    below = below.unionByName(burst.where(~is_root).select("above", "depth", zero.alias("n_leaves"), F.col("own").alias("saved")))
    # What lies right under a head is added up first, then passed on to all heads above it.
    below = below.groupBy("above", "depth").agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    )
    passed = below.withColumn("up", F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth") - 1)))
    figures = passed.groupBy(_prefix("above", F.col("up")).alias("head")).agg(
        F.sum(F.when(F.col("up") == F.col("depth") - 1, F.col("n_children")).otherwise(0)).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved").alias("saved"),
    )
    tops = burst.join(figures, "head").select(
        "conv",
        "depth",
        F.when(~is_root, F.col("above_conv")).alias("parent_conv"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("saved") + F.col("own")).alias("saved"),
        "ends_at",
    )
    return nodes.drop("above").unionByName(tops)


def list_digests(members: DataFrame, key: str, number: str) -> DataFrame:
    """SHA-256 of the comma-joined ascending numbers of every ``key``, as ``digest``.

    A key may hold any share of the rows: its numbers are sorted and joined in
    pieces over many tasks, and only the pieces are hashed in one go, one
    after the other.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                groups = batch.assign(piece=batch["number"].astype(str)).groupby("key", sort=False)
                yield groups.agg(number=("number", "first"), piece=("piece", ",".join)).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for name, piece in zip(batch["key"], batch["piece"]):
                if name == current:
                    state.update(b"," + piece.encode())
                    continue
                if current is not None:
                    done.append((current, state.hexdigest()))
                current, state = name, hashlib.sha256(piece.encode())
            if done:
                yield pd.DataFrame(done, columns=["key", "digest"])
        if current is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["key", "digest"])

    rows = members.select(F.col(f"`{key}`").alias("key"), F.col(f"`{number}`").cast("long").alias("number"))
    dealt = rows.repartitionByRange("key", "number").sortWithinPartitions("key", "number")
    pieces = dealt.mapInPandas(join, "key string, number long, piece string")
    return pieces.repartition("key").sortWithinPartitions("key", "number").mapInPandas(digest, "key string, digest string")
