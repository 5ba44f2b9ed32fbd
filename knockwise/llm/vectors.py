"""Near-duplicate embeddings by lattice hashing.

In each of several tables a random projection takes a unit vector to eight
dimensions, where the nearest points of the E8 lattice are decoded.  A vector
enters the cell of its nearest point and those of the next nearest, so that a
close pair split by a cell border still meets.  Within a cell the cosine of
every pair is computed in double precision and held against the threshold.

With the default settings a pair right at a cosine of 0.9 meets in 99 of 100
cases and a closer one practically always.

Equal vectors are collapsed first.  Cells that very many vectors share are
dealt out over several tasks.  A pair that meets in several cells counts in
the one with the lowest key, so tasks return counts and a few connecting
links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.llm.blocks import deal_blocks, merge_labels, sorted_groups
from knockwise.llm.common import save
from knockwise.operators.components import linked_components

TABLES = 4
PROBES = 6
# Projected unit vectors are stretched by this before decoding.
SPREAD = 0.8
PART_ROWS = 8_192
_ROWS_AT_ONCE = 256
_TWO_OF_FOUR = list(combinations(range(4), 2))


def nearest_lattice_points(points: np.ndarray, probes: int) -> np.ndarray:
    """Up to 14 E8 points near each 8-dimensional point, nearest first, in halves.

    E8 is the integer points with an even sum and the same moved by one half
    in every dimension.  In each of the two sets, rounding gives the nearest
    point if the sum is even; otherwise one coordinate must be rounded the
    other way.  Further points turn one or two more coordinates.
    """
    row = np.arange(len(points))
    found, far = [], []
    for shift in (0.0, 0.5):
        rounded = np.rint(points - shift)
        error = points - shift - rounded
        turn = np.where(error >= 0, 1.0, -1.0)
        price = 1 - 2 * np.abs(error)
        cheapest = np.argsort(price, axis=1, kind="stable")
        distance = (error**2).sum(axis=1)
        odd = rounded.sum(axis=1) % 2 == 1
        for k in range(7):
            flips = np.zeros_like(points)
            one = cheapest[:, k]
            flips[row[odd], one[odd]] = 1
            if k:
                for which in _TWO_OF_FOUR[k - 1]:
                    flips[row[~odd], cheapest[~odd, which]] = 1
            found.append(2 * (rounded + flips * turn + shift))
            far.append(distance + (flips * price).sum(axis=1))
    best = np.argsort(np.stack(far, axis=1), axis=1, kind="stable")[:, :probes]
    return np.take_along_axis(np.stack(found, axis=1), best[:, :, None], axis=1).astype(np.int64)


def cell_keys(units: np.ndarray, *, tables: int = TABLES, probes: int = PROBES, spread: float = SPREAD) -> np.ndarray:
    """The hashed lattice cells of unit vectors, ``tables * probes`` each."""
    dims = units.shape[1]
    random = np.random.default_rng(dims)
    factors = random.integers(1, 1 << 62, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = []
    for table in range(tables):
        points = nearest_lattice_points(units @ random.normal(0, spread, (dims, 8)), probes)
        hashed = np.full(points.shape[:2], 1 + table + dims * tables, np.uint64)
        for i in range(8):
            hashed = (hashed ^ points[:, :, i].view(np.uint64)) * factors[i]
            hashed ^= hashed >> np.uint64(29)
        keys.append(hashed.view(np.int64))
    return np.concatenate(keys, axis=1)


def _as_units(vectors: pd.Series) -> np.ndarray:
    raw = np.stack([np.frombuffer(v, np.float32) for v in vectors]).astype(float)
    # Scaling by the largest component keeps very short and very long vectors finite.
    raw /= np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each usable vector as bytes, with its cells."""
    for batch in batches:
        for _, same in batch.groupby(batch["vector"].map(len), sort=True):
            packed = same["vector"].map(lambda v: np.asarray(v, np.float32).tobytes())
            cells = cell_keys(_as_units(packed))
            yield pd.DataFrame(
                {"node": same["node"], "copies": same["copies"], "vector": packed, "cells": list(cells), "keys": [c.tobytes() for c in cells]}
            )


def count_links(units: np.ndarray, keys: np.ndarray, copies: np.ndarray, part: np.ndarray, cell: int, least: float):
    """Links among the vectors of one cell that no lower cell has: counts, and a representative each.

    Vectors of different parts are compared with each other only, unless all
    are of one part.
    """
    n, split = len(units), part[0] != part[-1]
    counts, label = np.zeros(n, np.int64), np.arange(n)
    border = int(np.searchsorted(part, part[-1])) if split else 0
    for at in range(0, border or n, _ROWS_AT_ONCE):
        rows = np.arange(at, min(at + _ROWS_AT_ONCE, border or n))
        start = border or at
        close = units[rows] @ units[start:].T >= least
        if not split:
            close &= np.arange(start, n)[None, :] > rows[:, None]
        if not close.any():
            continue
        a, b = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        fresh = close[np.ix_(a, b)]
        left, right = keys[rows[a]], keys[start + b]
        lower = np.intersect1d(left[left < cell], right[right < cell])
        for key in lower:
            fresh[np.ix_((left == key).any(axis=1), (right == key).any(axis=1))] = False
        i, j = np.nonzero(fresh)
        i, j = rows[a[i]], start + b[j]
        counts += np.bincount(i, copies[j], n).astype(np.int64) + np.bincount(j, copies[i], n).astype(np.int64)
        label = merge_labels(label, [(i, j)])
    return counts, label


def link_vectors(nodes: DataFrame, *, least: float = 0.9, part_rows: int = PART_ROWS) -> DataFrame:
    """``node``, ``links`` and ``other`` for distinct vectors: partial counts, and links that connect groups.

    ``nodes`` has ``node``, ``vector`` and ``copies``.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in sorted_groups(batches, ["cell", "first", "second"]):
            sizes = frame.groupby("group")["node"].transform("size")
            for _, rows in frame[sizes > 1].groupby("group", sort=False):
                rows = rows.sort_values("part", kind="stable")
                part = rows["part"].to_numpy()
                if part[0] == part[-1] and rows["first"].iloc[0] != rows["second"].iloc[0]:
                    continue
                widths = rows["vector"].map(len).to_numpy()
                rows = rows[widths == widths[0]]
                keys = np.stack([np.frombuffer(k, np.int64) for k in rows["keys"]])
                counts, label = count_links(
                    _as_units(rows["vector"]), keys, rows["copies"].to_numpy(), rows["part"].to_numpy(), rows["cell"].iloc[0], least
                )
                node = rows["node"].to_numpy()
                some = counts > 0
                if some.any():
                    yield pd.DataFrame({"node": node[some], "links": counts[some], "other": node[label[some]]})

    cells = nodes.mapInPandas(_cells, "node long, copies long, vector binary, cells array<long>, keys binary")
    rows = save(cells).select("node", "copies", "vector", "keys", F.explode("cells").alias("cell"))
    dealt = deal_blocks(rows, "cell", spread="node", part_rows=part_rows)
    return dealt.mapInPandas(compare, "node long, links long, other long")


def near_duplicates(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """One row per vector: ``id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``least``,
    ``component_id`` is the smallest id reachable and ``kept`` marks the
    vector with that id.  Vectors that are NULL, empty or zero or that hold a
    NULL or a number that is not finite link with nothing.
    """
    vector = F.col(f"`{vector_col}`").cast("array<float>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0)
    rows = save(
        vectors.select(F.col(f"`{id_col}`").alias("id"), F.when(usable, vector).alias("vector")).withColumn(
            "node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))
        )
    )
    nodes = save(
        rows.where("node IS NOT NULL")
        .groupBy("node", "vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("lowest"))
    )
    found = save(link_vectors(nodes, least=least))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = linked_components(found.select("node", "other"))
    known = (
        nodes.select("node", "copies", "lowest")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            "node",
            "lowest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    known = save(known)
    lowest = known.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = known.join(lowest, "component").select("node", "n_links", "component_id")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "node").join(named, "node", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
