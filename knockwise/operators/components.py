"""Connected components, on Spark.

``linked_components`` takes a list of links and alternates two steps until
nothing changes.  In the first, every node hangs its larger neighbours on the
smallest node it knows; in the second, every node hangs itself and its
smaller neighbours there.  Each pair of steps at least roughly halves the
distance to the smallest member, so a chain of any length settles in a number
of rounds that grows with the logarithm of its length.  The links of a round
are checkpointed to the shared folder, which cuts the lineage and lets a lost
executor be replaced without repeating earlier rounds.

Both steps are grouped minimums and joins on the node.  The minimums are
combined before the shuffle and skewed joins are split by adaptive
execution; no neighbour list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.session import checkpoint_root


def linked_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has a link.

    ``links`` has two columns of one orderable type, in any direction and
    with any repeats; NULL ends and links of a node with itself are ignored.
    Returns ``node, component``, with one row per node that is linked to
    another one.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
        .distinct()
        .checkpoint()
    )
    seen = _signature(edges)
    while True:
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
        now = _signature(edges)
        if now == seen:
            return edges.select("node", F.col("parent").alias("component")).unionByName(
                edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
            )
        seen = now


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    lowest = both.groupBy("node").agg(F.min("parent").alias("low"))
    return (
        both.join(lowest, "node")
        .where(F.col("parent") > F.col("node"))
        .select(F.col("parent").alias("node"), F.least("low", "node").alias("parent"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("parent").alias("low"))
    moved = edges.join(lowest, "node").where(F.col("parent") != F.col("low"))
    return (
        moved.select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        .unionByName(lowest.select("node", F.col("low").alias("parent")))
        .distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first())


def connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every member with the smallest member id of its component.

    ``members`` has one column ``member``; ``edges`` has ``member`` and
    ``key``, and members that share a key are linked.  Returns
    ``member, component``.
    """
    checkpoint_root(members.sparkSession)
    edges = edges.select("member", "key").distinct().checkpoint()
    smallest = edges.groupBy("key").agg(F.min("member").alias("first"))
    links = edges.join(smallest, "key").select("member", "first")
    found = linked_components(links).withColumnRenamed("node", "member")
    return (
        members.select("member")
        .distinct()
        .join(found, "member", "left")
        .select("member", F.coalesce("component", "member").alias("component"))
    )


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of members sharing the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
