"""Mixing sources to target weights by entropy balancing.

Every document starts with a rate of one copy.  The rates are changed as
little as possible, in terms of entropy, so that each source's words meet its
target and no document is taken more than twice.  The solution tilts the odds
of a document exponentially in its size, ``2 / (1 + exp(-tilt * size))``,
with one ``tilt`` per source: the dual variable of its word target.  Newton
steps find all tilts at once.  The dual is smooth and each source's word
count is concave above and convex below the starting point, so the steps
approach the solution from one side and need no damping.

Each step is one grouped sum over the counts of documents by source and size;
documents themselves are read once before and once after.

Rates become whole copies by sequential Poisson sampling: a document takes
the whole part of its rate, and documents are given one copy more in the
order of ``random number / fraction`` until the source's words come nearest
to the target.  Random numbers are hashes of the id and size, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knockwise.llm.common import broadcast_if_small, save, word_count

MOST_COPIES = 2
# A source's words are settled when they miss the target by less than this
# share; the rounding to whole copies then aims at the target itself.
TOLERANCE = 1e-3
# Documents of a source are ordered in so many steps when copies are rounded.
_STEPS = 1 << 16


def share_out(sources: DataFrame, *, share: float) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    The targets split ``share`` times all words by weight.  A source takes at
    most twice its words; what it leaves is shared out again by weight.
    """
    room = F.col("source_size") * MOST_COPIES
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    full, level = -1, 0.0
    while True:
        is_full = F.lit(level) * F.col("weight") >= room if full >= 0 else F.lit(False)
        taken, weight, now = sources.agg(
            F.coalesce(F.sum(F.when(is_full, room)), F.lit(0)),
            F.sum(F.when(~is_full, F.col("weight"))),
            F.count_if(is_full),
        ).first()
        if now == full or not weight:
            return sources.withColumn("target", F.least(F.lit(level) * F.col("weight"), room).cast("double") if weight else room.cast("double"))
        full, level = now, (budget - taken) / weight


def _rate(size: Column) -> Column:
    return F.when(F.col("full"), F.lit(float(MOST_COPIES))).otherwise(
        MOST_COPIES / (1 + F.exp(-F.col("tilt") * size / F.col("scale")))
    )


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``tilt``, ``scale`` and ``full`` to ``targets``: what ``_rate`` needs.

    ``sizes`` has ``source`` and ``size`` of every document.
    """
    cells = save(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")))
    state = save(
        targets.select(
            "*",
            F.lit(0.0).alias("tilt"),
            F.greatest(F.col("source_size") / F.col("docs"), F.lit(1.0)).alias("scale"),
            (F.col("target") >= F.col("source_size") * (MOST_COPIES - TOLERANCE)).alias("full"),
        )
    )
    while True:
        rate, words = _rate(F.col("size")), F.col("size") * F.col("docs")
        known = broadcast_if_small(state.select(F.col("source").alias("of"), "tilt", "scale", "full"))
        sums = (
            cells.join(known, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(
                F.sum(words * rate).alias("words"),
                F.sum(words * F.col("size") / F.col("scale") * rate * (1 - rate / MOST_COPIES)).alias("slope"),
            )
        )
        miss = F.col("target") - F.col("words")
        open_ = ~F.col("full") & (F.abs(miss) > TOLERANCE * F.col("target")) & (F.col("slope") > 0)
        stepped = save(
            state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").select(
                *(c for c in state.columns if c != "tilt"),
                # Rounded, as sums of doubles differ in their last digits from run to run.
                F.round(F.col("tilt") + F.when(open_, miss / F.col("slope")).otherwise(0.0), 9).alias("tilt"),
                F.coalesce(open_, F.lit(False)).alias("moved"),
            )
        )
        state = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return state


def _copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's plan, ``rate``, ``whole`` and ``step`` to rows with ``id``, ``source`` and ``size``."""
    known = broadcast_if_small(plan.withColumnRenamed("source", "of"))
    chance = (F.pmod(F.xxhash64(F.lit("mix"), "id", "size"), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    late = chance / F.col("part")
    return (
        rows.join(known, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("rate", _rate(F.col("size")))
        .withColumn("whole", F.floor("rate"))
        .withColumn("part", F.col("rate") - F.col("whole"))
        .withColumn("step", F.when(F.col("part") > 0, F.floor(late / (1 + late) * _STEPS)))
        .drop("part")
    )


def plan_mix(sizes: DataFrame, weights: DataFrame, *, share: float = 1.5) -> DataFrame:
    """One row per source: its size, target, tilt and the last ``step`` that gets one copy more.

    ``sizes`` has ``id``, ``source`` and ``size`` of every document and is
    read several times; ``weights`` has ``source`` and ``weight`` (above 0).
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    weighted = sources.join(
        weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of"))
    ).drop("of")
    plan = balance(sizes, save(share_out(save(weighted), share=share)))
    steps = (
        _copies(sizes, plan)
        .groupBy("source", "step")
        .agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("whole_words"))
    )
    order = Window.partitionBy("source").orderBy(F.col("step").asc_nulls_first())
    more = F.sum(F.when(F.col("step").isNotNull(), F.col("words")).otherwise(0)).over(order)
    cuts = (
        steps.withColumn("more", more)
        .withColumn("whole_words", F.sum("whole_words").over(Window.partitionBy("source")))
        .join(plan.select(F.col("source").alias("of"), "target"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("miss", F.abs(F.col("whole_words") + F.col("more") - F.col("target")))
        .withColumn("miss_without", F.abs(F.col("whole_words") - F.col("target")))
        .groupBy("of")
        .agg(F.min_by("step", F.struct("miss", "more")).alias("last"), F.min("miss").alias("miss"), F.first("miss_without").alias("miss_without"))
        .select("of", F.when(F.col("miss") < F.col("miss_without"), F.col("last")).alias("last"))
    )
    return save(plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))


def taken_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's plan and ``copies`` (0 to 2) to rows with ``id``, ``source`` and ``size``.

    An empty document counts no words and is kept once.
    """
    extra = F.coalesce((F.col("step") <= F.col("last")).cast("int"), F.lit(0))
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("whole") + extra).cast("int")
    return _copies(rows, plan).withColumn("copies", copies).drop("whole", "step", "last", "tilt", "scale", "full", "docs")


def document_sizes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    return docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{source_col}`").alias("source"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
    )


def repeating_weights(sizes: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the pattern repeats over the sources in code point order, NULL last.

    The numbering runs over one short row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in pattern))
    return sizes.select("source").distinct().select("source", F.get(weights, F.pmod(place, F.lit(len(pattern)))).alias("weight"))


def mix(
    docs: DataFrame,
    pattern: tuple[float, ...] = (5, 2, 1),
    *,
    share: float = 1.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    names = {"id_col": id_col, "text_col": text_col, "source_col": source_col}
    sizes = save(document_sizes(docs, **names))
    plan = plan_mix(sizes, repeating_weights(sizes, pattern), share=share)
    packed = docs.select(
        F.struct("*").alias("row"),
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{source_col}`").alias("source"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
    )
    taken = taken_copies(packed, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
