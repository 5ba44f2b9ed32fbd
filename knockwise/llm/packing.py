"""Packing texts into padded batches of similar length.

Texts longer than a training context are cut between words into pieces of
that many words.  A batch holds pieces of one length bucket, each padded to
the bucket's upper bound, and as many of them as its budget of padded words
allows.  The bounds are those with the least padding over the whole corpus,
found by dynamic programming over the global histogram of lengths.  It has one
entry per length up to the context, whatever the size of the corpus.

The pieces of a bucket are dealt by hash to groups of bounded size and
batches form inside these, so no bucket passes through one task.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knockwise.llm.common import WORD, word_count

# Pieces that are numbered together.
GROUP_PIECES = 4_000


def best_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least padding.

    ``counts[i]`` is the number of pieces of length ``i``; the last bound is
    the longest length that occurs.
    """
    present = np.flatnonzero(counts)
    if not len(present):
        return []
    lengths = present.astype(float)
    pieces = np.concatenate([[0.0], np.cumsum(counts[present], dtype=float)])
    words = np.concatenate([[0.0], np.cumsum(counts[present] * lengths)])
    n = len(present)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0.0
    cuts = []
    for _ in range(min(buckets, n)):
        best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        best[0] = 0.0
        for end in range(1, n + 1):
            padding = lengths[end - 1] * (pieces[end] - pieces[:end]) - (words[end] - words[:end])
            total = cost[:end] + padding
            cut[end] = int(total.argmin())
            best[end] = total[cut[end]]
        cost = best
        cuts.append(cut)
    bounds, end = [], n
    for cut in reversed(cuts):
        if end:
            bounds.append(int(present[end - 1]))
            end = cut[end]
    return bounds[::-1]


def _pieces(text: Column, context_words: int) -> Column:
    """The text cut between words; only texts beyond the context reach Python."""
    cut = re.compile(rf"[\x20\x09-\x0D]*+(?:{WORD}+[\x20\x09-\x0D]*+){{1,{context_words}}}+")

    @F.pandas_udf("array<string>")
    def pieces_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else cut.findall(t))

    long = F.when(word_count(text) > context_words, text)
    return F.coalesce(pieces_of(long), F.array(text))


def length_counts(docs: DataFrame, context_words: int, text_col: str = "text") -> np.ndarray:
    """Number of pieces by length, 0 to ``context_words``."""
    words = docs.select(word_count(F.col(f"`{text_col}`")).alias("words"))
    full, rest = F.floor(F.col("words") / context_words), F.col("words") % context_words
    parts = F.array(
        F.struct(F.lit(context_words).cast("long").alias("length"), full.alias("n")),
        F.struct(rest.alias("length"), ((rest > 0) | (F.col("words") == 0)).cast("long").alias("n")),
    )
    counts = np.zeros(context_words + 1, np.int64)
    rows = words.select(F.inline(parts)).where("n > 0").groupBy("length").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # at most context_words + 1 rows
        counts[row["length"]] = row["n"]
    return counts


def pack(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    context_words: int = 2048,
    batch_words: int = 16_384,
    buckets: int = 8,
) -> DataFrame:
    """One row per piece: ``id``, ``piece``, ``text``, ``length``, ``padded_length``, ``batch_id`` and ``position``.

    The pieces of a text in order make up the text.  An empty or NULL text is
    one piece of length 0.
    """
    counts = length_counts(docs, context_words, text_col)
    bounds = best_bounds(counts, buckets)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    pieces = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("whole")).select(
        "id", F.posexplode(_pieces(F.col("whole"), context_words)).alias("piece", "text")
    )
    bound, groups = F.lit(None).cast("int"), F.lit(1)
    low = [-1, *bounds]
    for before, b in reversed(list(zip(low, bounds))):
        inside = F.col("length") <= b
        bound = F.when(inside, F.lit(b)).otherwise(bound)
        groups = F.when(inside, F.lit(1 + int(counts[before + 1 : b + 1].sum()) // GROUP_PIECES)).otherwise(groups)
    order = F.xxhash64("id", "piece", "length")
    dealt = (
        pieces.withColumn("length", word_count(F.col("text")))
        .withColumn("padded_length", bound)
        .withColumn("dealt", F.pmod(order, groups))
        # Both windows below work on these partitions, so texts are shuffled once.
        .repartition("padded_length", "dealt")
    )
    # A mix repeats documents: second copies follow after all first ones, so that they land in other batches.
    copy = F.row_number().over(Window.partitionBy("padded_length", "dealt", "id", "piece").orderBy("length"))
    nth = F.row_number().over(Window.partitionBy("padded_length", "dealt").orderBy("copy", order, "id", "piece")) - 1
    each = F.greatest(F.lit(1), F.floor(F.lit(batch_words) / F.greatest("padded_length", F.lit(1))))
    return (
        dealt.withColumn("copy", copy)
        .withColumn("nth", nth)
        .withColumn("batch_id", F.concat_ws("-", "padded_length", "dealt", F.floor(F.col("nth") / each)))
        .withColumn("position", (F.col("nth") % each).cast("int"))
        .select("id", "piece", "text", "length", "padded_length", "batch_id", "position")
    )
