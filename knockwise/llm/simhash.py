"""Near-duplicates by SimHash, searched through pivot distance tables.

Every text gets a 64-bit fingerprint, the majority bits of its hashed word
shingles.  Two texts are linked when their fingerprints differ in at most
``max_bits`` bits, and groups are the connected components of these links.

Equal fingerprints are first collapsed.  Cut into ``max_bits`` + 2 blocks,
two linked fingerprints agree in at least two blocks, so only fingerprints
that share two blocks are compared.  For these a table holds the Hamming
distances to many reference fingerprints.  As the distance of two
fingerprints is at least the difference of their distances to any reference,
rows are sorted by the first reference, walked only as far as that distance
allows, and a pair is verified bit by bit only if no reference rules it out.
A pair of blocks that very many fingerprints share is dealt out over several tasks,
every part against every other.  Tasks return links that connect what they
found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.llm.blocks import deal_blocks, merge_labels, sorted_groups
from knockwise.llm.common import save, without
from knockwise.operators.components import linked_components

PIVOTS = 16
# A part of a shared block that one task compares with another part.
PART_ROWS = 16_384
SHINGLE_SEED = 42
_HASHES_AT_ONCE = 1 << 17
_PAIRS_AT_ONCE = 1 << 20
# Lower-cases ASCII letters in UTF-8 bytes and leaves all other bytes.
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 majority bits of the XXH64 hashes of a text's word shingles.

    ASCII letters are lower-cased and words are split at ASCII white space.
    A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    flat = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1], ends[span - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        pairs = zip(starts[at : at + _HASHES_AT_ONCE].tolist(), ends[at : at + _HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(flat[a:b], SHINGLE_SEED) for a, b in pairs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(majority.view("<u8")[0])


def add_fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int) -> DataFrame:
    """``id``, ``text_hash`` (tells rows apart that share an id) and ``fingerprint`` (a signed long) of every row."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    text = F.col(f"`{text_col}`")
    return docs.select(
        F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_hash"), of_text(text).alias("fingerprint")
    )


def _pivots() -> np.ndarray:
    """Reference fingerprints: the first outputs of a splitmix64 generator."""
    state = np.arange(1, PIVOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


def link_groups(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For every fingerprint the index of a representative that links connect it with.

    ``groups`` are ascending integers; only fingerprints of one group are compared.
    """
    table = np.bitwise_count(prints[:, None] ^ _pivots()[None, :]).astype(np.int16)
    order = np.lexsort((table[:, 0], groups))
    prints, groups, table = prints[order], groups[order], table[order]
    label = np.arange(len(prints))
    active, step, waiting, held = np.arange(len(prints) - 1), 1, [], 0
    while len(active):
        active = active[active + step < len(prints)]
        near = (groups[active + step] == groups[active]) & (table[active + step, 0] - table[active, 0] <= max_bits)
        active = active[near]
        left = active[label[active] != label[active + step]]
        right = left + step
        for column in range(1, PIVOTS):
            if not len(left):
                break
            fits = np.abs(table[left, column] - table[right, column]) <= max_bits
            left, right = left[fits], right[fits]
        linked = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        waiting.append((left[linked], right[linked]))
        held += int(linked.sum())
        if held >= min(_PAIRS_AT_ONCE, len(prints)) or not len(active):
            label = merge_labels(label, waiting)
            waiting, held = [], 0
        step += 1
    label = merge_labels(label, waiting)
    found = np.empty(len(order), np.int64)
    found[order] = order[label]
    return found


def link_fingerprints(prints: DataFrame, *, max_bits: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``node, component`` of distinct ``fingerprint`` values that are linked with another one."""
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [
        F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - (high - low)) for low, high in zip(edges, edges[1:])
    ]
    pairs = combinations(range(blocks), 2)
    keys = F.array(*(F.struct(F.lit(i * blocks + j).alias("blocks"), bits[i].alias("one"), bits[j].alias("two")) for i, j in pairs))
    rows = prints.select("fingerprint", F.explode(keys).alias("key")).select(
        F.xxhash64("key").alias("key"), "fingerprint"
    )

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in sorted_groups(batches, ["key", "first", "second"]):
            values = part["fingerprint"].to_numpy()
            found = values[link_groups(values.view(np.uint64), part["group"].to_numpy(), max_bits)]
            linked = found != values
            yield pd.DataFrame({"a": values[linked], "b": found[linked]})

    dealt = deal_blocks(rows, "key", spread="fingerprint", part_rows=part_rows)
    return linked_components(dealt.mapInPandas(connect, "a long, b long"))


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per input row: ``id``, ``text_hash``, ``fingerprint``, ``component`` and ``component_id``.

    ``component`` is a number that names the group and ``component_id`` is the smallest id reachable through links, the row's own
    included (NULL only if all ids of the group are NULL).  Texts without
    words, NULL among them, share fingerprint 0.
    """
    rows = save(add_fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words))
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("lowest"))
    linked = link_fingerprints(prints.select("fingerprint"), max_bits=max_bits)
    joined = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = save(joined)
    lowest = joined.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = joined.join(lowest, "component").select("fingerprint", "component", "component_id")
    return rows.join(named, "fingerprint").select("id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The row with the smallest id of every group, with all its columns.

    If the smallest id occurs with several texts in one group, the one with
    the smallest hash stays.  Rows equal in id and text are one document here
    and all stay, so remove exact copies first.
    """
    found = save(near_duplicates(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, max_bits=max_bits))
    best = found.groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "text_hash")).alias("best")
    )
    losers = found.join(best, "component").where(
        ~(F.col("id").eqNullSafe(F.col("best.id")) & (F.col("text_hash") == F.col("best.text_hash")))
    )
    hashed = docs.select(F.struct("*").alias("row"), F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"))
    return without(hashed, losers.select("id", "text_hash"), ["id", "text_hash"]).select("row.*")
