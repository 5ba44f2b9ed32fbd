"""Two tokenizers' tokens of the same texts, aligned by the bytes they cover.

One tokenizer is a byte-level BPE, the other a sentencepiece model; both start
a text with a space.  Their tokens are intervals on one line of bytes.  Sorted
by start, they fall into groups: a new group begins where a token starts at or
beyond the largest end so far.  Groups are the smallest stretches that both
tokenizers cut out whole.  Within a group every pair of overlapping tokens is
a link.

Links between the same two ids are counted over the whole corpus, which shows
what a token of one tokenizer usually corresponds to in the other.  Only the
commonest pairs are broadcast to the texts; as they are those that hold at
least a fixed share of all links, there is a fixed number of them at most.
The links of all other pairs, none of which is common, are joined by a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwise.llm.common import save, save_table

# Splits a text into the pieces within which a byte-level BPE merges.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Id pairs with fewer links than this part of all links are not broadcast.
COMMON_PAIRS = 200_000
_CHARS_AT_ONCE = 1 << 20
_ID_BITS = 20
SCHEMA = "id {}, groups array<struct<a:array<int>,b:array<int>>>, links array<struct<a:int,b:int,times:int>>"


def byte_letters() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class TokenizerPair:
    """The contents of both tokenizers' files; each process builds the tokenizers once."""

    byte_bpe: str
    piece_model: bytes

    def __getstate__(self):
        return {"byte_bpe": self.byte_bpe, "piece_model": self.piece_model}

    @cached_property
    def _bytes_a(self) -> list[bytes]:
        model = json.loads(self.byte_bpe)["model"]
        letters, vocabulary = byte_letters(), model["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level BPE must number its tokens in the order of its merges")
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            if all(c in letters for c in token):
                table[number] = bytes(letters[c] for c in token)
        # Special tokens stand behind the merges and are never made from a text.
        return table[: (merged or [255])[-1] + 1]

    @cached_property
    def _encoder_a(self):
        import tiktoken

        ranks = {token: i for i, token in enumerate(self._bytes_a) if token}
        return tiktoken.Encoding("byte-bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _encoder_b(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def _bytes_b(self) -> list[bytes]:
        model = self._encoder_b
        names = map(model.id_to_piece, range(model.get_piece_size()))
        return [
            bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]

    @cached_property
    def _lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(t) for t in table], np.int64) for table in (self._bytes_a, self._bytes_b))

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Both tokenizers' ids of every text; none where they don't spell out a space and the text."""
        found = []
        for text, b in zip(texts, self._encoder_b.encode([t or "" for t in texts], num_threads=1)):
            spelt = f" {text}".encode()
            a = self._encoder_a.encode_ordinary(f" {text}") if text else []
            same = all(
                b"".join(map(table.__getitem__, ids)) == spelt for table, ids in ((self._bytes_a, a), (self._bytes_b, b))
            )
            found.append((a, b) if text and same else ([], []))
        return found

    def align(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
        """``groups`` and ``links`` of every text."""
        pairs = self.encode(texts)
        a, b = (np.concatenate([np.zeros(0, np.int64), *(np.array(p[side], np.int64) for p in pairs)]) for side in (0, 1))
        # Both sides cover the same bytes text by text, so all texts can lie on one line.
        end_a, end_b = self._lengths[0][a].cumsum(), self._lengths[1][b].cumsum()
        start_a, start_b = end_a - self._lengths[0][a], end_b - self._lengths[1][b]
        first_a, first_b = (np.cumsum([0, *(len(p[side]) for p in pairs)]) for side in (0, 1))
        group_a, group_b, groups = coalesce(start_a, end_a, start_b, end_b)
        cuts = np.arange(groups + 1)
        whole = pa.StructArray.from_arrays(
            [_lists(np.searchsorted(group_a, cuts), a), _lists(np.searchsorted(group_b, cuts), b)], ["a", "b"]
        )
        starts = np.append(group_a, groups)[first_a]
        left, right = overlaps(start_a, end_a, start_b, end_b)
        owner = np.searchsorted(first_a, left, side="right") - 1
        key, times = np.unique((owner << 2 * _ID_BITS) | (a[left] << _ID_BITS) | b[right], return_counts=True)
        mask = (1 << _ID_BITS) - 1
        columns = [(key >> _ID_BITS) & mask, key & mask, times]
        links = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], ["a", "b", "times"])
        bounds = np.searchsorted(key >> 2 * _ID_BITS, np.arange(len(texts) + 1))
        return _lists(starts, whole), _lists(bounds, links)


def _lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    if isinstance(values, np.ndarray):
        values = pa.array(values.astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def coalesce(
    start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """The group of every interval of both sides, and the number of groups."""
    start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    begins = np.ones(len(order), bool)
    begins[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = begins.cumsum() - 1
    return group[: len(start_a)], group[len(start_a) :], int(begins.sum())


def overlaps(
    start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all overlapping intervals of two gapless rows of intervals."""
    first = np.searchsorted(end_b, start_a, side="right")
    count = np.searchsorted(start_b, end_a, side="left") - first
    left = np.repeat(np.arange(len(start_a)), count)
    return left, np.arange(len(left)) - np.repeat(count.cumsum() - count - first, count)


def read_tokenizers(spark: SparkSession, byte_bpe: str, piece_model: str) -> TokenizerPair:
    """Both tokenizers from their files, which only the driver or Spark's readers need to reach."""
    files = [bytes(spark.read.format("binaryFile").load(p).select("content").first()[0]) for p in (byte_bpe, piece_model)]
    return TokenizerPair(files[0].decode(), files[1])


def align(docs: DataFrame, tokenizers: TokenizerPair, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``groups`` and ``links`` of every row.

    ``groups`` holds for every stretch that both tokenizers cut out whole the
    ids ``a`` and ``b`` of its tokens, ``links`` every pair of ids with
    overlapping tokens and how many ``times`` they do.  Texts that are NULL
    or empty, or that a tokenizer doesn't give back byte by byte, have
    neither.  Repeated rows and ids all come back; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.cumsum([len(t or "") for t in texts])
            # A bounded amount of text at a time, or a single text.
            cuts = [0, *(np.flatnonzero(np.diff(sizes // _CHARS_AT_ONCE)) + 1).tolist(), len(texts)]
            for begin, end in zip(cuts, cuts[1:]):
                columns = [batch.column(0)[begin:end], *shared.value.align(texts[begin:end])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "groups", "links"])

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return source.mapInArrow(aligned, SCHEMA.format(source.schema["id"].dataType.simpleString()))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The columns of ``aligned`` with ``links`` replaced by figures over the whole corpus.

    A pair's count is the number of links between its two ids in all texts.
    ``n_links`` is the number of a text's links, ``count_sum`` the sum of
    their counts, and ``n_best`` how many of them have the highest count of
    their ``b`` id, ties included.  All are 0 for texts without links.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in aligned.columns if c != "links"))
    # Written once, so that the row numbers stay what they are.
    saved = save_table(aligned.select(F.monotonically_increasing_id().alias("row"), rest.alias("rest"), "links"))
    links = saved.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("total"))
    counts = save(counts)
    highest = counts.groupBy("b").agg(F.max("total").alias("highest"))
    weights = save(counts.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best")))
    common = F.col("total") >= F.lit((weights.agg(F.sum("total")).first()[0] or 0) / COMMON_PAIRS)
    found = links.join(F.broadcast(weights.where(common)), ["a", "b"], "left")
    rare = found.where("total IS NULL").select("row", "a", "b", "times").join(weights.where(~common), ["a", "b"])
    figures = (
        found.where("total IS NOT NULL")
        .unionByName(rare)
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("total")).alias("count_sum"),
        )
    )
    zero = F.lit(0).cast("long")
    named = [F.coalesce(c, zero).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return saved.select("row", "rest").join(figures, "row", "left").select("rest.*", *named)
