"""Source mixes, padded batches and shards hold what they promise on every row."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from knockwise.llm import mixing, packing, queries, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _targets(sizes):
    """Shares by weight, capped at twice the size, until nothing is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, budget = set(), 1.5 * sum(sizes.values())
    while True:
        rest = budget - sum(2 * sizes[s] for s in full)
        open_ = sum(w for s, w in weight.items() if s not in full)
        target = {s: 2 * sizes[s] if s in full else rest * weight[s] / open_ for s in names}
        above = {s for s in names if target[s] > 2 * sizes[s]}
        if not above - full:
            return target
        full |= above


def test_mix_meets_every_target(spark, folder, rows):
    found = queries.mix_sources(spark, folder).collect()
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    want = _targets(sizes)
    assert Counter((r.doc_id, r.size) for r in found) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    for source, target in want.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(target)
        halves = max((r.size for r in own if r.taken < 2 * r.size or r.rate < 2), default=0) / 2
        assert abs(sum(r.taken for r in own) - target) <= halves + 0.002 * target + 1
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    again = queries.mix_sources(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.taken) for r in again) == Counter((r.doc_id, r.size, r.taken) for r in found)


def test_mix_repeats_whole_rows(spark, folder, docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r.text or "")) for r in mixed.select("text").collect())
    assert words == sum(r.taken for r in queries.mix_sources(spark, folder).collect())


def test_bounds_have_the_least_padding():
    rng = random.Random(1)
    for _ in range(30):
        counts = np.array([rng.choice([0, 1, 5, 40]) for _ in range(9)])
        present = np.flatnonzero(counts)
        if not len(present):
            continue
        padding = lambda bounds: sum(n * (min(b for b in bounds if b >= i) - i) for i, n in enumerate(counts) if n)
        best = min(padding((*c, present[-1])) for c in combinations(present[:-1], min(2, len(present) - 1)))
        assert padding(packing.best_bounds(counts, 3)) == best
    assert packing.best_bounds(np.zeros(5, int), 3) == []


def test_pieces_fill_batches_and_make_up_the_texts(docs, rows, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    found = packing.pack(docs, context_words=100, batch_words=1000, buckets=4).collect()
    texts = defaultdict(list)
    for r in found:
        assert r.length == len(WORD.findall(r.text)) <= r.padded_length <= 100
        texts[r.id, r.piece].append(r.text)
    batches = defaultdict(list)
    for r in found:
        batches[r.batch_id].append(r)
    for batch in batches.values():
        assert len({r.padded_length for r in batch}) == 1
        assert sorted(r.position for r in batch) == list(range(len(batch)))
        assert len(batch) * batch[0].padded_length <= 1000
    assert len({r.padded_length for r in found}) == 4
    for doc_id, text, *_ in rows:
        if doc_id not in (None, 3007):
            joined = "".join(texts[doc_id, i][0] for i in range(sum(key[0] == doc_id for key in texts)))
            assert joined == (text or "")


def test_copies_lie_in_different_batches(docs):
    """A mix that takes every document twice."""
    once = docs.where("doc_id < 1000")
    found = packing.pack(once.unionByName(once), context_words=100, batch_words=1000, buckets=4).collect()
    batches, sizes = Counter((r.batch_id, r.id, r.piece) for r in found), Counter(r.padded_length for r in found)
    crowded = {b for (b, *_), n in batches.items() if n > 1}
    assert not [r for r in found if r.batch_id in crowded and sizes[r.padded_length] >= 2 * (1000 // max(1, r.padded_length))]


def test_shards_are_even_and_keep_equal_texts_together(spark, folder, rows):
    found = queries.shard_documents(spark, folder).collect()
    want = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == want
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(8))
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    assert len({(r.text_crc32, r.size) for r in found}) == len({(r.text_crc32, r.size, r.shard) for r in found})
    # The text of 9000 words and the 61 copies outweigh a shard each; six shards share the rest.
    totals = sorted(sum(r.size for r in own) for own in shards.values())
    assert totals[5] - totals[0] <= 100


def test_differencing_beats_dealing_in_turn():
    rng = random.Random(5)
    weights = [rng.randint(1, 10_000) for _ in range(400)]
    placed = sharding.karmarkar_karp(weights, 8)
    sums = np.bincount(placed, weights, 8)
    assert sums.max() - sums.min() <= 20
    assert sharding.karmarkar_karp([], 8) == []
    assert sharding.karmarkar_karp([7], 8) == [0]
    # The example of the method's authors' kind: 8 7 6 5 4 in two shards leaves 2.
    assert abs(np.diff(np.bincount(sharding.karmarkar_karp([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4]))[0]) == 2


def test_rows_are_numbered_without_gaps_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 7)
    rows = spark.range(200).selectExpr("id", "id % 3 AS shard")
    found = sharding.number_rows(rows, "shard", "id").collect()
    for shard in range(3):
        own = [r.slot for r in found if r.shard == shard]
        assert sorted(own) == list(range(len(own)))


def test_empty_tables(spark, empty_folder):
    assert queries.mix_sources(spark, empty_folder).count() == 0
    assert queries.pack_documents(spark, empty_folder).count() == 0
    assert queries.shard_documents(spark, empty_folder).count() == 0
