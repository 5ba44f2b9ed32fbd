"""Exact and near duplicates against brute-force versions."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from knockwise.llm import exact_dedup, queries, simhash
from knockwise.llm.common import may_hold, save


def test_every_copy_names_the_one_that_stays(spark, folder, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    found = queries.mark_exact_copies(spark, folder).collect()
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    kept = Counter(r.text_sha256 for r in found if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_copies_keeps_one_whole_row_each(docs, rows):
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert Counter(texts) == Counter({text or "" for _, text, *_ in rows})


def test_few_unique_texts_pass_for_repeated_ones(spark):
    """The filter of repeated groups grows with them, and never misses one."""
    for n in (1_000, 3_000_000):
        keys = save(spark.range(n).select(F.xxhash64("id").alias("key")))
        rows = spark.range(n - 1_000, n + 99_000).withColumn("key", F.xxhash64("id"))
        found = may_hold(rows, "key", keys, "known").where("known")
        assert found.where(F.col("id") < n).count() == 1_000
        assert found.count() < 1_000 + 5_000


def _fingerprint(text, shingle=4):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in low.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(ids, prints, max_bits):
    """Smallest id reachable, by flooding over all pairs."""
    left, named = set(range(len(ids))), {}
    while left:
        todo, group = [left.pop()], []
        while todo:
            i = todo.pop()
            group.append(i)
            near = {j for j in left if (prints[i] ^ prints[j]).bit_count() <= max_bits}
            left -= near
            todo += near
        lowest = min((ids[i] for i in group if ids[i] is not None), default=None)
        named |= dict.fromkeys(group, lowest)
    return [named[i] for i in range(len(ids))]


def test_near_duplicates_match_all_pairs(spark, folder, rows):
    ids, prints = [r[0] for r in rows], [_fingerprint(r[1]) for r in rows]
    want = Counter(zip(ids, (f"{p:016x}" for p in prints), _groups(ids, prints, 4)))
    found = queries.group_similar_texts(spark, folder).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == want


def test_crowded_blocks_are_dealt_out_without_losing_links(spark):
    rng = np.random.default_rng(3)
    centre = int(rng.integers(1 << 62))
    prints = {centre ^ sum(1 << int(b) for b in rng.choice(63, 5, replace=False)) for _ in range(300)}
    prints |= {int(x) for x in rng.integers(1 << 62, size=200)}
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.node: r.component for r in simhash.link_fingerprints(frame, max_bits=4, part_rows=40).collect()}
    want = dict(zip(prints, _groups(prints, prints, 4)))
    assert {p: found.get(p, p) for p in prints} == want


def test_one_row_of_each_near_duplicate_group_stays(spark, docs, rows):
    left = simhash.drop_near_duplicates(exact_dedup.drop_copies(docs))
    assert left.columns == docs.columns
    kept = left.select("doc_id", "text").collect()
    prints = [_fingerprint(r.text) for r in kept]
    assert len(set(_groups(list(range(len(kept))), prints, 4))) == len(kept)
    all_prints = [_fingerprint(r[1]) for r in rows]
    assert len(kept) == len(set(_groups(list(range(len(rows))), all_prints, 4)))


def test_empty_tables(spark, empty_folder):
    assert queries.mark_exact_copies(spark, empty_folder).count() == 0
    assert queries.group_similar_texts(spark, empty_folder).count() == 0
