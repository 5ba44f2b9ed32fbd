"""From made-up documents to batches, through all stages."""

from collections import Counter, defaultdict

import corpus_pipeline


def test_run(spark, folder, rows):
    found = corpus_pipeline.run(spark, folder).collect()
    source = {r[0]: r for r in rows if r[0] not in (None, 3007)}
    pieces = defaultdict(list)
    for r in found:
        pieces[r.doc_id, r.piece].append(r.text)
    taken = {i: len(pieces[i, 0]) for i, _ in list(pieces) if i in source}
    texts = Counter()
    for i, copies in taken.items():
        assert 1 <= copies <= 2
        whole = "".join(pieces[i, p][0] for p in range(sum(key[0] == i for key in pieces)))
        assert whole == source[i][1]
        texts[whole] += 1
    # Of equal texts one is left, and none without letters.
    assert max(texts.values()) == 1 and not taken.keys() & {3000, 3001, 3002, 3003}
    assert sum(1000 <= i < 2000 for i in taken) <= 1
    # Of two texts that differ in one word of hundreds one is left.
    near = [sum(2000 + 2 * i + j in taken for j in (0, 1)) for i in range(20)]
    assert near.count(2) <= 6 and sum(near) >= 10
    assert len({source[i][3] for i in taken}) >= 5
    batches = defaultdict(list)
    for r in found:
        batches[r.batch_id].append(r.padded_length)
    assert all(len(set(b)) == 1 and len(b) * b[0] <= 16_384 for b in batches.values())
