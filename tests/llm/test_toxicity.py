"""Toxic texts are found from labels of whole texts, and so are their sentences."""

import random
import zlib

import numpy as np
import pytest

from knockwise.llm import queries, toxicity
from tests.llm.conftest import prose

# Made up for the test: words that stand for insults.
INSULTS = ["grobnik", "plonkard", "snivelot", "drumblegit"]


def sentences(rng, lang, n):
    return [prose(rng, lang, rng.randint(4, 12)).capitalize() for _ in range(n)]


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Invented texts; a third have one sentence with an insult, and a few labels are wrong."""
    rng, rows, labels, where = random.Random(5), [], [], {}
    for i in range(900):
        text = sentences(rng, rng.choice(["en", "de", "es"]), rng.choice([3, 10, 40]))
        if i % 3 == 0:
            where[i] = k = rng.randrange(len(text))
            words = text[k].split()
            words.insert(rng.randrange(1, len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "ish"]))
            text[k] = " ".join(words)
            where[i] = text[k]
        rows.append((i, ". ".join(text) + "."))
        labels.append((i, int(i % 3 == 0) if i % 50 != 1 else 1))
    rows += [(1001, None), (1002, ""), (1003, "!!! 123 \n\n"), (1004, "x" * 300_000), (1005, "so it is. " * 30_000)]
    rows += [(None, "no id here"), (5, "the same id again")]
    labels += [(0, None), (None, 1), (7777, 1), (1001, 0), (3, 1)]
    path = str(tmp_path_factory.mktemp("toxic"))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, dict(rows), where, len(rows)


def test_held_out_texts_and_their_sentences(spark, labelled):
    path, texts, where, n = labelled
    found = queries.score_toxicity(spark, path).collect()
    assert len(found) == n
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 900 and r.doc_id != 5 and r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in held) and len(held) > 200
    toxic = [r for r in held if r.doc_id % 3 == 0]
    assert np.mean([r.predicted for r in toxic]) > 0.95
    assert np.mean([r.predicted for r in held if r.doc_id % 3]) < 0.03
    exact = [r for r in toxic if [texts[r.doc_id][s.start : s.end].strip() for s in r.sentences] == [where[r.doc_id]]]
    assert len(exact) > 0.9 * len(toxic)
    odd = {r.doc_id: r for r in found if (r.doc_id or 0) > 1000}
    assert all(not r.predicted and not r.sentences for r in odd.values())


def test_noisy_or():
    """The score is the chance that the leak or any sentence offends."""
    model = toxicity.ToxicityModel({"bad": 2.0, "wors*": 3.0}, -1.0, 0.25)
    score, spans = model.judge("All is well. A bad one! Worse and bad? Fine")
    first, second = 1 / (1 + np.exp(-1.0)), 1 / (1 + np.exp(-4.0))
    assert score == pytest.approx(1 - 0.75 * (1 - first) * (1 - second))
    assert [(a, b) for a, b, _ in spans] == [(12, 22), (23, 37)]
    assert model.judge(None) == model.judge("") == (0.25, [])


def test_long_runs_are_cut_between_words():
    text = "word " * 500 + "y" * 1000
    pieces = [m.group() for m in toxicity.SENTENCE.finditer(text)]
    assert "".join(pieces) == text and max(map(len, pieces)) <= 400
    assert all(set(p.split()) == {"word"} for p in pieces[:6])


def test_nothing_to_learn_from(spark, docs, empty_folder):
    assert queries.score_toxicity(spark, empty_folder).count() == 0
    clean = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.judge(docs, toxicity.train(docs, clean)).collect()} == {0.0}
