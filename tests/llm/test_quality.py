"""Quality scores separate texts that training never saw."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from knockwise.llm import quality, queries
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def labelled_folder(spark, tmp_path_factory):
    """Invented good prose, and bad texts: shouting, symbols and repeated words."""
    rng, rows, labels = random.Random(4), [], []
    for i in range(600):
        text, good = prose(rng, "en", rng.choice([10, 50, 200])), i % 3 > 0
        if not good:
            words = text.split()
            text = (text.upper(), " ".join(w + "$$$" for w in words), " ".join(w for w in words for _ in range(4)))[i // 3 % 3]
        rows.append((i, text))
        labels.append((i, int(good)))
    rows += [(700, None), (701, ""), (None, "no id"), (702, "x" * 300_000), (5, "same id again")]
    labels += [(0, None), (None, 1), (1, 1), (999, 0)]
    path = tmp_path_factory.mktemp("labelled")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path), len(rows)


def test_held_out_quality(spark, labelled_folder):
    path, n = labelled_folder
    found = queries.score_quality(spark, path).collect()
    assert len(found) == n
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 600 and r.doc_id != 5 and r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in held) and len(held) > 80
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.95


def test_interactions_are_learned():
    """Neither figure tells anything alone, both together tell all."""
    rng = np.random.default_rng(0)
    figures = rng.uniform(size=(3000, 3))
    good = ((figures[:, 0] > 0.5) ^ (figures[:, 1] > 0.5)).astype(float)
    model = quality.boost(figures[:2000], good[:2000], pairs=1)
    assert list(model.pairs) == [(0, 1)]
    assert ((model.score(figures[2000:]) > 0.5) == good[2000:]).mean() > 0.93


def test_copies_weigh_in_the_sample_without_filling_it(spark, monkeypatch):
    """A third of the rows are copies of one, whatever its figures hash to."""
    drawn = []
    monkeypatch.setattr(quality, "boost", lambda *columns: drawn.append(columns))
    for hot in range(6):
        ids = spark.range(30_000).withColumn("n", F.when(F.col("id") % 3 == 0, -1.0 - hot).otherwise(F.col("id")))
        figures = F.array_repeat(F.col("n").cast("double"), len(quality.FEATURES)).alias("figures")
        quality.train(ids.select(figures, (F.col("n") < 0).cast("int").alias("good")), sample_rows=900)
        rows, good, weight = drawn.pop()
        assert 500 < len(rows) < 700
        assert weight[rows[:, 0] < 0].tolist() == [pytest.approx(300)]
        assert good.sum() == 1 and (weight[good == 0] == 1).all()


def test_nothing_to_learn_from(spark, empty_folder):
    assert queries.score_quality(spark, empty_folder).count() == 0
