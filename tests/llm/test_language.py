"""Languages of texts that training never saw."""

import random

import numpy as np
import pytest

from knockwise.llm import language, queries
from tests.llm.conftest import SYLLABLES, prose


def test_held_out_languages(spark, folder, rows):
    found = {r.doc_id: r for r in queries.identify_languages(spark, folder).collect()}
    assert len(found) == len({r[0] for r in rows})
    judged = [(lang, found[i]) for i, text, lang, _ in rows if i is not None and i < 1000 and found[i].held_out]
    assert np.mean([r.lang_pred == lang for lang, r in judged]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())
    for doc_id in (3000, 3001, 3002, 3003):  # no letters
        assert (found[doc_id].lang_pred, found[doc_id].score, found[doc_id].accepted) == ("und", 0.0, False)


def test_clean_documents_stay_and_foreign_ones_go(spark, docs, rows):
    model = language.train(docs)
    foreign = [(1, "привет как дела сегодня у нас хорошая погода", None), (2, "今日は天気がいいですね", None)]
    assert language.keep_identified(spark.createDataFrame(foreign, "doc_id long, text string, lang string"), model).isEmpty()
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns
    clean = [r for r in rows if r[0] is not None and r[0] < 3000]
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert np.mean([r[0] in ids for r in clean]) > 0.98


def test_copies_leave_the_sample_whole(spark):
    """Invented texts; nearly all German rows are copies of one."""
    rng = random.Random(5)
    german = [prose(rng, "de", 20) for _ in range(60)]
    rows = [(german[0], "de")] * 30_000 + [(t, "de") for t in german] + [(prose(rng, "en", 20), "en") for _ in range(60)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), per_language=50)
    found = [model.predict(prose(rng, "de", 20)) for _ in range(50)]
    assert np.mean([lang == "de" and accepted for lang, _, accepted in found]) > 0.95


@pytest.mark.parametrize("sample_texts", [80_000, 2300])
def test_every_language_is_learned(spark, sample_texts):
    """Many invented languages, each of a few syllables."""
    rng = random.Random(6)
    syllables = {f"x{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(8)] for i in range(230)}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(30))

    rows = [(text(lang), lang) for lang in syllables for _ in range(20)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), sample_texts=sample_texts)
    assert model.languages == sorted(syllables)
    found = [(lang, model.predict(text(lang))) for lang in syllables for _ in range(3)]
    assert np.mean([lang == f[0] and f[2] for lang, f in found]) > 0.95


def test_long_texts_are_read_whole(monkeypatch):
    text = prose(random.Random(2), "de", 400) + " Ünïcode x 12 y"
    whole = np.sort(np.concatenate(list(language.subwords(text))))
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 37)
    parts = list(language.subwords(text))
    assert len(parts) > 10
    assert np.array_equal(np.sort(np.concatenate(parts)), whole)


def test_nothing_to_learn_from(spark, empty_folder):
    assert queries.identify_languages(spark, empty_folder).count() == 0
    unlabelled = spark.createDataFrame([("some text", None)], "text string, lang string")
    model = language.train(unlabelled)
    assert model.predict("some text") == ("und", 0.0, False)
    assert sorted(SYLLABLES) == ["de", "en", "es"]
