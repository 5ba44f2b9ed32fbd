"""Reports whose work must not gather in one task when one voter or word is very frequent."""

from knockwise.plans import notes
from tests.frames import TS, frame


def test_words_are_summed_without_a_sum_per_note(spark):
    # Invented notes; note 1 comes twice.
    day = TS("2025-06-01")
    rows = [(1, 5, "Rent, rent. AGUA", day), (1, 5, "Rent, rent. AGUA", day), (2, 5, "rent 3x", day), (3, 5, None, day)]
    found = notes.note_keyword_counts(frame(spark, "notes", rows))
    assert {r.word: (r.notes, r.occurrences) for r in found.collect()} == {"rent": (2, 3), "agua": (1, 1), "x": (1, 1)}
    # One aggregate drops repeated notes, the other sums by word.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2
