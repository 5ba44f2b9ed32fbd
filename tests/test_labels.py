"""Label and recode expressions on hand-built rows, including odd values."""

from knockwise.functions.labels import (
    age_bucket,
    gender_label,
    outcome_label,
    outcome_label_default,
    phase_tag,
    race_label,
    strip_quotes,
    survey_response_label,
)
from knockwise.functions.text import note_words, title_case


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_age_bands_edges(spark):
    ages = [(-1.0,), (0.0,), (17.0,), (17.5,), (18.0,), (24.0,), (24.5,), (25.0,), (64.0,), (65.0,), (118.0,), (None,)]
    got = _one(spark, age_bucket("age"), ages, "age double")
    assert got == [
        "under 18", "under 18", "under 18", "under 18", "18-24", "18-24", None, "25-34", "55-64", "65+", "65+", None,
    ]


def test_outcomes_keep_or_default_null(spark):
    rows = [("Canvassed",), ("canvassed",), ("Canvassed ",), ("Not Home",), (None,)]
    assert _one(spark, outcome_label("r"), rows, "r string") == [
        "Canvassed", "Not Canvassed", "Not Canvassed", "Not Canvassed", None,
    ]
    assert _one(spark, outcome_label_default("r"), rows, "r string")[-1] == "Not Canvassed"


def test_gender_and_race_recodes(spark):
    genders = [("male",), ("female",), ("Male",), ("female ",), ("nonbinary",), (None,)]
    assert _one(spark, gender_label("g"), genders, "g string") == [
        "male", "female", "unknown", "unknown", "unknown", "unknown",
    ]
    races = [("asian",), ("black",), ("caucasian",), ("hispanic",), ("nativeAmerican",), ("unknown",), (None,),
             ("other",), ("Asian",)]
    assert _one(spark, race_label("r"), races, "r string") == [
        "AAPI", "Black", "White", "Latinx", "Native American", "Unknown", "Unknown", "other", "Asian",
    ]


def test_survey_relabel_is_exact(spark):
    rows = [("strong support",), ("Strong Support",), ("lean support",), ("weak support",), ("no response",),
            ("unsure",), ("Undecided",), (None,)]
    assert _one(spark, survey_response_label("r", "Pat"), rows, "r string") == [
        "Strong Pat", "Strong Support", "Lean Pat", "Weak Pat", "No Response", "Undecided", "Undecided", None,
    ]


def test_strip_quotes_and_phase(spark):
    assert _one(spark, strip_quotes("b"), [('"$20,000 - $30,000"',), (None,)], "b string") == ["$20,000 - $30,000", None]
    import datetime as dt

    days = [(dt.date(2025, 7, 15),), (dt.date(2025, 7, 16),), (None,)]
    assert _one(spark, phase_tag("d", "2025-07-15"), days, "d date") == ["pre-primary", "post-primary", None]


def test_title_case_breaks_on_punctuation_not_apostrophe(spark):
    # Invented names and addresses.
    rows = [("ANNE-MARIE",), ("o'neil",), ("P.O. BOX 4/A",), ("mary  jo",), ("JOSÉ",), ("",), (None,), ("3RD st",)]
    assert _one(spark, title_case("s"), rows, "s string") == [
        "Anne-Marie", "O'neil", "P.O. Box 4/A", "Mary  Jo", "José", "", None, "3rd St",
    ]


def test_note_words_are_letter_runs(spark):
    # Invented note text mixing languages, digits, an apostrophe and an emoji.
    rows = [("Habló de AGUA y la renta—$900! don't 🙂 Español",), (None,), ("   ",)]
    got = _one(spark, note_words("t"), rows, "t string")
    assert got[0] == ["habló", "de", "agua", "y", "la", "renta", "don", "t", "español"]
    assert got[1] is None and got[2] == []
