"""Conversation-note reports: latest note, word counts and term search.

Notes are free text of any length; every report reads whole texts.  Words
are maximal runs of Unicode letters, lower-cased, extracted by a JVM regex
so no text crosses into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.functions.labels import clock_micros
from knockwise.functions.text import note_words
from knockwise.operators.asof import latest_event
from knockwise.plans.crm import current_walks

DEFAULT_TERMS = ("water", "rent", "agua")

# "scale 3 to 7" or "from 3 to 7 on the scale", with numbers from 0 to 10.  The
# greedy start makes the last one in a note count, even if two overlap.
_NUMBERS = r"(?:10|\d)\s+to\s+(?:10|\d)"
RATING = (
    rf"(?is)\A.*(?<![\p{{L}}\p{{Nd}}])(scale\s+{_NUMBERS}|from\s+{_NUMBERS}\s+on\s+the\s+scale)(?![\p{{L}}\p{{Nd}}])"
)
_DAY_MICROS = 86_400_000_000


def _unique_notes(notes: DataFrame) -> DataFrame:
    """One row per note_id (rows sharing a note_id are copies)."""
    return notes.groupBy("note_id").agg(
        F.first("crm_id").alias("crm_id"),
        F.first("note_text").alias("note_text"),
        F.first("created_at").alias("created_at"),
    )


def latest_note_per_person(notes: DataFrame) -> DataFrame:
    """Most recent non-blank note per CRM voter; ties go to the larger note id."""
    substantive = notes.where(F.col("crm_id").isNotNull() & F.col("note_text").rlike(r"\S"))
    latest = substantive.groupBy("crm_id").agg(
        F.max_by(F.struct("note_id", "created_at", "note_text"), F.struct("created_at", "note_id")).alias("n")
    )
    return latest.select("crm_id", "n.note_id", "n.created_at", "n.note_text")


def note_keyword_counts(notes: DataFrame) -> DataFrame:
    """Per word: notes that contain it and total occurrences.

    The words of a note are sorted within its row, so the first of each run of
    equal words stands for the note.  Tasks then only hold one sum per word,
    not one per word and note.
    """
    words = _unique_notes(notes).select(F.array_sort(note_words("note_text")).alias("w"))
    words = words.select("w", F.posexplode("w").alias("place", "word"))
    first = (F.col("place") == 0) | (F.col("word") != F.get("w", F.col("place") - 1))
    return words.select("word", first.alias("first")).groupBy("word").agg(
        F.count_if("first").alias("notes"), F.count(F.lit(1)).alias("occurrences")
    )


def notes_search(notes: DataFrame, *, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Notes whose words include any of the terms, one row per (note, term).

    Terms are few and fixed per run; each note's word array is tested with
    ``array_contains`` per term, and repeated notes are dropped among the
    matches, so neither words nor texts are shuffled.
    """
    words = notes.select("note_id", "crm_id", "created_at", note_words("note_text").alias("w"))
    matches = F.filter(
        F.array(*[F.lit(t) for t in dict.fromkeys(t.lower() for t in terms)]), lambda t: F.array_contains(F.col("w"), t)
    )
    found = words.select("note_id", F.explode(matches).alias("term"), "crm_id", "created_at")
    return found.dropDuplicates(["note_id", "term"])


def note_ratings(notes: DataFrame) -> DataFrame:
    """(note_id, crm_id, created_at, before, after): the last support rating of each note that has one."""
    rated = notes.select("note_id", "crm_id", "created_at", F.regexp_extract("note_text", RATING, 1).alias("rating"))
    numbers = F.regexp_extract_all("rating", F.lit(r"\d+"), F.lit(0))
    return (
        rated.where("rating != ''")
        .dropDuplicates(["note_id"])
        .select("note_id", "crm_id", "created_at", numbers[0].cast("int").alias("before"), numbers[1].cast("int").alias("after"))
    )


def persuasion_by_canvasser(notes: DataFrame, contacts: DataFrame, crm_codes: DataFrame) -> DataFrame:
    """How voters' support moved in each canvasser's conversations, by the ratings in notes.

    A note belongs to the voter's latest successful walk up to the time it was
    written; notes without one are left out.
    """
    talks = current_walks(contacts, crm_codes).where("success AND crm_id IS NOT NULL")
    talks = talks.select("crm_id", clock_micros("contacted_at").alias("at"), "contact_id", "canvassed_by")
    ratings = note_ratings(notes).where("crm_id IS NOT NULL")
    ratings = ratings.select("crm_id", clock_micros("created_at").alias("at"), "before", "after")
    held = latest_event(ratings, talks, "crm_id", "at", band=_DAY_MICROS, name="talk").where("talk IS NOT NULL")
    return held.groupBy("talk.canvassed_by").agg(
        F.count(F.lit(1)).alias("rated_notes"),
        F.avg("before").alias("mean_before"),
        F.avg("after").alias("mean_after"),
        F.count_if(F.col("after") > F.col("before")).alias("raised"),
        F.count_if(F.col("after") < F.col("before")).alias("lowered"),
    )
