"""Text expressions: proper-casing names and splitting notes into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a new word starts when proper-casing, besides white
# space: [ ] ( ) { } / | \ < > ! ? @ " ^ # $ & ~ _ , . : ; * % + -
# The apostrophe is not among them, so O'NEIL becomes O'neil.
WORD_DELIMITERS = r"\s\[\](){}/|\\<>!?@" + '"' + r"^#$&~_,.:;*%+\-"


def title_case(value: str | Column, delimiters: str = WORD_DELIMITERS) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    The string is split just after each delimiter, each piece is re-cased and
    the pieces are joined again; NULL stays NULL and '' stays ''.
    """
    v = F.col(value) if isinstance(value, str) else value
    pieces = F.split(v, f"(?<=[{delimiters}])", -1)
    recased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(recased, "")


# A word in a note: a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def note_words(text: str | Column) -> Column:
    """Array of the lower-cased words of a text, in order, repeats kept.

    Words are found before lower-casing, so a letter whose lower-case form
    is not a single letter still stays inside its word.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(t, F.lit(f"({WORD_PATTERN})"), 1), lambda w: F.lower(w))
