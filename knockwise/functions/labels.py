"""Labelling and recoding expressions.

All of these are plain ``Column`` expressions evaluated inside whole-stage
code generation; none needs Python at run time.  Matching is exact and
case-sensitive unless a function says otherwise, because the reports count
the raw labels exactly as the CRM exported them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "Canvassed"
NOT_SUCCESS = "Not Canvassed"

# Age bands of the demographic reports: (low, high, label).  Closed bands
# include both bounds; the open lowest band is "below high" and the open
# highest band is "low or more".  A fractional age between two closed bands
# matches none of them and stays NULL.
AGE_BANDS: tuple[tuple[float | None, float | None, str], ...] = (
    (None, 18, "under 18"),
    (18, 24, "18-24"),
    (25, 34, "25-34"),
    (35, 44, "35-44"),
    (45, 54, "45-54"),
    (55, 64, "55-64"),
    (65, None, "65+"),
)

# Gender values kept as they are; everything else becomes "unknown".
GENDER_KEPT = ("male", "female")
GENDER_FALLBACK = "unknown"

# Race codes of the voter file and the labels shown on charts.
RACE_LABELS: dict[str, str] = {
    "unknown": "Unknown",
    "asian": "AAPI",
    "black": "Black",
    "caucasian": "White",
    "hispanic": "Latinx",
    "nativeAmerican": "Native American",
}
RACE_NULL_LABEL = "Unknown"

# Income bands of the modelled income score, lowest first.
INCOME_ORDER = (
    "Less than $20,000",
    "$20,000 - $30,000",
    "$30,000 - $50,000",
    "$50,000 - $75,000",
    "$75,000 - $100,000",
    "$100,000 - $150,000",
    "Greater than $150,000",
)

PRE_PRIMARY = "pre-primary"
POST_PRIMARY = "post-primary"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_success(result: str | Column, success: str = SUCCESS) -> Column:
    """True when the result is exactly the success label, False otherwise, NULL for NULL."""
    return col(result) == F.lit(success)


def outcome_label(result: str | Column, success: str = SUCCESS) -> Column:
    """'Canvassed' / 'Not Canvassed'; a NULL result stays NULL."""
    r = col(result)
    return F.when(r == success, F.lit(SUCCESS)).when(r != success, F.lit(NOT_SUCCESS))


def outcome_label_default(result: str | Column, success: str = SUCCESS) -> Column:
    """'Canvassed' / 'Not Canvassed'; a NULL result counts as 'Not Canvassed'."""
    return F.when(col(result) == success, F.lit(SUCCESS)).otherwise(F.lit(NOT_SUCCESS))


def bucket_ranges(
    value: str | Column, bands: Sequence[tuple[float | None, float | None, str]] = AGE_BANDS
) -> Column:
    """Label a number by ranges; the first matching band wins, no match is NULL.

    ``(None, hi)`` means ``value < hi``, ``(lo, None)`` means ``value >= lo``
    and ``(lo, hi)`` means ``lo <= value <= hi``.
    """
    v = col(value)
    expr = None
    for lo, hi, label in bands:
        if lo is None:
            cond = v < hi
        elif hi is None:
            cond = v >= lo
        else:
            cond = v.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_bucket(age: str | Column) -> Column:
    """Age band label of the demographic reports."""
    return bucket_ranges(age, AGE_BANDS)


def recode_allowlist(value: str | Column, allowed: Iterable[str], fallback: str) -> Column:
    """Keep listed values; anything else, NULL included, becomes ``fallback``."""
    v = col(value)
    return F.when(v.isin(list(allowed)), v).otherwise(F.lit(fallback))


def gender_label(gender: str | Column) -> Column:
    return recode_allowlist(gender, GENDER_KEPT, GENDER_FALLBACK)


def recode_map(value: str | Column, mapping: Mapping[str, str], null_label: str | None = None) -> Column:
    """Relabel listed values, pass others through, optionally label NULL."""
    v = col(value)
    expr = None
    for source, target in mapping.items():
        cond = v == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    if null_label is not None:
        expr = expr.when(v.isNull(), F.lit(null_label)) if expr is not None else F.when(
            v.isNull(), F.lit(null_label)
        )
    return v if expr is None else expr.otherwise(v)


def race_label(race: str | Column) -> Column:
    return recode_map(race, RACE_LABELS, null_label=RACE_NULL_LABEL)


def survey_labels(candidate: str = "Candidate") -> dict[str, str]:
    """Relabelling of survey answers for one candidate's support question."""
    return {
        "strong support": f"Strong {candidate}",
        "lean support": f"Lean {candidate}",
        "weak support": f"Weak {candidate}",
        "no response": "No Response",
        "unsure": "Undecided",
    }


def survey_response_label(response: str | Column, candidate: str = "Candidate") -> Column:
    return recode_map(response, survey_labels(candidate))


def strip_quotes(value: str | Column) -> Column:
    """Remove every double-quote character, so quoted and plain spellings merge."""
    return F.replace(col(value), F.lit('"'), F.lit(""))


def category_rank(value: str | Column, labels: Sequence[str]) -> Column:
    """1-based position of a value in ``labels``; NULL when absent or NULL."""
    arr = F.array(*[F.lit(x) for x in labels])
    return F.nullif(F.array_position(arr, col(value)), F.lit(0))


def as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def wall_clock(value: _dt.datetime | _dt.date) -> Column:
    """A TIMESTAMP_NTZ literal with exactly this wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it when it is compared with TIMESTAMP_NTZ columns.
    """
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def clock_micros(time: str | Column) -> Column:
    """Microseconds from 1970 to a wall-clock time, whatever the session's time zone."""
    t = col(time)
    seconds = F.datediff(t, F.lit(_dt.date(1970, 1, 1))) * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def phase_tag(day: str | Column, cutoff: str | _dt.date) -> Column:
    """'pre-primary' on or before the cutoff day, 'post-primary' after it, NULL without a day."""
    d, cut = col(day), F.lit(as_date(cutoff))
    return F.when(d <= cut, F.lit(PRE_PRIMARY)).when(d > cut, F.lit(POST_PRIMARY))


def starts_with_any(value: str | Column, prefixes: Iterable[str]) -> Column:
    """OR of case-sensitive prefix tests; Parquet scans receive it as StringStartsWith."""
    v = col(value)
    return reduce(lambda a, b: a | b, [v.startswith(p) for p in prefixes])


def week_start(ts: str | Column) -> Column:
    """Monday on or before the day of a date or timestamp."""
    return F.date_trunc("week", col(ts)).cast("date")


def month_start(ts: str | Column) -> Column:
    return F.trunc(col(ts).cast("date"), "month")
