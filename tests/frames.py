"""Small hand-built tables with the declared schemas (invented rows for tests)."""

from __future__ import annotations

import datetime as dt

from knockwise.sources.tables import SCHEMAS


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def TS(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])
