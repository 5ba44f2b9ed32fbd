"""As-of join: each row with the latest event of its key up to its time.

A key may hold a large share of all events, so its whole history is never
sorted in one task.  Time is cut into bands.  Within a band, rows find the
latest event by a running maximum; the events of earlier bands count only
through the last one of each band, a short list per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_event(rows: DataFrame, events: DataFrame, key: str, at: str, *, band: int, name: str = "latest") -> DataFrame:
    """Add ``name``, a struct of the latest event's other columns, to ``rows``.

    Both tables have ``key`` and ``at``, a whole number; ``band`` is the
    length of a band on that scale.  An event at a row's own time counts.  Of
    events at one time, that with the largest other columns, compared from
    left to right, is the latest.  Rows without an event get NULL.
    """
    own_band = F.floor(F.col(at) / band).alias("__band")
    others = [c for c in events.columns if c not in (key, at)]
    asked = rows.select(key, at, own_band, F.struct(*rows.columns).alias("__row"))
    known = events.select(key, at, own_band, F.struct(at, F.struct(*others).alias("event")).alias("__event"))
    both = asked.unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "__band").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("__within", F.max("__event").over(so_far)).where("__row IS NOT NULL")
    bands = both.groupBy(key, "__band").agg(F.max("__event").alias("__last"))
    earlier = Window.partitionBy(key).orderBy("__band").rowsBetween(Window.unboundedPreceding, -1)
    before = bands.select(key, "__band", F.max("__last").over(earlier).alias("__before"))
    same = within[key].eqNullSafe(before[key]) & within["__band"].eqNullSafe(before["__band"])
    return within.join(before, same).select("__row.*", F.coalesce("__within", "__before")["event"].alias(name))
