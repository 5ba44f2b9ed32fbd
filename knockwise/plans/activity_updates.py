"""The precinct map layer, kept up to date batch by batch.

Stored are not the contacts but what the layer needs of them: attempts and
successes per precinct, day and door.  A new batch adds rows of this kind and
only the precinct-days it touches are totalled again.  Which batches were
applied is written last, so an update that stops halfway counts for nothing
and can be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwise.operators.versions import latest_versions
from knockwise.plans.precincts import (
    DEFAULT_CUTOFF,
    DEFAULT_STATE,
    KEYS,
    door_counts,
    door_totals,
    map_layer,
    precinct_day_base,
)
from knockwise.sources.folders import FOLD_AFTER, FolderTable

_DOOR = [*KEYS, "address"]


def _add_doors(doors: DataFrame) -> DataFrame:
    return doors.groupBy(*_DOOR).agg(
        F.sum("attempted").alias("attempted"), F.sum("canvassed").alias("canvassed"), F.max("reached").alias("reached")
    )


def update_precinct_activity(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    number: int,
    registrations: DataFrame,
    precinct_xwalk: DataFrame,
    persons: DataFrame,
    *,
    state: str = DEFAULT_STATE,
) -> bool:
    """Add the canvass rows of batch ``number`` to the report under ``path``.

    Returns False, changing nothing, if a batch of this number was applied
    before.  Batches may come in any order, one at a time; the people and
    precinct tables must be those of the earlier ones.
    """
    index = FolderTable(spark, f"{path}/applied")
    applied = _applied(index)
    if number in applied:
        return False
    folder = f"{path}/batches/{number}-{uuid.uuid4().hex[:8]}"
    base = precinct_day_base(batch, registrations, precinct_xwalk, state)
    door_counts(base, persons, KEYS).write.parquet(f"{folder}/doors")
    new = spark.read.parquet(f"{folder}/doors")
    touched = new.select(*(F.col(k).alias(f"new_{k}") for k in KEYS)).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in KEYS]
    stored = _stored(spark, [*applied.values(), folder], "doors")
    totals = door_totals(_add_doors(stored.join(touched, same, "left_semi")), KEYS)
    totals.withColumn("version", F.lit(len(applied))).write.parquet(f"{folder}/totals")
    applied[number] = folder
    if len(set(applied.values())) > FOLD_AFTER:
        folder = f"{path}/batches/folded-{uuid.uuid4().hex[:8]}"
        _add_doors(_stored(spark, applied.values(), "doors")).write.parquet(f"{folder}/doors")
        _newest_totals(spark, applied.values()).write.parquet(f"{folder}/totals")
        applied = dict.fromkeys(applied, folder)
    index.write(spark.createDataFrame(list(applied.items()), "batch long, folder string").coalesce(1), "whole")
    return True


def _applied(index: FolderTable) -> dict[int, str]:
    """The folder that holds each applied batch."""
    known = index.read()
    return {} if known is None else {r["batch"]: r["folder"] for r in known.collect()}


def _stored(spark: SparkSession, folders: Iterable[str], part: str) -> DataFrame:
    return spark.read.parquet(*(f"{folder}/{part}" for folder in sorted(set(folders))))


def _newest_totals(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    return latest_versions(_stored(spark, folders, "totals"), KEYS, "version")


def read_precinct_activity(
    spark: SparkSession, path: str, precinct_geo: DataFrame, *, cutoff: dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """The stored map layer per precinct and day, as if counted from all applied batches at once."""
    applied = _applied(FolderTable(spark, f"{path}/applied"))
    if not applied:
        raise FileNotFoundError(f"no batch was applied under {path}")
    return map_layer(_newest_totals(spark, applied.values()), precinct_geo, cutoff=cutoff)
