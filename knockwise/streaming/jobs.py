"""Streaming jobs over export landing folders and the CRM sync feed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from knockwise.functions.labels import wall_clock
from knockwise.operators.upsert import read_current, upsert_versions
from knockwise.plans.crm import DEFAULT_AFTER, MAP_PREFIXES, walk_scope_daily
from knockwise.sources.exports import (
    CSV_READ_OPTIONS,
    normalize_header,
    restore_empty_strings,
    typed_canvass_rows,
)
from knockwise.sources.folders import FolderTable
from knockwise.sources.tables import SCHEMAS

EXPORT_HEADER = ("DWID", "Date Canvassed", "Result")


def export_stream(spark: SparkSession, landing: str, header: Sequence[str] = EXPORT_HEADER) -> DataFrame:
    """Typed canvass rows from CSV exports landing in a folder, read as a stream.

    Streams need a declared schema: the landing folder's exports share one
    header, given as ``header``.  The stream fails at a file with another one,
    as its columns would be taken for others.
    """
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
    raw = restore_empty_strings(
        spark.readStream.options(**CSV_READ_OPTIONS, enforceSchema="false").schema(schema).csv(landing)
    )
    renamed = raw.toDF(*[normalize_header(h) for h in header])
    typed = typed_canvass_rows(renamed)
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS["canvass_results"].fields])


def start_exports_to_staging(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    *,
    path: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every landed export row to a staging table, exactly once.

    Progress (which files were loaded) lives in ``checkpoint``; restarting
    with the same checkpoint picks up only files that landed since.
    """
    writer = export_stream(spark, landing).writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if path:
        writer = writer.option("path", path)
    return writer.toTable(table)


def contact_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """CRM contact rows from Parquet files landing in a folder, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS["contacts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_contacts_upsert(
    spark: SparkSession,
    contacts: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest version of each contact id in a keyed table.

    Each micro-batch is merged with :func:`upsert_versions`; a replayed batch
    merges to the same table, so a restart after a failure cannot double or
    lose a version.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_versions(batch.sparkSession, batch, table_path, number=batch_id)

    writer = contacts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def walk_count_deltas(
    batch: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    crm_codes: DataFrame,
    *,
    after: dt.date | str = DEFAULT_AFTER,
    prefixes: Sequence[str] = MAP_PREFIXES,
) -> DataFrame:
    """Walk attempts and successes per (pctnum, contact_date) of one batch of contact rows.

    The batch is reduced per (crm_id, day) before the voter-base join, so a
    CRM id holding a large share of a batch costs one row per day.
    """
    scoped = walk_scope_daily(batch, voter_base, precinct_xwalk, crm_codes, after=after, prefixes=prefixes)
    return scoped.groupBy("pctnum", F.col("day").alias("contact_date")).agg(
        F.sum("attempts").alias("attempts"), F.sum("contacts").alias("contacts")
    )


def start_walk_counts(
    spark: SparkSession,
    contacts: DataFrame,
    voter_base: DataFrame,
    precinct_xwalk: DataFrame,
    crm_codes: DataFrame,
    root: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running walk totals of a contact stream under ``root``.

    Every micro-batch adds its counts to the totals of the batch before it
    and writes the sums as a new whole table of one row per precinct and day.
    A batch that is repeated after a failure starts from the same totals, so
    it cannot add twice.  Late rows simply add to their day.  Read the totals
    with :func:`walk_counts_table`.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        table = FolderTable(batch.sparkSession, root)
        counts = walk_count_deltas(batch, voter_base, precinct_xwalk, crm_codes)
        before = table.read(before=batch_id)
        if before is not None:
            counts = _added_up(before.unionByName(counts))
        table.write(counts, "whole", batch_id)

    writer = contacts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("pctnum", "contact_date").agg(
        F.sum("attempts").alias("attempts"), F.sum("contacts").alias("contacts")
    )


def walk_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """Running totals per (pctnum, contact_date).  Raises before the first batch."""
    totals = FolderTable(spark, root).read()
    if totals is None:
        raise FileNotFoundError(f"no totals under {root}")
    return totals


HOURLY_LATENESS = dt.timedelta(days=7)
MEMBER = ("canvassed_by", "hour_start", "contact_id")
_MEMBERS = "canvassed_by long, hour_start timestamp_ntz, contact_id long, close_at timestamp_ntz, close_day date"


def hourly_members(contacts: DataFrame, lateness: dt.timedelta = HOURLY_LATENESS) -> DataFrame:
    """(canvassed_by, hour_start, contact_id, close_at, modified_at) of rows that count.

    A row belongs to the hour containing contacted_at and counts only if it
    was synced no later than ``lateness`` after that hour ended, whatever
    position it arrives in.
    """
    hour_start = F.date_trunc("hour", F.col("contacted_at")).cast("timestamp_ntz")
    close_at = hour_start + F.expr("INTERVAL 1 HOUR") + F.lit(lateness)
    rows = contacts.where(F.col("canvassed_by").isNotNull() & F.col("contacted_at").isNotNull()).select(
        "canvassed_by", hour_start.alias("hour_start"), "contact_id", close_at.alias("close_at"), "modified_at"
    )
    return rows.where(F.col("modified_at") <= F.col("close_at"))


def _by_day(members: DataFrame) -> DataFrame:
    """Members with each closing day in one task, so that a day's folder gets one file, not one from every task."""
    return members.repartition(members.sparkSession.sparkContext.defaultParallelism, "close_day")


def _hourly_counts(members: DataFrame) -> DataFrame:
    distinct = members.select(*MEMBER).distinct()
    return distinct.groupBy("canvassed_by", "hour_start").agg(F.count(F.lit(1)).alias("contacts"))


def start_canvasser_hourly(
    spark: SparkSession,
    contacts: DataFrame,
    root: str,
    checkpoint: str,
    *,
    lateness: dt.timedelta = HOURLY_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly distinct-contact counts per canvasser, emitting each hour once it closes.

    Each micro-batch adds its counting rows to a members table (distinct
    canvasser, hour and contact id), stored by the day an hour closes.  The
    feed clock is the largest sync time seen.  Hours that the clock has
    passed since the batch before are counted and emitted, and so are closed
    hours that the batch adds to; only the closing days of these hours are read.
    The clock is saved last: a batch that stops anywhere before is repeated
    from the same clock and emits the same hours.
    """
    window = ["canvassed_by", "hour_start"]

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        members, clocks = FolderTable(session, f"{root}/members", _MEMBERS), FolderTable(session, f"{root}/clock")
        known = clocks.read(before=batch_id)
        previous = known.agg(F.max("clock")).first()[0] if known is not None else None
        latest = batch.agg(F.max("modified_at")).first()[0]
        clock = max((c for c in (previous, latest) if c is not None), default=None)
        rows = hourly_members(batch, lateness).select(*MEMBER, "close_at").distinct()
        members.write(_by_day(rows.withColumn("close_day", F.to_date("close_at"))), "part", batch_id, "close_day")
        if clock is None:
            return
        closed = members.read().where(
            (F.col("close_at") < wall_clock(clock)) & (F.col("close_day") <= F.to_date(wall_clock(clock)))
        )
        changed = rows.where(F.col("close_at") < wall_clock(clock)).select(F.to_date("close_at").alias("day")).distinct()
        days = [r["day"] for r in changed.collect()]
        due = F.col("close_day").isin(days) if days else F.lit(False)
        if previous is not None:
            due |= F.col("close_day") >= F.to_date(wall_clock(previous))
        counts = _hourly_counts(closed.where(due if previous is not None else F.lit(True)))
        upsert_versions(session, counts, f"{root}/hourly", key=window, order="contacts", number=batch_id)
        members.fold(lambda stored: _by_day(stored.distinct()), "close_day")
        clocks.write(session.createDataFrame([(clock,)], "clock timestamp_ntz"), "whole", batch_id)

    writer = contacts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_canvasser_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The hours emitted so far, each with its latest count."""
    return read_current(spark, f"{root}/hourly", key=["canvassed_by", "hour_start"], order="contacts")


def close_all_hours(spark: SparkSession, root: str) -> DataFrame:
    """Count every hour, open ones too, as at the end of a feed.

    The counts are written to a table of their own and returned from there;
    the stream can go on afterwards.
    """
    members, final = FolderTable(spark, f"{root}/members", _MEMBERS).read(), FolderTable(spark, f"{root}/final")
    if members is None:
        raise FileNotFoundError(f"no hours under {root}")
    final.write(_hourly_counts(members), "whole")
    return final.read()
