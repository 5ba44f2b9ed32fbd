"""One-run dashboard refresh and printable walk lists.

``refresh_dashboard`` merges new exports, reloads the staging table and
republishes every dashboard report from one run configuration.  Each run
loads its own staging table version and writes every report once, to a folder
of its own.  Only when all are written does a small index name them as the
published ones, so a failing step leaves the earlier reports in place.  Any
later session reads them with ``read_report``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knockwise.plans import crm, demographics, history, precincts, surveys
from knockwise.sources.exports import merge_exports, read_csv_folder, write_csv
from knockwise.sources.folders import FolderTable
from knockwise.sources.staging import load_staging, publish
from knockwise.sources.tables import Tables


@dataclass(frozen=True)
class RunConfig:
    """Parameters shared by one refresh run."""

    tables_folder: str
    staging_table: str
    reports_path: str
    staging_path: str | None = None
    state: str = "AZ"
    cutoff: dt.date = dt.date(2025, 7, 15)
    district: int = 7
    candidate: str = "Candidate"
    crm_after: dt.date = dt.date(2025, 1, 1)
    map_prefixes: tuple[str, ...] = crm.MAP_PREFIXES
    notes_prefixes: tuple[str, ...] = crm.NOTES_PREFIXES


def dashboard_reports(canvass: DataFrame, t: Tables, c: RunConfig) -> dict[str, DataFrame]:
    """Every dashboard report, reading canvass rows from ``canvass``."""
    return {
        "precinct_activity": precincts.precinct_activity(
            canvass, t.registrations, t.precinct_xwalk, t.persons, t.precinct_geo, state=c.state, cutoff=c.cutoff
        ),
        "district_activity": precincts.district_activity(
            canvass, t.registrations, t.precinct_xwalk, t.precinct_geo,
            state=c.state, cutoff=c.cutoff, district=c.district,
        ),
        "outcomes_by_age": demographics.outcomes_by_age(canvass, t.person_attributes),
        "outcomes_by_gender": demographics.outcomes_by_gender(canvass, t.person_attributes),
        "outcomes_by_race": demographics.outcomes_by_race(canvass, t.person_attributes),
        "outcomes_by_income": demographics.outcomes_by_income(canvass, t.person_attributes),
        "propensity_distribution": demographics.propensity_distribution(canvass, t.person_attributes),
        "survey_tally": surveys.survey_tally(t.survey_responses, candidate=c.candidate),
        "walk_totals": crm.walk_totals(
            t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes, t.precinct_geo,
            after=c.crm_after, prefixes=c.map_prefixes,
        ),
        "conversation_notes": crm.conversation_notes(
            t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes, t.notes,
            after=c.crm_after, prefixes=c.notes_prefixes,
        ),
    }


def refresh_dashboard(
    spark: SparkSession, export_paths: Sequence[str], merged_folder: str, config: RunConfig
) -> DataFrame:
    """Merge exports, reload staging, republish every report; one row per report.

    ``merged_folder`` must not exist yet: each run writes its merged export
    to a new folder.
    """
    run = f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S')}_{uuid.uuid4().hex[:6]}"
    write_csv(merge_exports(spark, export_paths), merged_folder)
    location = f"{config.staging_path.rstrip('/')}/run_{run}" if config.staging_path else None
    staging = load_staging(spark, merged_folder, f"{config.staging_table}_{run}", path=location)

    def store(report: tuple[str, DataFrame]) -> tuple[str, int, str]:
        name, df = report
        path = f"{config.reports_path.rstrip('/')}/runs/{run}/{name}"
        df.write.parquet(path)
        return name, spark.read.parquet(path).count(), path

    reports = dashboard_reports(staging, Tables(spark, config.tables_folder), config)
    # Most reports have fewer tasks than the cluster has cores, so they are written side by side.
    with ThreadPoolExecutor(len(reports)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(store), report) for report in reports.items()]
        index = [done.result() for done in running]
    published = _report_index(spark, config.reports_path)
    published.write(spark.createDataFrame(index, "report string, row_count bigint, path string").coalesce(1), "whole")
    publish(staging, config.staging_table)
    for name, _, path in index:
        publish(spark.read.parquet(path), name)
    return published.read().select("report", "row_count")


def _report_index(spark: SparkSession, reports_path: str) -> FolderTable:
    return FolderTable(spark, f"{reports_path.rstrip('/')}/published")


def read_report(spark: SparkSession, reports_path: str, name: str) -> DataFrame:
    """A report as the last complete refresh published it."""
    index = _report_index(spark, reports_path).read()
    found = index.where(F.col("report") == name).first() if index is not None else None
    if found is None:
        raise LookupError(f"no published report {name!r} under {reports_path}")
    return spark.read.parquet(found["path"])


# What the rows of each report count.  Reports of single rows have no measure.
MEASURES = {
    "precinct_activity": "canvassed",
    "district_activity": "canvassed",
    "outcomes_by_age": "voters",
    "outcomes_by_gender": "voters",
    "outcomes_by_race": "voters",
    "outcomes_by_income": "voters",
    "propensity_distribution": "voters",
    "survey_tally": "responses",
    "walk_totals": "contacts",
}


def published_totals(spark: SparkSession, reports_path: str) -> DataFrame:
    """Rows and summed measure of every published report, to check what a dashboard will show."""
    index = _report_index(spark, reports_path).read()
    if index is None:
        raise LookupError(f"no published reports under {reports_path}")

    def summed(name: str) -> DataFrame:
        measure = F.coalesce(F.sum(MEASURES[name]), F.lit(0)) if name in MEASURES else F.lit(None)
        return read_report(spark, reports_path, name).agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"), measure.cast("long").alias("total")
        )

    return reduce(DataFrame.unionByName, [summed(r["report"]) for r in index.select("report").collect()])


WALK_LIST_SCHEMA = T.StructType(
    [T.StructField("person_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("first_name", "last_name", "address", "city", "zip", "pctnum")]
)


def write_walk_lists(rows: DataFrame, root: str) -> str:
    """Write one CSV folder per precinct, in place of the lists of earlier runs.

    Each run writes ``pctnum=<P>/`` folders under a new run folder of
    ``root`` and returns it.  Readers follow the newest complete run, so a
    precinct that a later run no longer lists is gone for them.  Zip codes are
    written as text and keep their leading zeros.
    """
    run = FolderTable(rows.sparkSession, root).new_folder("whole")
    # Range partitioning on (precinct, person) gives each task a contiguous run
    # of precincts, so a task writes few folders, and a precinct too big for
    # one task is split over several files of its folder.  The task count is
    # the cluster's parallelism: the cost here is folders, not bytes, so the
    # adaptive coalescing of small partitions must not fold the write into a
    # few tasks.
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    ordered = rows.repartitionByRange(tasks, "pctnum", "person_id").sortWithinPartitions("pctnum")
    write_csv(ordered, run, partition_by=["pctnum"])
    return run


def read_walk_lists(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the current lists, precinct restored from the folder name."""
    df = read_csv_folder(spark, FolderTable(spark, root).latest(), WALK_LIST_SCHEMA)
    return df.select("pctnum", "person_id", "first_name", "last_name", "address", "city", "zip")


def walk_lists(spark: SparkSession, folder: str, **params) -> DataFrame:
    t = Tables(spark, folder)
    return history.walk_list_rows(
        t.registrations, t.precinct_xwalk, t.person_attributes, t.canvass_results, t.persons, **params
    )
