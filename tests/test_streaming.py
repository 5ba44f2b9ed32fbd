"""Streaming jobs survive a stop and restart and end with exact results."""

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from knockwise.operators.upsert import read_current, upsert_versions
from knockwise.operators.versions import latest_versions
from knockwise.sources.exports import write_csv
from knockwise.sources.folders import FolderTable
from knockwise.sources.tables import SCHEMAS, read_table
from knockwise.streaming import jobs as streams
from tests.frames import D, TS, frame


def _drop_files(src_folder, landing, prefix, suffix):
    for name in sorted(os.listdir(src_folder)):
        if name.endswith(suffix):
            shutil.copy(os.path.join(src_folder, name), os.path.join(landing, f"{prefix}-{name}"))


def test_exports_stream_restart_loads_each_file_once(spark, tmp_path):
    rows = [(1, D("2025-06-01"), "Canvassed"), (1, D("2025-06-01"), "Canvassed"), (2, None, " Not Home "),
            (None, D("2025-07-02"), None), (3, D("2025-07-03"), "")]
    months = [rows[:2], rows[2:3], rows[3:]]
    landing = tmp_path / "landing"
    landing.mkdir()
    checkpoint, location = str(tmp_path / "progress"), str(tmp_path / "table")
    for i, part in enumerate(months):
        df = spark.createDataFrame(part, SCHEMAS["canvass_results"]).select(
            F.col("person_id").cast("string").alias("DWID"),
            F.col("contact_date").cast("string").alias("Date Canvassed"),
            F.col("result").alias("Result"),
        )
        staged = str(tmp_path / f"export-{i}")
        write_csv(df.coalesce(1), staged)
        _drop_files(staged, str(landing), f"{i:02d}", ".csv")
        if i == 0:
            streams.start_exports_to_staging(spark, str(landing), "stream_stage_t", checkpoint, path=location).awaitTermination()
    streams.start_exports_to_staging(spark, str(landing), "stream_stage_t", checkpoint, path=location).awaitTermination()
    got = sorted(map(tuple, spark.table("stream_stage_t").collect()), key=repr)
    assert got == sorted(rows, key=repr)


def test_contacts_upsert_stream_equals_latest(spark, data_dir, tmp_path):
    contacts = read_table(spark, data_dir, "contacts")
    src = tmp_path / "src"
    contacts.repartition(3).write.parquet(str(src))
    landing = tmp_path / "landing"
    landing.mkdir()
    files = sorted(n for n in os.listdir(src) if n.endswith(".parquet"))
    table_path, checkpoint = str(tmp_path / "current"), str(tmp_path / "progress")
    for i, name in enumerate(files):
        shutil.copy(src / name, landing / f"{i:02d}-{name}")
        if i == 0:
            stream = streams.contact_stream(spark, str(landing), max_files_per_trigger=1)
            streams.start_contacts_upsert(spark, stream, table_path, checkpoint).awaitTermination()
    stream = streams.contact_stream(spark, str(landing), max_files_per_trigger=1)
    streams.start_contacts_upsert(spark, stream, table_path, checkpoint).awaitTermination()
    got = read_current(spark, table_path)
    assert got.exceptAll(latest_versions(contacts)).count() == 0
    assert latest_versions(contacts).exceptAll(got).count() == 0


def test_a_landing_file_with_another_header_stops_the_stream(spark, tmp_path):
    # Invented export whose columns come in another order.
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text("Result,DWID,Date Canvassed\nRefused,2,2025-06-02\n")
    query = streams.start_exports_to_staging(
        spark, str(tmp_path / "landing"), "stream_header_t", str(tmp_path / "progress"), path=str(tmp_path / "table")
    )
    with pytest.raises(Exception, match="(?i)header"):
        query.awaitTermination()


def test_an_hour_closes_only_after_a_week(spark, tmp_path):
    # Invented contacts: the feed clock stands exactly a week after the hour, then a second later.
    root, checkpoint = str(tmp_path / "state"), str(tmp_path / "progress")
    (tmp_path / "landing").mkdir()
    emitted = []
    for i, clock in enumerate(["2025-03-08 11:00:00", "2025-03-08 11:00:01"]):
        rows = [(i, 10, TS("2025-03-01 10:15:00"), 1, 1, 7, TS("2025-03-01 10:20:00")), (9, 11, TS("2025-03-08 10:00:00"), 1, 1, 8, TS(clock))]
        frame(spark, "contacts", rows).coalesce(1).write.parquet(str(tmp_path / f"b{i}"))
        _drop_files(str(tmp_path / f"b{i}"), str(tmp_path / "landing"), f"{i:02d}", ".parquet")
        stream = streams.contact_stream(spark, str(tmp_path / "landing"))
        streams.start_canvasser_hourly(spark, stream, root, checkpoint).awaitTermination()
        emitted.append([tuple(r) for r in streams.read_canvasser_hourly(spark, root).collect()])
    assert emitted == [[], [(7, TS("2025-03-01 10:00:00"), 2)]]


def test_hourly_counts_apply_lateness_rule(spark, tmp_path):
    # Invented contact rows around one lateness boundary.
    rows = [
        (1, 10, TS("2025-03-01 10:15:00"), 1, 1, 7, TS("2025-03-01 10:20:00")),
        (1, 10, TS("2025-03-01 10:15:00"), 1, 14, 7, TS("2025-03-05 10:20:00")),
        (2, 11, TS("2025-03-01 10:45:00"), 1, 1, 7, TS("2025-03-08 11:00:00")),
        (3, 12, TS("2025-03-01 10:50:00"), 1, 1, 7, TS("2025-03-08 11:00:01")),
        (4, 12, TS("2025-03-01 11:00:00"), 1, 1, None, TS("2025-03-01 11:01:00")),
        (5, 13, TS("2025-03-09 09:00:00"), 1, 1, 8, TS("2025-03-09 09:30:00")),
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, part in enumerate([rows[:3], rows[3:]]):
        staged = str(tmp_path / f"b{i}")
        frame(spark, "contacts", part).coalesce(1).write.parquet(staged)
        _drop_files(staged, str(landing), f"{i:02d}", ".parquet")
    root, checkpoint = str(tmp_path / "state"), str(tmp_path / "progress")
    stream = streams.contact_stream(spark, str(landing), max_files_per_trigger=1)
    streams.start_canvasser_hourly(spark, stream, root, checkpoint).awaitTermination()
    got = sorted(map(tuple, streams.close_all_hours(spark, root).collect()))
    # Contact 1 counts once over two versions; contact 3 synced one second too late.
    assert got == [(7, TS("2025-03-01 10:00:00"), 2), (8, TS("2025-03-09 09:00:00"), 1)]


def test_walk_counts_stream_equals_batch(spark, small_dir, tmp_path):
    from knockwise.plans import crm

    contacts = read_table(spark, small_dir, "contacts")
    base, xwalk, codes = (read_table(spark, small_dir, n) for n in ("voter_base", "precinct_xwalk", "crm_codes"))
    src = tmp_path / "src"
    contacts.repartition(2).write.parquet(str(src))
    landing = tmp_path / "landing"
    landing.mkdir()
    root, checkpoint = str(tmp_path / "totals"), str(tmp_path / "progress")
    for i, name in enumerate(sorted(n for n in os.listdir(src) if n.endswith(".parquet"))):
        shutil.copy(src / name, landing / f"{i:02d}-{name}")
        stream = streams.contact_stream(spark, str(landing), max_files_per_trigger=1)
        streams.start_walk_counts(spark, stream, base, xwalk, codes, root, checkpoint).awaitTermination()
    got = streams.walk_counts_table(spark, root)
    want = crm.walk_totals_daily(contacts, base, xwalk, codes).drop("doors")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _in_batches(spark, monkeypatch, tmp_path, parts, start, fail_at=None):
    """Run a stream over parts landing one after the other; one write may crash before it starts."""
    landing = tmp_path / "landing"
    landing.mkdir(exist_ok=True)
    for i, part in enumerate(parts):
        staged = str(tmp_path / f"staged-{i}")
        frame(spark, "contacts", part).coalesce(1).write.parquet(staged)
        _drop_files(staged, str(landing), f"{i:02d}", ".parquet")
    writes, whole = [], FolderTable.write

    def write(self, *args, **kwargs):
        writes.append(self.path)
        if len(writes) - 1 == fail_at:
            raise RuntimeError("crash made up for the test")
        whole(self, *args, **kwargs)

    monkeypatch.setattr(FolderTable, "write", write)

    def run():
        start(streams.contact_stream(spark, str(landing), max_files_per_trigger=1)).awaitTermination()

    if fail_at is not None:
        with pytest.raises(StreamingQueryException):
            run()
    run()
    return len(writes)


def test_a_crash_between_any_two_writes_loses_no_hour(spark, monkeypatch, tmp_path):
    # Invented contacts: the second batch closes the hour of the first.
    parts = [
        [(1, 10, TS("2025-03-01 10:15:00"), 1, 1, 7, TS("2025-03-01 10:20:00"))],
        [(2, 11, TS("2025-03-20 09:00:00"), 1, 1, 7, TS("2025-03-20 09:30:00"))],
    ]
    fail_at, total = None, 1
    while fail_at is None or fail_at < total:
        run = tmp_path / f"run-{fail_at}"
        run.mkdir()
        root = str(run / "state")
        writes = _in_batches(
            spark, monkeypatch, run, parts,
            lambda s: streams.start_canvasser_hourly(spark, s, root, str(run / "progress")), fail_at,
        )
        monkeypatch.undo()
        total = writes if fail_at is None else total
        got = [tuple(r) for r in streams.read_canvasser_hourly(spark, root).collect()]
        assert got == [(7, TS("2025-03-01 10:00:00"), 1)], fail_at
        fail_at = 0 if fail_at is None else fail_at + 1


def test_a_halted_merge_loses_no_contact(spark, monkeypatch, tmp_path):
    rows = [(i, 10, TS("2025-03-01 10:15:00"), 1, 1, 7, TS("2025-03-01 10:20:00")) for i in range(5)]
    later = [(i, 10, TS("2025-03-01 10:15:00"), 1, 2, 7, TS("2025-03-02 10:20:00")) for i in range(3, 8)]
    path = str(tmp_path / "current")
    upsert_versions(spark, frame(spark, "contacts", rows), path)
    os.makedirs(os.path.join(path, "part-000000000001-halted"))  # a write that never finished
    assert read_current(spark, path).count() == 5
    monkeypatch.setattr("knockwise.sources.folders.FOLD_AFTER", 2)
    for _ in range(3):
        upsert_versions(spark, frame(spark, "contacts", later), path)
    got = {r.contact_id: r.result_id for r in read_current(spark, path).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 2, 4: 2, 5: 2, 6: 2, 7: 2}
    assert len(FolderTable(spark, path).current()) < 4


def test_each_closing_day_is_written_by_one_task(spark):
    members = spark.range(0, 4000, 1, 8).selectExpr("id", "date_add(DATE '2025-06-01', CAST(id % 20 AS INT)) AS close_day")
    placed = streams._by_day(members).selectExpr("close_day", "spark_partition_id() AS task").distinct()
    assert placed.count() == 20
