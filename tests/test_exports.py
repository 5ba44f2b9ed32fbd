"""CSV exports: header styles, odd values and a write/read round trip."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from knockwise.plans.checks import check_required_columns
from knockwise.sources import staging
from knockwise.sources.exports import (
    CANVASS_SCHEMA,
    MissingColumnsError,
    merge_exports,
    normalize_header,
    read_csv_folder,
    read_layouts,
    write_csv,
)
from knockwise.sources.staging import load_overlapping_exports, load_staging
from tests.frames import D


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_header_aliases():
    assert normalize_header("Date Canvassed") == "contact_date"
    assert normalize_header("DateCanvassed") == "contact_date"
    assert normalize_header("ResultShortName") == "result"
    assert normalize_header(" DWID ") == "person_id"
    assert normalize_header("Zip Code") == "zip_code"


def test_merge_matches_by_name_and_keeps_every_row(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    # Invented export rows: reordered headers, a repeated row, a quoted note
    # with a comma, doubled quotes and a line break, odd ids and empty files.
    a = _write(folder, "export - 1.csv", "DWID,Date Canvassed,Result\n1,2025-07-01,Canvassed\n2,2025-07-02,Not Home\n")
    b = _write(folder, "export - 2.csv", "Result,DWID,Date Canvassed\nCanvassed,1,2025-07-01\nCanvassed ,3,\n")
    c = _write(
        folder,
        "export - 3.csv",
        'DWID,DateCanvassed,ResultShortName,Note,Zip\n'
        '12.0,2025-07-03,canvassed,"said ""hi"", then\nleft",01234\n'
        'NA,7/4/2025,,,\n',
    )
    d = _write(folder, "export - 4.csv", "DWID,Date Canvassed,Result\n")
    merged = merge_exports(spark, [a, b, c, d])
    assert merged.columns == ["person_id", "contact_date", "result"]
    got = sorted(map(tuple, merged.collect()), key=repr)
    want = sorted(
        [
            (1, D("2025-07-01"), "Canvassed"),
            (2, D("2025-07-02"), "Not Home"),
            (1, D("2025-07-01"), "Canvassed"),
            (3, None, "Canvassed "),
            (12, D("2025-07-03"), "canvassed"),
            (None, D("2025-07-04"), None),
        ],
        key=repr,
    )
    assert got == want
    extra = merge_exports(spark, [c], keep_extra=True).collect()
    assert extra[0].note == 'said "hi", then\nleft' and extra[0].zip == "01234"


def test_missing_required_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    bad = _write(folder, "bad.csv", "DWID,Result\n1,Canvassed\n")
    with pytest.raises(MissingColumnsError):
        merge_exports(spark, [bad])


def test_csv_round_trip_keeps_spaces_nulls_and_empty(spark):
    rows = [(1, D("2025-07-01"), " Canvassed "), (None, None, None), (2, D("2025-07-02"), ""), (3, None, 'a "b", c\nd')]
    df = spark.createDataFrame(rows, CANVASS_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_csv_folder(spark, path, CANVASS_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_load_staging_twice_replaces(spark):
    folder = tempfile.mkdtemp(prefix="staging-")
    src = _write(folder, "merged.csv", "DWID,Date Canvassed,Result\n1,2025-07-01,Canvassed\n1,2025-07-01,Canvassed\n")
    first = load_staging(spark, src, "staging_test", path=os.path.join(folder, "table")).count()
    second = load_staging(spark, src, "staging_test", path=os.path.join(folder, "table"))
    assert first == 2 and second.count() == 2
    assert [f.dataType.simpleString() for f in second.schema.fields] == ["bigint", "date", "string"]


def test_required_column_report_flags_absent(spark):
    df = spark.createDataFrame([(1, None), (None, "x")], "Person_ID bigint, result string")
    got = {r.column_name: (r.present, r.null_rows, r.total_rows) for r in check_required_columns(df).collect()}
    assert got == {"person_id": (True, 1, 2), "contact_date": (False, None, 2), "result": (True, 1, 2)}


def test_one_folder_with_columns_in_different_orders(spark, tmp_path):
    """Each file of a folder is read by its own header, odd file names included."""
    _write(tmp_path, "a [1].csv", "DWID,Date Canvassed,Result\n1,2025-06-01,Canvassed\n")
    _write(tmp_path, "b 100%.csv", "Result,DWID,Date Canvassed\nRefused,2,2025-06-02\n")
    got = merge_exports(spark, [str(tmp_path)]).collect()
    assert sorted(map(tuple, got)) == [(1, D("2025-06-01"), "Canvassed"), (2, D("2025-06-02"), "Refused")]
    _write(tmp_path, "c.csv", "DWID,Result\n3,Refused\n")
    with pytest.raises(MissingColumnsError, match="c.csv"):
        merge_exports(spark, [str(tmp_path)])


def test_overlapping_exports_count_once(spark, tmp_path):
    """A row counts as often as in the export that has it most often; unreadable ids and dates are set apart."""
    # Invented exports whose windows overlap; the second writes days another way.
    exports = tmp_path / "exports"
    exports.mkdir()
    _write(exports, "june.csv", "DWID,Date Canvassed,Result\n1,2025-07-01,Refused\n1,2025-07-01,Refused\n2,2025-06-09,\n3?,2025-06-01,Refused\n")
    _write(exports, "july.csv", "Result,DWID,Date Canvassed\nRefused,1,7/1/2025\nRefused,3?,2025-06-01\n\"\",4,soon\n,,\n")
    for _ in range(2):
        loaded, aside = load_overlapping_exports(
            spark, [str(exports)], "overlap_t", "overlap_aside_t", path=str(tmp_path / "a"), quarantine_path=str(tmp_path / "b")
        )
    july = D("2025-07-01")
    assert sorted(map(tuple, loaded.collect()), key=repr) == [(1, july, "Refused"), (1, july, "Refused"), (2, D("2025-06-09"), None), (None, None, None)]
    assert sorted(map(tuple, aside.collect()), key=repr) == [(4, None, None, None, "soon"), (None, D("2025-06-01"), "Refused", "3?", None)]


def test_large_files_are_split_unless_values_have_line_breaks(spark, tmp_path):
    # Invented exports; the results of the second hold a comma, doubled quotes and a line break.
    plain = "".join(f'{i},2025-06-01,"Refused, ""no"""\n' for i in range(3000))
    broken = "".join(f'{i},2025-06-01,"Refused,\n""no"""\n' for i in range(3000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, rows, result, split in (("a.csv", plain, 'Refused, "no"', True), ("b.csv", broken, 'Refused,\n"no"', False)):
            merged = merge_exports(spark, [_write(tmp_path, name, "DWID,Date Canvassed,Result\n" + rows)])
            assert {tuple(r) for r in merged.collect()} == {(i, D("2025-06-01"), result) for i in range(3000)}
            assert merged.count() == 3000 and (merged.rdd.getNumPartitions() > 1) == split
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_an_export_in_parts_counts_as_one(spark, tmp_path):
    # Invented: the first export has its two equal attempts in different files.
    for folder, name in (("june", "1.csv"), ("june", "2.csv"), ("july", "1.csv")):
        (tmp_path / folder).mkdir(exist_ok=True)
        _write(tmp_path / folder, name, "DWID,Date Canvassed,Result\n1,2025-07-01,Refused\n")
    loaded, aside = load_overlapping_exports(
        spark, [str(tmp_path / "june"), str(tmp_path / "july")], "parts_t", "parts_aside_t",
        path=str(tmp_path / "a"), quarantine_path=str(tmp_path / "b"), folder_exports=True,
    )
    assert (loaded.count(), aside.count()) == (2, 0)


def test_a_task_compares_a_bounded_number_of_overlapping_rows(spark, tmp_path, monkeypatch):
    # Invented exports that share most of their rows.
    exports = tmp_path / "exports"
    exports.mkdir()
    for name, ids in (("june.csv", range(2000)), ("july.csv", range(1000, 3000))):
        _write(exports, name, "DWID,Date Canvassed,Result\n" + "".join(f"{i},2025-07-01,Refused\n" for i in ids))
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 100)
    loaded, _ = load_overlapping_exports(
        spark, [str(exports)], "bounded_t", "bounded_aside_t", path=str(tmp_path / "a"), quarantine_path=str(tmp_path / "b")
    )
    assert sorted(r.person_id for r in loaded.collect()) == list(range(3000))
    assert max(r["count"] for r in loaded.groupBy(F.input_file_name()).count().collect()) < 200


def test_layouts_are_found_without_sorting_lines(spark, tmp_path, monkeypatch):
    # Invented exports: blank lines before the header, a line break in a value, and no line at all.
    a = _write(tmp_path, "a.csv", "\n\nDWID,Result\n1,Refused\n\n2,\n")
    b = _write(tmp_path, "b.csv", 'DWID,Result\n1,"Refused,\nangry"\n')
    c = _write(tmp_path, "c.csv", "")
    plans = []
    collect = type(spark.range(1)).collect
    monkeypatch.setattr(
        type(spark.range(1)), "collect",
        lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or collect(df),
    )
    found = {os.path.basename(file): tuple(layout) for file, layout in read_layouts(spark, [a, b, c]).items()}
    header = ("DWID", "Result")
    assert found == {"a.csv": (header, True, 3), "b.csv": (header, False, 3), "c.csv": ((), False, 0)}
    assert plans and not any("Sort" in plan for plan in plans)
