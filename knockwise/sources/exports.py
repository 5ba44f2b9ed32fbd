"""Canvass CSV exports: reading, merging and writing.

CRM contact-history exports arrive as CSV files, one per time window, with
one of two header styles ('DWID', 'Date Canvassed', 'Result' or 'DWID',
'DateCanvassed', 'ResultShortName') in any column order, sometimes with
extra columns.  Spark's CSV reader binds columns by position when several
files are read together, so files are grouped by their exact header and
each group is read with its own schema; groups are then stacked by column
name.  Every value is read as text and typed once after the union, so a
column that is numeric in one export and text in another cannot fail the
union.  Rows are never dropped or de-duplicated: overlapping exports are
kept as they are.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knockwise.sources.tables import SCHEMAS

# Export header spellings, compared without case, spaces or underscores,
# and the column each one becomes.
HEADER_ALIASES: dict[str, str] = {
    "dwid": "person_id",
    "datecanvassed": "contact_date",
    "result": "result",
    "resultshortname": "result",
}
REQUIRED_COLUMNS = ("person_id", "contact_date", "result")

# Spark reads both an empty field and a quoted empty string ("") as NULL.
# Quoted empty strings are read as this marker instead and turned back into
# "" after the read, so NULL and "" survive a write and read unchanged.
EMPTY_MARK = "\u0001"

# Reader and writer options that keep quoted commas, doubled quotes, line
# breaks and leading or trailing spaces intact.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "emptyValue": EMPTY_MARK,
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A file with line breaks in its values is read by one task.
    "maxRecordsPerFile": "2000000",
}

# Date spellings accepted in the date column, tried in order.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "M/d/yy")


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the empty-string marker of string columns back into ''."""
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


class MissingColumnsError(ValueError):
    """An export lacks one of the columns the reports need."""


def normalize_header(name: str, aliases: Mapping[str, str] = HEADER_ALIASES) -> str:
    """Map an export header to its column name; unknown headers become snake_case."""
    key = re.sub(r"[\s_]+", "", name.strip().lower())
    if key in aliases:
        return aliases[key]
    return re.sub(r"\W+", "_", name.strip()).strip("_").lower()


class Layout(NamedTuple):
    """Column names of a CSV file, whether each of its lines is a whole row, and how many lines it has."""

    header: tuple[str, ...]
    whole_lines: bool
    lines: int


def _commas(line: Column) -> Column:
    """Commas between the fields of a line, or -1 if its quotes leave open whether it is a whole row."""
    bare = F.regexp_replace(F.regexp_replace(line, '"[^"]*"', "\u0001"), "\u0001+", "\u0001")
    unclear = bare.contains('"') | bare.rlike("[^,]\u0001|\u0001[^,]")
    count = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit("")))
    return F.when(line.contains('"') & unclear, -1).otherwise(count)


def _summaries(located: DataFrame) -> DataFrame:
    """First line, number of lines and different numbers of commas of every file, blank lines aside."""
    # With a set among the results Spark groups by hashing; a text alone would make it sort all lines.
    return located.where(F.trim("value") != "").groupBy("file").agg(
        F.min_by("value", "place").alias("header"),
        F.collect_set(_commas(F.col("value"))).alias("commas"),
        F.count(F.lit(1)).alias("lines"),
    )


def read_layouts(spark: SparkSession, paths: Sequence[str]) -> dict[str, Layout]:
    """Layout of every CSV file in ``paths``, files or folders.

    Column names are as written in the file's first line.  All files are read
    in one job.  Files without any line have no names.  Blank lines do not count.
    """
    if not paths:
        raise ValueError("no export files given")
    lines = spark.read.text(list(paths))
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    located = lines.select(F.input_file_name().alias("file"), place.alias("place"), "value")
    layouts = {}
    for r in _summaries(located).collect():
        header = tuple(next(csv.reader([r["header"].lstrip("\ufeff")])))
        whole_lines = len(header) > 1 and r["commas"] == [len(header) - 1]
        layouts[r["file"]] = Layout(header, whole_lines, r["lines"])
    return {unquote(file): layouts.get(file, Layout((), False, 0)) for file in sorted(lines.inputFiles())}


def _literal(path: str) -> str:
    """A path whose wildcard characters stand for themselves."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def read_exports_as_text(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    aliases: Mapping[str, str] = HEADER_ALIASES,
    required: Sequence[str] = REQUIRED_COLUMNS,
    multiline: bool = True,
    file_col: str | None = None,
    layouts: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Stack CSV exports by column name, every value as text.

    ``paths`` are files or folders of files, each with a header of its own.
    Files sharing an exact header are read together; each group's columns
    are renamed with :func:`normalize_header`.  A file whose header lacks a
    required column fails the whole read with :class:`MissingColumnsError`.
    Large files are split across tasks unless a value in them has a line break.
    With ``multiline`` off, all are split, but quoted line breaks are not
    supported.  ``file_col`` adds the file of each row.  ``layouts`` are those
    of ``paths``, if they have been read already.
    """
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for file, layout in (read_layouts(spark, paths) if layouts is None else layouts).items():
        groups.setdefault((layout.header, layout.whole_lines), []).append(_literal(file))
    if not groups:
        raise ValueError(f"no export files in {list(paths)}")
    options = {**CSV_READ_OPTIONS, "enforceSchema": "true"}
    del options["multiLine"]
    frames = []
    for (header, whole_lines), files in groups.items():
        names = [normalize_header(h, aliases) for h in header]
        missing = [c for c in required if c not in names]
        if missing:
            raise MissingColumnsError(f"exports {files} lack columns {missing} (header {list(header)})")
        if len(set(names)) != len(names):
            raise ValueError(f"exports {files} have clashing headers {list(header)}")
        schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
        joined = str(multiline and not whole_lines).lower()
        rows = spark.read.options(**options, multiLine=joined).schema(schema).csv(files)
        if file_col:
            rows = rows.select(*names, F.col("_metadata.file_path").alias(file_col))
        frames.append(restore_empty_strings(rows))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def parse_id(text: Column) -> Column:
    """Whole-number id from text such as '12' or '12.0'; anything else is NULL."""
    exact = text.try_cast("long")
    via_decimal = text.try_cast("decimal(38,6)")
    whole = F.when(via_decimal == F.floor(via_decimal), via_decimal.cast("decimal(38,0)").try_cast("long"))
    return F.coalesce(exact, whole)


def parse_date(text: Column, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """Date from text in any of ``formats``; unparseable text is NULL."""
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def typed_canvass_rows(text_rows: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Cast merged export text to the canvass_results schema.

    ``result`` keeps its exact text, spaces and case included.  Extra export
    columns are dropped unless ``keep_extra``.
    """
    typed = [
        parse_id(F.col("person_id")).alias("person_id"),
        parse_date(F.col("contact_date")).alias("contact_date"),
        F.col("result").alias("result"),
    ]
    extra = [c for c in text_rows.columns if c not in REQUIRED_COLUMNS] if keep_extra else []
    return text_rows.select(*typed, *extra)


def merge_exports(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    keep_extra: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Every row of every export, matched by column name and typed."""
    return typed_canvass_rows(read_exports_as_text(spark, paths, multiline=multiline), keep_extra)


def write_csv(df: DataFrame, path: str, *, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> str:
    """Write a CSV folder with a header row; values keep their spaces and quotes.

    The default mode refuses to write over an existing folder.
    """
    writer = df.write.options(**CSV_WRITE_OPTIONS).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema."""
    return restore_empty_strings(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path))


def preview_rows(df: DataFrame, order: Sequence[str | Column], n: int = 5) -> DataFrame:
    """First ``n`` rows in a stated order, NULLs first.

    Spark plans this as a per-partition top-n followed by a merge of the
    partial results, so no full sort or single-task shuffle is needed.
    """
    keys = [F.asc_nulls_first(c) if isinstance(c, str) else c for c in order]
    return df.orderBy(*keys).limit(n)


CANVASS_SCHEMA = SCHEMAS["canvass_results"]
