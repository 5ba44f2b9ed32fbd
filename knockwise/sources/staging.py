"""Publishing reports and loading staging tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwise.session import checkpoint_root
from knockwise.sources.exports import parse_date, parse_id, read_exports_as_text, read_layouts, typed_canvass_rows
from knockwise.sources.tables import SCHEMAS

# Rows of overlapping exports that one task compares.
ROWS_PER_TASK = 500_000


def publish(df: DataFrame, name: str) -> DataFrame:
    """Publish a report as a replaceable temporary view and return it unchanged."""
    df.createOrReplaceTempView(name)
    return df


def load_staging(
    spark: SparkSession,
    csv_folder: str,
    table: str,
    *,
    path: str | None = None,
    multiline: bool = True,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Load a merged canvass CSV folder into a typed staging table, replacing it.

    Headers are normalised to person_id, contact_date and result, and the
    header is checked for the three required columns before anything is
    written (a missing one raises ``MissingColumnsError``).  The table is
    overwritten, never appended, so loading the same folder twice leaves the
    same rows.  ``path`` makes the table external at that location;
    ``partition_by`` (for example ``("contact_date",)``) lets date filters of
    the reports prune whole folders.
    """
    text = read_exports_as_text(spark, [csv_folder], multiline=multiline)
    typed = typed_canvass_rows(text)
    schema = SCHEMAS["canvass_results"]
    typed = typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return save_staging(typed, table, path=path, partition_by=partition_by)


def sort_out_exports(text_rows: DataFrame, file_col: str, tasks: int) -> DataFrame:
    """Attempts of overlapping exports, each once, with unreadable values set apart.

    ``file_col`` names the export of each row.  A row found in several exports
    counts as often as in the one that holds it most often; repeats within one
    export are attempts of their own.  ``bad_id`` and ``bad_date`` keep texts
    that are no id or date; the value itself is then NULL.  An empty field is
    NULL, not unreadable.  Equal rows are compared in the same one of ``tasks`` tasks.
    """
    def blank_as_null(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name))

    person_id, contact_date = parse_id(F.col("person_id")), parse_date(F.col("contact_date"))
    rows = text_rows.select(
        person_id.alias("person_id"),
        contact_date.alias("contact_date"),
        blank_as_null("result").alias("result"),
        F.when(person_id.isNull(), blank_as_null("person_id")).alias("bad_id"),
        F.when(contact_date.isNull(), blank_as_null("contact_date")).alias("bad_date"),
        F.col(file_col).alias("__export"),
    )
    columns = [c for c in rows.columns if c != "__export"]
    # Dealt once by value, rows need no further shuffle for either count.
    per_export = rows.repartition(tasks, *columns).groupBy(*columns, "__export").agg(F.count(F.lit(1)).alias("__n"))
    most = per_export.groupBy(*columns).agg(F.max("__n").alias("__n"))
    return most.withColumn("__n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__n")))).drop("__n")


def load_overlapping_exports(
    spark: SparkSession,
    paths: Sequence[str],
    table: str,
    quarantine: str,
    *,
    path: str | None = None,
    quarantine_path: str | None = None,
    multiline: bool = True,
    folder_exports: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Load exports whose time windows overlap; returns the staging and the quarantine table.

    Every file is an export of its own; with ``folder_exports``, the files of one
    folder together are one export, so large ones can be written in parts.  Rows with an unreadable id or date go to
    the table ``quarantine`` with the texts that could not be read, the others
    to ``table``.  Both are replaced, so loading the same exports again changes neither.
    """
    layouts = read_layouts(spark, paths)
    text = read_exports_as_text(spark, paths, multiline=multiline, file_col="export_file", layouts=layouts)
    if folder_exports:
        text = text.withColumn("export_file", F.regexp_extract("export_file", "^(.*)/", 1))
    # Written once: both tables come from the same pass over the exports.
    checkpoint_root(spark)
    lines = sum(layout.lines for layout in layouts.values())
    tasks = max(spark.sparkContext.defaultParallelism, lines // ROWS_PER_TASK + 1)
    rows = sort_out_exports(text, "export_file", tasks).checkpoint()
    unreadable = F.col("bad_id").isNotNull() | F.col("bad_date").isNotNull()
    aside = save_staging(rows.where(unreadable), quarantine, path=quarantine_path)
    return save_staging(rows.where(~unreadable).drop("bad_id", "bad_date"), table, path=path), aside


def save_staging(
    df: DataFrame, table: str, *, path: str | None = None, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Replace a Parquet staging table with ``df`` and return the table.

    The write overwrites, so repeating it with the same rows leaves the same
    table.  ``path`` makes the table external at that location.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
