"""Data checks run before publishing reports.

Each check is an ordinary distributed job returning a small DataFrame:
schema tests are answered from metadata, value tests with one aggregate or
anti join per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwise.operators.dimensions import CRM_CODES, CONTACT_TYPE, RESULT, VOTERFILE_CODES, crosswalk, small

REQUIRED_CANVASS_COLUMNS = ("person_id", "contact_date", "result")


# Longer texts are compared by their SHA-256 digest, which spares the shuffle.
_LONGEST_VALUE = 64


def _compact(value: Column) -> Column:
    return F.when(F.length(value) > _LONGEST_VALUE, F.sha2(value, 256)).otherwise(value)


def _loose(value: Column | str) -> Column:
    """Lower case, without white space at either end."""
    return F.lower(F.regexp_replace(value, r"^\s+|\s+$", ""))


def check_required_columns(df: DataFrame, columns: Sequence[str] = REQUIRED_CANVASS_COLUMNS) -> DataFrame:
    """Presence (case-insensitive) and NULL count of each required column.

    A missing column is reported with ``present = false`` and NULL counts,
    never raised.  All counts come from one aggregate over the table.
    """
    actual = {c.lower(): c for c in df.columns}
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, name in enumerate(columns):
        if name.lower() in actual:
            aggs.append(F.count_if(F.col(actual[name.lower()]).isNull()).alias(f"__n{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, name in enumerate(columns):
        present = name.lower() in actual
        nulls = F.col(f"__n{i}") if present else F.lit(None).cast("long")
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"), F.lit(present).alias("present"),
                nulls.alias("null_rows"), F.col("__total").alias("total_rows"),
            )
        )
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_join_keys(
    canvass_results: DataFrame, persons: DataFrame, registrations: DataFrame, *, state: str = "AZ"
) -> DataFrame:
    """Canvass rows that cannot reach the voter file, by first failing reason."""
    visits = canvass_results.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    known = persons.select("person_id").distinct().withColumn("__known", F.lit(True))
    instate = (
        registrations.where(F.col("state") == state).select("person_id").distinct().withColumn("__in", F.lit(True))
    )
    flagged = visits.join(known, "person_id", "left").join(instate, "person_id", "left")
    reason = (
        F.when(F.col("person_id").isNull(), "null_id")
        .when(F.col("__known").isNull(), "not_in_voter_file")
        .when(F.col("__in").isNull(), "no_instate_registration")
    )
    counted = flagged.select(reason.alias("reason"), "person_id", "n").where(F.col("reason").isNotNull())
    per_reason = counted.groupBy("reason").agg(
        F.sum("n").alias("row_count"), F.count("person_id").alias("distinct_ids")
    )
    spark = canvass_results.sparkSession
    reasons = spark.createDataFrame(
        [("null_id",), ("not_in_voter_file",), ("no_instate_registration",)], "reason string"
    )
    return reasons.join(per_reason, "reason", "left").select(
        "reason",
        F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"),
        F.coalesce("distinct_ids", F.lit(0).cast("long")).alias("distinct_ids"),
    )


def check_crosswalk_coverage(
    registrations: DataFrame,
    canvass_results: DataFrame,
    voter_base: DataFrame,
    contacts: DataFrame,
    precinct_xwalk: DataFrame,
    *,
    state: str = "AZ",
) -> DataFrame:
    """Vendor precinct codes without a canonical precinct, with the activity they hide."""

    def unmapped(records: DataFrame, facts: DataFrame, key: str, system: str) -> DataFrame:
        mapped = crosswalk(precinct_xwalk, system, mapped_only=True).select("precinct_code").distinct()
        lost = records.join(small(mapped, source=precinct_xwalk), "precinct_code", "left_anti").select(key, "precinct_code")
        per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        per_record = lost.join(per_key, key, "left")
        return per_record.groupBy("precinct_code").agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("affected_rows"),
        ).select(F.lit(system).alias("code_system"), "precinct_code", "records", "affected_rows")

    voterfile = unmapped(
        registrations.where(F.col("state") == state), canvass_results, "person_id", VOTERFILE_CODES
    )
    crm = unmapped(voter_base, contacts, "crm_id", CRM_CODES)
    return voterfile.unionByName(crm)


def check_geometry_coverage(precinct_xwalk: DataFrame, precinct_geo: DataFrame) -> DataFrame:
    """Crosswalk precincts with no geometry row, or whose rows all lack a district."""
    pcts = precinct_xwalk.where(F.col("pctnum").isNotNull()).select("pctnum").distinct()
    geo = precinct_geo.groupBy("pctnum").agg(F.count("district").alias("__districts"))
    reason = F.when(F.col("__districts").isNull(), "no_geometry").when(F.col("__districts") == 0, "no_district")
    return (
        pcts.join(geo, "pctnum", "left")
        .select("pctnum", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def check_result_values(canvass_results: DataFrame, crm_codes: DataFrame) -> DataFrame:
    """Each canvass result label, its row count and whether the dictionary knows it."""
    names = crm_codes.where(F.col("code_type") == RESULT).select("code_name").distinct()
    exact = names.select(F.col("code_name").alias("result"), F.lit(True).alias("__exact"))
    loose = names.select(_loose("code_name").alias("__loose_key")).distinct().withColumn(
        "__loose", F.lit(True)
    )
    counts = canvass_results.groupBy("result").agg(F.count(F.lit(1)).alias("row_count"))
    out = counts.join(small(exact, source=crm_codes), "result", "left").join(
        small(loose, source=crm_codes), _loose(counts["result"]) == F.col("__loose_key"), "left"
    )
    known = F.coalesce(F.col("__exact"), F.lit(False))
    return out.select(
        "result",
        "row_count",
        known.alias("known"),
        (~known & F.coalesce(F.col("__loose"), F.lit(False))).alias("near_known"),
    )


def check_code_coverage(contacts: DataFrame, crm_codes: DataFrame) -> DataFrame:
    """Contact type and result ids that are NULL or missing from the dictionary."""

    def missing(code_type: str, column: str) -> DataFrame:
        ids = crm_codes.where(F.col("code_type") == code_type).select(F.col("code_id").alias(column)).distinct()
        counts = contacts.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        return counts.join(small(ids, source=crm_codes), column, "left_anti").select(
            F.lit(code_type).alias("code_type"), F.col(column).alias("code_id"), "row_count"
        )

    return missing(CONTACT_TYPE, "contact_type_id").unionByName(missing(RESULT, "result_id"))


def check_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Total, distinct and repeated rows per table; NULLs compare equal."""
    parts = []
    for name, df in tables.items():
        compact = df.select(*(_compact(F.col(c)).alias(c) if kind == "string" else c for c, kind in df.dtypes))
        counted = compact.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            counted.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def check_late_arrivals(contacts: DataFrame) -> DataFrame:
    """Distribution of sync lag (modified_at - contacted_at) in buckets."""
    lag = F.timestamp_diff("MICROSECOND", F.col("contacted_at"), F.col("modified_at"))
    day = 86_400_000_000
    bucket = (
        F.when(lag < 0, "negative")
        .when(lag < day, "0-1d")
        .when(lag < 7 * day, "1-7d")
        .when(lag < 30 * day, "7-30d")
        .otherwise("30d+")
    )
    counts = (
        contacts.where(F.col("contacted_at").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    # At most five bucket rows reach this window.
    everything = Window.partitionBy()
    return counts.select(
        "bucket", "row_count", (F.col("row_count") / F.sum("row_count").over(everything)).alias("share")
    )


def check_multistate_registrations(registrations: DataFrame, *, state: str = "AZ") -> DataFrame:
    """People registered in several states or with several in-state rows."""
    per = registrations.groupBy("person_id").agg(
        F.count_distinct("state").alias("states"),
        F.count_if(F.col("state") == state).alias("instate_rows"),
    )
    return per.where((F.col("states") > 1) | (F.col("instate_rows") > 1))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values for every column of every table.

    Distinct values are exact.  Every table is unpivoted to (table, column,
    value) cells with values as text, and all tables' cells go through one
    pair of grouped aggregates: first per distinct value, with map-side
    partial counts, then per column.  Each table is scanned once.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = reduce(
        DataFrame.unionByName,
        [
            df.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                _compact(F.col(c).cast("string")).alias("value"),
                            )
                            for c in df.columns
                        ]
                    )
                ).alias("cell")
            ).select("cell.*")
            for name, df in tables.items()
        ],
    )
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.sum("__n").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.count("value").alias("distinct_values"),
    )
    # Every column is listed, so columns of empty tables still appear.
    columns = spark.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column_name string"
    )
    zero = F.lit(0).cast("long")
    return columns.join(per_column, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("total_rows", zero).alias("total_rows"),
        F.coalesce("null_rows", zero).alias("null_rows"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
    )


def check_survey_without_conversation(survey_responses: DataFrame, canvass_results: DataFrame) -> DataFrame:
    """Survey answers of people never recorded with a successful canvass, per question."""
    reached = canvass_results.where(
        (F.col("result") == "Canvassed") & F.col("person_id").isNotNull()
    ).select("person_id").distinct()
    answers = survey_responses.where(F.col("person_id").isNotNull()).groupBy("question", "person_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    unsupported = answers.join(reached, "person_id", "left_anti")
    return unsupported.groupBy("question").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("people")
    )
