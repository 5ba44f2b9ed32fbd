"""Typed scans of the outreach tables.

Every table gets a declared schema so that reports see stable types whatever
the writer of the files inferred.  All fields are nullable: no key in the
outreach data is trusted to be present or unique.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Voter-file family, keyed by person_id.
    "canvass_results": _schema(("person_id", _L), ("contact_date", _DATE), ("result", _S)),
    "survey_responses": _schema(("person_id", _L), ("question", _S), ("response", _S)),
    "persons": _schema(
        ("person_id", _L), ("first_name", _S), ("last_name", _S), ("address_line1", _S),
        ("delivery_address", _S), ("city", _S), ("state", _S), ("mail_zip", _S),
    ),
    "registrations": _schema(("person_id", _L), ("state", _S), ("precinct_code", _S)),
    "phones": _schema(("person_id", _L), ("cell_phone", _S), ("land_phone", _S)),
    "person_attributes": _schema(
        ("person_id", _L), ("age", _I), ("gender", _S), ("race", _S),
        ("income_bin", _S), ("propensity", _D),
    ),
    # CRM family, keyed by crm_id.
    "contacts": _schema(
        ("contact_id", _L), ("crm_id", _L), ("contacted_at", _TS), ("contact_type_id", _I),
        ("result_id", _I), ("canvassed_by", _L), ("modified_at", _TS),
    ),
    "notes": _schema(("note_id", _L), ("crm_id", _L), ("note_text", _S), ("created_at", _TS)),
    "voter_base": _schema(
        ("crm_id", _L), ("first_name", _S), ("last_name", _S), ("city", _S),
        ("household_id", _S), ("precinct_code", _S),
    ),
    "crm_codes": _schema(("code_type", _S), ("code_id", _I), ("code_name", _S)),
    # Geography shared by both families.
    "precinct_xwalk": _schema(("precinct_code", _S), ("pctnum", _S), ("code_system", _S)),
    "precinct_geo": _schema(("pctnum", _S), ("county", _S), ("district", _I), ("geometry", _S)),
}

VOTERFILE_TABLES = (
    "canvass_results", "survey_responses", "persons", "registrations", "phones",
    "person_attributes",
)
CRM_TABLES = ("contacts", "notes", "voter_base", "crm_codes")
GEOGRAPHY_TABLES = ("precinct_xwalk", "precinct_geo")
ALL_TABLES = VOTERFILE_TABLES + CRM_TABLES + GEOGRAPHY_TABLES


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    The scan is lazy; Catalyst prunes columns and pushes filters into the
    Parquet reader, so reports only pay for the columns they use.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the outreach tables stored in one folder.

    ``Tables(spark, folder).contacts`` is a typed scan of
    ``<folder>/contacts.parquet``.  Nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def as_stored(self, name: str) -> DataFrame:
        """The table with the columns its files really have, for checks of the files."""
        return self.spark.read.parquet(table_path(self.folder, name))

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
