"""Joins to small dimension tables: crosswalks, code dictionaries, geometry.

Dictionaries and crosswalks are hand-kept tables whose size does not grow
with the outreach data, so they are broadcast to every task and the fact
side is never shuffled for them.  The broadcast is taken only after a
bounded check proves the side small (at most ``max_rows`` rows and
``max_bytes`` of data); otherwise the plain join is returned and Spark
picks a shuffle join, with adaptive execution splitting skewed keys.

The check reads at most ``max_rows + 1`` rows.  Its answer is remembered
for a minute per logical plan, so a dashboard refresh that joins the same
dictionary in twenty reports rarely checks it twice, and a table that grows
under a long-running job is noticed.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSION_MAX_ROWS = 200_000
DIMENSION_MAX_BYTES = 64 * 1024 * 1024

VOTERFILE_CODES = "voterfile"
CRM_CODES = "crm"
CONTACT_TYPE = "contact_type"
RESULT = "result"
WALK = "Walk"
CANVASSED = "Canvassed"


CHECK_LASTS_SECONDS = 60
_CHECKED: dict[tuple[str, int, int, int], tuple[float, bool]] = {}


def fits_broadcast(
    df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS, max_bytes: int = DIMENSION_MAX_BYTES
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of data.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even if
    the table turns out to be large.  Answers are remembered for
    ``CHECK_LASTS_SECONDS``.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows, max_bytes)
    checked_at, fits = _CHECKED.get(key, (-math.inf, False))
    if time.monotonic() - checked_at > CHECK_LASTS_SECONDS:
        fits = _measure(df, max_rows, max_bytes)
        _CHECKED[key] = time.monotonic(), fits
    return fits


def _measure(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    widths = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        if isinstance(f.dataType, (T.StringType, T.BinaryType))
        else F.lit(8)
        for f in df.schema.fields
    ]
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    probe = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("b")
    ).first()
    return probe["n"] <= max_rows and probe["b"] <= max_bytes


def small(
    df: DataFrame,
    max_rows: int = DIMENSION_MAX_ROWS,
    max_bytes: int = DIMENSION_MAX_BYTES,
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """``broadcast(df)`` when the size check passes, else ``df`` unchanged.

    ``source`` is the table ``df`` was derived from by filters, projections
    and aggregation, none of which adds rows or widens values much; checking
    the source bounds ``df`` too, and one check of a table then serves every
    report that joins a piece of it.
    """
    checked = df if source is None else source
    return F.broadcast(df) if fits_broadcast(checked, max_rows, max_bytes) else df


def crosswalk(precinct_xwalk: DataFrame, code_system: str, mapped_only: bool = False) -> DataFrame:
    """(precinct_code, pctnum) rows of one vendor code system, repeats kept."""
    xw = precinct_xwalk.where(F.col("code_system") == code_system).select("precinct_code", "pctnum")
    return xw.where(F.col("pctnum").isNotNull()) if mapped_only else xw


def code_weight(crm_codes: DataFrame, code_type: str, name: str, distinct: bool = False) -> DataFrame:
    """Per code id, how many dictionary rows of ``code_type`` carry ``name``.

    Joining a fact to the dictionary and filtering on the name multiplies
    each fact row by this weight; ``distinct=True`` collapses repeated
    dictionary rows so the weight is 0 or 1.  Only ids with a positive
    weight are returned.
    """
    codes = crm_codes.where((F.col("code_type") == code_type) & (F.col("code_name") == name))
    if distinct:
        return codes.select("code_id").distinct().withColumn("weight", F.lit(1).cast("long"))
    return codes.groupBy("code_id").agg(F.count(F.lit(1)).alias("weight"))


def code_names(crm_codes: DataFrame, code_type: str) -> DataFrame:
    """Distinct (code_id, code_name) rows of one code type."""
    return crm_codes.where(F.col("code_type") == code_type).select("code_id", "code_name").distinct()


def with_weight(
    fact: DataFrame,
    weights: DataFrame,
    fact_key: str,
    alias: str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Attach a dictionary weight to each fact row through a broadcast join.

    ``how='inner'`` keeps only rows whose code has a positive weight;
    ``how='left'`` keeps every row with weight 0 where the code does not match.
    """
    w = weights.withColumnRenamed("code_id", f"__{alias}_id").withColumnRenamed("weight", alias)
    joined = fact.join(small(w, source=source), fact[fact_key] == w[f"__{alias}_id"], how).drop(
        f"__{alias}_id"
    )
    if how == "left":
        joined = joined.withColumn(alias, F.coalesce(F.col(alias), F.lit(0).cast("long")))
    return joined
