"""Weighted row counts of a fact table broken down by person attributes.

The demographic reports count fact rows (visits or answers), not people,
after pairing each fact row with every attribute row of its person.  Done
naively, a person with thousands of visits sends all of them through the
join shuffle to one task.  Here both sides are first reduced to distinct
label combinations per person with a row count, using map-side partial
aggregation, and the join multiplies the counts back:

    rows(label_f, label_d) = sum over persons of rows_f * rows_d

which is exactly the number of joined row pairs, however skewed the keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = "__rows"
DIM_ROWS = "__dim_rows"


def weighted_breakdown(
    fact: DataFrame,
    fact_labels: Mapping[str, Column],
    dim: DataFrame | None = None,
    dim_columns: Mapping[str, Column] | None = None,
    labels_after_join: Mapping[str, Column] | None = None,
    *,
    key: str = "person_id",
    how: str = "left",
    count_name: str = "voters",
    count_null_keys: bool = False,
) -> DataFrame:
    """Count joined fact rows per label combination.

    ``fact_labels`` are computed on the fact rows; ``dim_columns`` are raw
    columns taken from the dimension; ``labels_after_join`` turn those raw
    columns into output labels after the join, so an unmatched row (all raw
    columns NULL) is labelled like a NULL value.  The count covers rows with
    a non-NULL key unless ``count_null_keys``; groups reached only by NULL
    keys still appear with a count of 0.
    """
    fact_cols = [c.alias(n) for n, c in fact_labels.items()]
    f = fact.groupBy(F.col(key).alias(key), *fact_cols).agg(F.count(F.lit(1)).alias(ROWS))
    label_names = list(fact_labels)
    if dim is not None:
        dim_cols = [c.alias(n) for n, c in (dim_columns or {}).items()]
        d = dim.groupBy(F.col(key).alias(key), *dim_cols).agg(F.count(F.lit(1)).alias(DIM_ROWS))
        j = f.join(d, key, how)
        weight = F.col(ROWS) * F.coalesce(F.col(DIM_ROWS), F.lit(1))
    else:
        j = f
        weight = F.col(ROWS)
    after = dict(labels_after_join or {})
    if after:
        j = j.select("*", *[c.alias(n) for n, c in after.items()])
        label_names += list(after)
    elif dim_columns:
        label_names += list(dim_columns)
    counted = weight if count_null_keys else F.when(F.col(key).isNotNull(), weight).otherwise(F.lit(0))
    return j.groupBy(*label_names).agg(F.sum(counted).cast("long").alias(count_name))
