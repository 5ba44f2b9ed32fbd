"""Comparison helpers: run a report and its DuckDB statement, compare as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from knockwise.sources.tables import ALL_TABLES, table_path


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(folder, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a, b = normalise(srows), normalise(drows)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        diff = [x for x in a if x not in b][:5], [x for x in b if x not in a][:5]
        raise AssertionError(f"rows differ: spark-only {diff[0]} duckdb-only {diff[1]}")
