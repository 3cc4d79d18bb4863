"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import collections
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("flights", "flight_receipts", "flight_lines", "airlines", "aircrafts", "dimension_lines")


def normalise(value):
    """Rows, structs and lists as nested tuples, so both engines compare alike."""
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [normalise(r) for r in result.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [normalise(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> None:
    """Same columns and the same multiset of rows; doubles must match exactly."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols
    s_count, d_count = collections.Counter(s_rows), collections.Counter(d_rows)
    only_spark = list((s_count - d_count).items())[:5]
    only_duck = list((d_count - s_count).items())[:5]
    assert not only_spark and not only_duck, (only_spark, only_duck)
