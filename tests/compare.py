"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df`` with timestamps as UTC text (independent of the session zone)."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    return [tuple(_norm(v) for v in row) for row in rows]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str,
                     ordered: bool = False) -> None:
    """Same rows, counted with multiplicity (and in the same order with ``ordered``)."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs SQL {len(want)}"
    if ordered:
        assert got == want
        return
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    assert not missing and not extra, (
        f"rows differ; first missing {list(missing.items())[:5]}, first extra {list(extra.items())[:5]}")
