"""Comparison helpers: Spark results against DuckDB statements or Python rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
from pyspark.sql import DataFrame

TABLES = ["bike_lines", "bike_archives", "ride_trips", "ride_trips_legacy", "ride_deliveries"]


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run on the stored tables as views."""
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _coarse(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return (1, float(f"{v:.6g}"))
    if v is None:
        return (0,)
    if isinstance(v, (datetime, date)):
        return (1, v.isoformat())
    return (1, v)


def _same(a, b, rel_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel_tol: float = 1e-9) -> None:
    """Equal as multisets, floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=lambda r: tuple(_coarse(v) for v in r))
    e_sorted = sorted(expected, key=lambda r: tuple(_coarse(v) for v in r))
    for got, want in zip(a_sorted, e_sorted):
        assert len(got) == len(want)
        assert all(_same(x, y, rel_tol) for x, y in zip(got, want)), f"row {got} differs from {want}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, rel_tol: float = 1e-9) -> None:
    """The DataFrame has the statement's columns, in order, and the same rows."""
    columns, expected = duckdb_result(data_dir, sql)
    assert df.columns == columns
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, rel_tol)
