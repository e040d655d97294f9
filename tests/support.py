"""Helpers to compare a Spark result with a DuckDB reference query, and to look at its plan."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import duckdb

RAW_TABLES = ("shops", "product_feed", "fx_rates", "shoppers", "order_lines", "branches", "branch_sales")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time(0) else value
    return value


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float, Decimal)) else "", v if isinstance(v, (int, float, Decimal)) else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    left = sorted((tuple(_normal(v) for v in r) for r in actual), key=_sort_key)
    right = sorted((tuple(_normal(v) for v in r) for r in expected), key=_sort_key)
    assert len(left) == len(right), f"{context}: {len(left)} rows vs {len(right)} expected"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"{context}: row width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"{context}: row {i} column {j}: {x!r} != {y!r}\n{a}\n{b}"


def assert_matches_sql(df, sql: str, folder: str, context: str = "") -> None:
    columns, actual = spark_rows(df)
    expected_columns, expected = duckdb_rows(sql, folder)
    assert columns == expected_columns, f"{context}: columns {columns} vs {expected_columns}"
    assert_same_rows(actual, expected, context)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def below_shuffle(df, key: str) -> str:
    """The part of the plan below its lowest shuffle by ``key``."""
    return re.split(rf"Exchange hashpartitioning\({key}#", plan(df))[-1]
