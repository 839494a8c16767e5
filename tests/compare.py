"""Multiset comparison of Spark results with DuckDB oracle results."""

import datetime
import math
import os

import duckdb

TABLES = ("app_events", "purchases", "purchase_feed")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.10g}"))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if isinstance(value, datetime.date):
        return ("date", value.isoformat())
    if value is None:
        return ("null",)
    return ("str", str(value))


def normalize_rows(rows):
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df):
    return normalize_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalize_rows(con.execute(sql).fetchall())


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sorted(actual, key=repr)
        expected = sorted(expected, key=repr)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a} != {e}"
