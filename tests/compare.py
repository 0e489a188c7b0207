"""Exact comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tillroll.tables import TABLE_NAMES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A zone other than UTC, so every statement is checked to be zone-independent.
    con.execute("SET TimeZone = 'America/New_York'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", decimal.Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    if isinstance(v, dict):
        return ("struct", tuple((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if v is None:
        return ("null",)
    return (type(v).__name__, v)


def _rows(table, columns):
    data = table.to_pylist()
    return sorted((tuple(_norm(r[c]) for c in columns) for r in data), key=repr)


def spark_rows(df):
    return df.toArrow()


def assert_same(df, sql: str, folder: str, columns=None) -> int:
    """Assert the Spark DataFrame holds the same rows (as a multiset) as the SQL; return the count."""
    got = spark_rows(df)
    want = duck(folder).sql(sql).to_arrow_table()
    cols = list(columns or df.columns)
    assert set(cols) <= set(want.column_names), (cols, want.column_names)
    g, w = _rows(got, cols), _rows(want, cols)
    if g != w:
        gs, ws = set(g), set(w)
        extra = [r for r in g if r not in ws][:5]
        missing = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} vs sql {len(w)}\nonly in spark: {extra}\nonly in sql: {missing}"
        )
    return len(g)
