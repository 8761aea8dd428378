"""Compare Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    return con


def norm(v, digits: int = 9):
    """A comparable, hashable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(decimal.Decimal(repr(v)), digits).normalize() if abs(v) < 1e15 else v
    if isinstance(v, int):
        return decimal.Decimal(v)
    if isinstance(v, decimal.Decimal):
        return round(v, digits).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df, columns=None, digits=9):
    cols = columns or df.columns
    return sorted((tuple(norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_sql(con, sql, columns, digits=9):
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return sorted((tuple(norm(x, digits) for x in r) for r in cur.fetchall()), key=_key)


def assert_matches(df, con, sql, columns=None, digits=9):
    cols = columns or df.columns
    got = rows_of_spark(df, cols, digits)
    exp = rows_of_sql(con, sql, cols, digits)
    if got != exp:
        gs, es = set(got), set(exp)
        only_g = [r for r in got if r not in es][:5]
        only_e = [r for r in exp if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(exp)}\nonly spark: {only_g}\nonly sql: {only_e}"
        )
