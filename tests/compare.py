"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["contracts", "bar_files", "bar_lines", "trades", "commodity_prices", "supply_balance",
          "macro_indicators", "orders", "lineitem", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_match(spark_rows, duck_rows, rel=1e-6, digits=6):
    """Sort both sides and compare value by value with a relative tolerance."""
    a = sorted((tuple(_norm(v, 9) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, 9) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{ra} vs {rb}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""


def compare(df, con, sql):
    cols = df.columns
    spark_rows = [tuple(r[c] for c in cols) for r in df.collect()]
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    idx = [dcols.index(c) for c in cols]
    duck_rows = [tuple(r[i] for i in idx) for r in duck_rows]
    return rows_match(spark_rows, duck_rows)
