"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("players", "play_sessions", "payment_txns", "campaigns", "bonuses", "ab_test_assignments")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("1bool", v)
    if isinstance(v, Decimal):
        return ("2num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return ("2num", str(Decimal(v)))
    if isinstance(v, float):
        return ("3float", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("4ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("5date", v.isoformat())
    return ("6str", str(v))


def _close(a, b, rel=1e-9):
    if a[0] == "3float" and b[0] == "3float":
        x, y = a[1], b[1]
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return a == b


def diff_rows(spark_cols, spark_rows, duck_cols, duck_rows, rel=1e-9, limit=5):
    """Empty list when the two results hold the same rows as multisets."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return [f"columns differ: {spark_cols} vs {duck_cols}"]
    a = sorted(tuple(_norm(v) for v in r) for r in spark_rows)
    b = sorted(tuple(_norm(v) for v in r) for r in duck_rows)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for x, y in zip(a, b):
        if len(problems) >= limit:
            break
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n   duck {y}")
    return problems


def compare(df, folder: str, sql: str, rel=1e-9):
    rows = [tuple(r) for r in df.collect()]
    dcols, drows = duck(folder, sql)
    return diff_rows(df.columns, rows, dcols, drows, rel)
