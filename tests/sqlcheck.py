"""Compare a query's Spark result with its DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "club", "product", "membership", "member", "tran", "tran_item", "drawer", "draft", "checkin",
    "subscription", "enrolment", "package_session", "contact", "employee_job", "balance_snapshot",
    "reporting_hierarchy",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW \"{t}\" AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()], df.columns


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [tuple(_norm(x) for x in r) for r in cur.fetchall()], cols


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def _close(a, b):
    if a == b:
        return True
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b)) + 1e-9
    return False


def compare(spark_df, con, sql, limit: int = 5) -> list[str]:
    """Differences between the two results, as messages (empty when equal as bags of rows)."""
    srows, scols = rows_of_spark(spark_df)
    drows, dcols = rows_of_duck(con, sql)
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark={scols} sql={dcols}")
    srows.sort(key=_key)
    drows.sort(key=_key)
    if len(srows) != len(drows):
        problems.append(f"row count spark={len(srows)} sql={len(drows)}")
    from collections import Counter
    sc, dc = Counter(srows), Counter(drows)
    only_s = list((sc - dc).elements())
    only_d = list((dc - sc).elements())
    # tolerate float noise: pair rows that are close
    if only_s or only_d:
        rest_d = list(only_d)
        still_s = []
        for r in only_s:
            hit = next((i for i, q in enumerate(rest_d) if len(q) == len(r) and all(_close(a, b) for a, b in zip(r, q))), None)
            if hit is None:
                still_s.append(r)
            else:
                rest_d.pop(hit)
        only_s, only_d = still_s, rest_d
    if only_s or only_d:
        problems.append(f"{len(only_s)} rows only in spark, e.g. {only_s[:limit]}")
        problems.append(f"{len(only_d)} rows only in sql, e.g. {only_d[:limit]}")
    return problems
