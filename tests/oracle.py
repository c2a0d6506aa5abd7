"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "order_source",
    "order_changes",
    "delivery_updates",
    "event_messages",
    "event_loads",
    "purchases",
    "purchase_lines",
    "task_runs",
)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _key(row):
    return tuple((k, "" if isinstance(x, float) else x) for k, x in row) + tuple(
        round(x, 6) if isinstance(x, float) and not math.isnan(x) else 0 for _, x in row
    )


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a[1] == b[1]


def compare(spark_df, base_dir: str, sql: str, ordered: bool = False) -> None:
    """Assert the Spark DataFrame and the SQL give the same rows (and columns)."""
    cols, expected = duckdb_rows(base_dir, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert all(_close(a, b) for a, b in zip(g, e)), (i, g, e)
