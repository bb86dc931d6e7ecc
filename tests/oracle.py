"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

from flowcase.sources.tables import TABLES

SQL_DIR = Path(__file__).resolve().parents[1] / "flowcase" / "plans" / "sql"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, root: str, sql: str, show: int = 5) -> None:
    """Assert the Spark frame equals the SQL result as a multiset of normalised rows, columns in order."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(tuple(norm(x) for x in r) for r in s_rows)
    b = Counter(tuple(norm(x) for x in r) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())[:show]
        only_d = list((b - a).elements())[:show]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\nonly spark: {only_s}\nonly sql: {only_d}"
        )
