"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

LOG_NAMES = ["atm_event_log", "typed_event_log", "ledger_log", "account_state_log", "atm_state_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per landed log of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOG_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(v):
    """A comparable, hashable form of one value: timestamps to epoch micros, structs to tuples."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.replace(microsecond=0).timestamp()) * 1_000_000 + v.microsecond)
    if isinstance(v, dt.date):
        return ("date", v.toordinal())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.000001"))))
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, float):
        return ("f", round(v, 6)) if math.isfinite(v) else ("f", str(v))
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in reference: {only_b}"


def parsed_json(text):
    return None if text is None else json.loads(text)
