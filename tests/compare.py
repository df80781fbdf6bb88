"""Compare a Spark DataFrame with rows from DuckDB as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def norm(v: object, digits: int = 9) -> object:
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):  # a struct from Spark (a tuple subclass, so test it first)
        v = v.asDict()
    if isinstance(v, dict):  # structs and maps, from either engine: entries by name
        return tuple(sorted(((k, norm(x, digits)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first ({sum((a - b).values())}): {only_a}\nonly in second ({sum((b - a).values())}): {only_b}"
