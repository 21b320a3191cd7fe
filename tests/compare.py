"""Multiset comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = [
    "address_points", "voter_rolls", "lookup_responses", "validation_cache", "geocode_cache",
    "zip_areas", "districts", "precincts", "county_codes",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns) -> Counter:
    return Counter(tuple(_norm(r[c], 6) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out[tuple(_norm(d[c], 6) for c in columns)] += 1
    return out


def _loose(row):
    return tuple(("~", round(v, 2)) if isinstance(v, float) else v for v in row)


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def same(spark_rows: Counter, duck_rows: Counter) -> bool:
    """Equal as multisets, floats compared with a small tolerance."""
    if spark_rows == duck_rows:
        return True
    a = sorted(spark_rows.elements(), key=lambda r: repr(_loose(r)))
    b = sorted(duck_rows.elements(), key=lambda r: repr(_loose(r)))
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    a = spark_rows - duck_rows
    b = duck_rows - spark_rows
    return f"only spark ({sum(a.values())}): {list(a)[:limit]}\nonly duckdb ({sum(b.values())}): {list(b)[:limit]}"
