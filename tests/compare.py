"""Helpers for comparing a job's rows with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("user_purchase", "movie_review", "log_reviews", "movie_critique")


def normalize(value):
    """A hashable, comparable form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalize_rows(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{input_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing from job: {missing}\nextra in job: {extra}"
