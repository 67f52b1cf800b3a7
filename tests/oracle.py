"""Run reference SQL in DuckDB over a folder of parquet tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "sandflow" / "plans"

TABLES = [
    "flow_records", "flow_files", "capture_files", "capture_packets", "domain_ranking", "ip_blocklist",
    "keep_patterns", "family_names", "family_types", "host_aliases", "quiet_records", "busy_packets",
]


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def compare(df, name: str, tables: str, digits: int = 9) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the named reference SQL; report a short difference."""
    cols, expected = duck_rows(sql_for(name), tables)
    got_cols = df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = multiset(df.collect())
    exp = multiset(expected)
    if got == exp:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - exp).items())[:3]
    missing = list((exp - got).items())[:3]
    return False, (f"got {sum(got.values())} rows, expected {sum(exp.values())}; "
                   f"extra {extra}; missing {missing}")
