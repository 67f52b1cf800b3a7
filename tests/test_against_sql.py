"""Every job that has a reference SQL statement beside it returns the same rows as DuckDB
running that statement over the same parquet tables (compared as multisets)."""

from __future__ import annotations

import pytest

from sandflow.plans import clean, describe, extract, profile, store
from tests.oracle import SQL_DIR, compare

JOB_MODULES = [clean, profile, describe, extract, store]


def jobs_with_sql() -> list[tuple[str, object]]:
    found = []
    for path in sorted(SQL_DIR.glob("*.sql")):
        for module in JOB_MODULES:
            job = getattr(module, path.stem, None)
            if callable(job):
                found.append((path.stem, job))
                break
    return found


JOBS = jobs_with_sql()


def test_every_sql_statement_has_a_job():
    assert len(JOBS) == len(list(SQL_DIR.glob("*.sql")))


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_small_tables(spark, small_tables, name, job):
    ok, message = compare(job(spark, small_tables), name, small_tables)
    assert ok, message


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_odd_tables(spark, odd_tables, name, job):
    ok, message = compare(job(spark, odd_tables), name, odd_tables)
    assert ok, message
