"""Bounded-error summaries stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import duckdb

from sandflow.plans import profile


def exact(sql: str, tables: str) -> dict:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flow_records AS SELECT * FROM read_parquet('{tables}/flow_records.parquet')")
    return {r[0]: r[1:] for r in con.sql(sql).fetchall()}


def test_cardinalities_within_five_percent(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        truth = exact("SELECT family, count(DISTINCT sample), count(DISTINCT dst_ip), count(DISTINCT dns_name) "
                      "FROM flow_records GROUP BY family", tables)
        got = {r["family"]: r for r in profile.approx_family_cardinalities(spark, tables).collect()}
        assert set(got) == set(truth)
        for family, (samples, dests, names) in truth.items():
            row = got[family]
            for est, true in ((row.samples_est, samples), (row.destinations_est, dests), (row.dns_names_est, names)):
                assert abs(est - true) <= 0.05 * true, (family, est, true)


def test_duration_quantiles_within_rank_error(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW flow_records AS SELECT * FROM read_parquet('{tables}/flow_records.parquet')")
        durations = {}
        for family, d in con.sql("SELECT family, epoch_us(time_last) - epoch_us(time_first) FROM flow_records "
                                 "WHERE time_last IS NOT NULL").fetchall():
            durations.setdefault(family, []).append(d / 1e6)
        got = {r["family"]: r for r in profile.flow_duration_quantiles(spark, tables).collect()}
        assert set(got) == set(durations)
        for family, values in durations.items():
            values.sort()
            n = len(values)
            row = got[family]
            assert row.n == n
            slack = max(1, math.floor(0.01 * n))
            for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-9]
                assert ranks, (family, q, est)
                assert min(abs(r - target) for r in ranks) <= slack, (family, q)


def test_top_destinations_bounds(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW flow_records AS SELECT * FROM read_parquet('{tables}/flow_records.parquet')")
        rows = con.sql("SELECT family, dst_ip, count(*), sum(count(*)) OVER (PARTITION BY family) "
                       "FROM flow_records GROUP BY family, dst_ip").fetchall()
        got = {(r.family, r.dst_ip): r.flows_est for r in profile.approx_top_destinations(spark, tables).collect()}
        for family, ip, n, total in rows:
            share = n / total
            if share >= 0.011:
                assert (family, ip) in got
            if share < 0.009:
                assert (family, ip) not in got
            if (family, ip) in got:
                assert abs(got[(family, ip)] - n) <= 0.001 * total
