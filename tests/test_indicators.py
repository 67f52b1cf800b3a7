"""Hunting for known indicators in new flows, against loops over rows. All addresses and names are made up for this test."""

from __future__ import annotations

import datetime as dt
import random

from sandflow.operators import profiling


def test_hunt_equals_loops(spark):
    rng = random.Random(10)
    start = dt.datetime(2026, 3, 2)
    ips, names = [f"198.18.0.{k}" for k in range(9)], ["a.test", "b.test", " A.test", "c.test.in-addr.arpa", "d.test", "", None]
    indicators = [(f"fam{k % 3}", "ip", ip) for k, ip in enumerate(ips[:6])] + [("fam0", "name", "a.test"), ("fam1", "name", "c.test"), ("fam0", "name", "198.18.0.8")]
    flows = []
    for k in range(300):
        ends = ["10.127.1.5", rng.choice(ips)]
        rng.shuffle(ends)
        flows.append(("new", f"s{k % 4}.csv", start + dt.timedelta(seconds=rng.randrange(999)), *ends, rng.choice(names), rng.choice([1, 12, None])))
    expected = {}
    for family, sample, time, src, dst, name, qtype in flows:
        far = src if dst.startswith("10.127.1.") else dst
        looked_up = None if name is None or qtype == 12 else name.removesuffix(".in-addr.arpa")
        hits = [(f, kind, value) for f, kind, value in indicators if value == (far if kind == "ip" else looked_up)]
        for matched in {f for f, _, _ in hits}:
            own = expected.setdefault((family, sample, matched), (set(), set(), []))
            for f, kind, value in hits:
                if f == matched:
                    own[kind == "name"].add(value)
            own[2].append(time)
    found = profiling.hunt_indicators(
        spark.createDataFrame(flows, "family string, sample string, time_first timestamp_ntz, src_ip string, dst_ip string, dns_name string, dns_qtype int"),
        spark.createDataFrame(indicators, "family string, kind string, indicator string")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {k: (len(i), len(n), len(t), min(t), max(t)) for k, (i, n, t) in expected.items()}
