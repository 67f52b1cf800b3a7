"""Value-domain rules on hand-made flow rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

from pyspark.sql import functions as F

from sandflow.operators import validation
from sandflow.schema import FLOW_SCHEMA

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def row(seq, src="10.127.1.5", dst="198.18.0.9", sport=1234, dport=443, proto=6, last=T0, packets=1, bytes_=40,
        bytes_rev=0):
    return ("fam", "s.csv", seq, src, dst, sport, dport, proto, T0, last, None, 0, bytes_, bytes_rev, packets, 0, 0,
            0, None)


def test_rules(spark):
    rows = [
        row(1),
        row(2, src="256.1.1.1"),
        row(3, dst="fe80::1:2"),
        row(4, dst="2001:db8::1::2"),
        row(5, src="01.2.3.4"),
        row(6, sport=70000, dport=-1),
        row(7, proto=300),
        row(8, last=None),
        row(9, last=T0 - dt.timedelta(microseconds=1)),
        row(10, packets=-1, bytes_rev=None),
        row(11, src=None),
        row(12, dst="::ffff:192.0.2.1"),
        row(13, bytes_rev=None, packets=None),
        row(13, bytes_rev=None, packets=None),
        row(14, src="not an address", proto=-1),
    ]
    df = spark.createDataFrame(rows, FLOW_SCHEMA)
    checked = validation.with_broken_rules(df)
    got = sorted((r.seq, r.rule) for r in validation.rule_violations(checked).collect())
    assert got == [
        (2, "bad_ip"), (4, "bad_ip"), (5, "bad_ip"), (6, "bad_port"), (7, "bad_protocol"), (8, "no_end"),
        (9, "ends_before_start"), (10, "negative_count"), (11, "bad_ip"), (14, "bad_ip"), (14, "bad_protocol"),
    ]
    valid = sorted(r.seq for r in validation.valid_rows(checked).collect())
    assert valid == [1, 3, 12, 13, 13]
    quarantined = {r.seq: r.rules for r in validation.quarantined_rows(checked).collect()}
    assert quarantined[14] == ["bad_ip", "bad_protocol"]


def test_addresses_equal_the_standard_library(spark):
    rng = random.Random(9)
    parts = ["1", "ab", "ffff", "0", "::", ":", ":", ":", "1.2.3.4", "g", "12345", "256.1.1.1"]
    texts = {"".join(rng.choices(parts, k=rng.randint(1, 16))) for _ in range(6_000)}
    texts |= {"64:ff9b::1:2:192.0.2.1", "1:2:3:4:5::6:1.2.3.4", "::", "::1\n", "1.2.3.4\n", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5::1.2.3.4"}
    for _ in range(3_000):  # mostly valid ones
        groups = [rng.choice(["0", "1", "ab", "FFFF"]) for _ in range(rng.randint(5, 8))]
        groups[rng.randrange(len(groups))] = rng.choice(["", "1"])
        texts.add(":".join(groups) + rng.choice(["", ":1.2.3.4", ":"]))

    def valid(text):
        try:
            return "%" not in text and bool(ipaddress.ip_address(text))
        except ValueError:
            return False

    found = spark.createDataFrame([(t,) for t in texts], "ip string").select("ip", validation.valid_address(F.col("ip")).alias("ok")).collect()
    assert {r.ip for r in found if r.ok} == {t for t in texts if valid(t)}
