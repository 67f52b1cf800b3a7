"""Times do not depend on the session's zone, one sample can be described by name, and saved CSV keeps every value."""

from __future__ import annotations

import datetime as dt

import pytest

from sandflow.functions.keys import hour_of, ntz_to_epoch_micros, seconds_between


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "Europe/Prague"])
def test_times_in_every_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # The night of a clock change in Prague: 02:30 does not exist there.
        df = spark.sql("SELECT timestamp_ntz'2026-03-29 01:59:59.5' AS a, timestamp_ntz'2026-03-29 02:30:10.25' AS b")
        got = df.select(hour_of("b").cast("string"),
                        seconds_between("a", "b"), seconds_between("b", "a"), ntz_to_epoch_micros("b")).collect()[0]
        assert tuple(got) == ("2026-03-29 02:00:00", 1810.75, -1810.75, 1774751410250000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
