"""Keys and names computed per flow, all as built-in (JVM-side) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of reverse-lookup (PTR) names for IPv4 addresses.
PTR_SUFFIX = ".in-addr.arpa"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def normalize_ptr_name(name: Column | str, compat: bool = False) -> Column:
    """Remove a final ``.in-addr.arpa``; octets stay reversed and null stays null.

    With ``compat`` every trailing character of the set ``.in-addr.arpa`` is stripped
    instead, which also shortens names such as ``x.example.in`` to ``x.example``.
    """
    col = F.col(name) if isinstance(name, str) else name
    if compat:
        return F.rtrim(col, F.lit(PTR_SUFFIX))
    return F.regexp_replace(col, r"\.in-addr\.arpa\z", "")


def node_key() -> Column:
    """Directional flow identity: ``src_ip:src_port`` newline ``dst_ip:dst_port-protocol``."""
    return F.format_string("%s:%d\n%s:%d-%d", "src_ip", "src_port", "dst_ip", "dst_port", "protocol")


def conversation_key() -> list[Column]:
    """Direction-free key: the IP pair and the port pair, each sorted on its own."""
    return [
        F.least("src_ip", "dst_ip").alias("ip_lo"),
        F.greatest("src_ip", "dst_ip").alias("ip_hi"),
        F.least("src_port", "dst_port").alias("port_lo"),
        F.greatest("src_port", "dst_port").alias("port_hi"),
    ]


def compat_conversation_key() -> list[Column]:
    """The original tool's key: each pair sorted as text and concatenated with no separator."""
    sp = F.col("src_port").cast("string")
    dp = F.col("dst_port").cast("string")
    return [
        F.concat(F.least("src_ip", "dst_ip"), F.greatest("src_ip", "dst_ip")).alias("ips"),
        F.concat(F.least(sp, dp), F.greatest(sp, dp)).alias("ports"),
    ]


def epoch_micros_to_ntz(micros: Column | str) -> Column:
    """Microseconds since 1970 as a timestamp without time zone, independent of the session zone."""
    col = F.col(micros) if isinstance(micros, str) else micros
    return F.timestamp_add("MICROSECOND", col, F.expr(_EPOCH_NTZ))


def hour_of(ts: Column | str) -> Column:
    """A timestamp without time zone truncated to its hour, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    into_hour = F.make_dt_interval(mins=F.minute(col), secs=F.extract(F.lit("SECOND"), col))
    return col - into_hour


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds, independent of the session zone; negative when ``end`` is earlier."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return ((e - s).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")


def ntz_to_epoch_micros(ts: Column | str) -> Column:
    """The inverse of ``epoch_micros_to_ntz``."""
    return micros_between(F.expr(_EPOCH_NTZ), ts)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double; negative when ``end`` is earlier."""
    return micros_between(start, end).cast("double") / F.lit(1e6)
