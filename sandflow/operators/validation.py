"""Value-domain checks of flow records: which rows break which rule.

Every rule is a boolean column expression, so checking a row costs one pass inside
whole-stage code generation; a row breaking several rules yields one violation per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An IPv4 octet 0..255 without leading zeros, and a dotted quad of four of them. \z is the very end, also after a line feed.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_QUAD = rf"{_OCTET}(\.{_OCTET}){{3}}"
IPV4_PATTERN = rf"^{_QUAD}\z"


def _ipv6_pattern() -> str:
    """Eight groups of 1-4 hex digits; the last two may be a dotted quad, and one '::' stands for at least one group."""
    h = "[0-9A-Fa-f]{1,4}"
    forms = [rf"({h}:){{7}}{h}", rf"({h}:){{6}}{_QUAD}"]
    for before in range(8):  # groups before the '::'
        left = rf"{h}(:{h}){{{before - 1}}}" if before else ""
        right = [rf"({h}(:{h}){{0,{6 - before}}})?"] if before < 7 else [""]
        if before < 6:
            right.append(rf"({h}:){{0,{5 - before}}}{_QUAD}")
        forms += [f"{left}::{r}" for r in right]
    return rf"^({'|'.join(forms)})\z"


IPV6_PATTERN = _ipv6_pattern()

RULES = ["bad_ip", "bad_port", "bad_protocol", "no_end", "ends_before_start", "negative_count"]


def valid_address(ip: Column) -> Column:
    return ip.isNotNull() & (ip.rlike(IPV4_PATTERN) | ip.rlike(IPV6_PATTERN))


def _outside(c: str, low: int, high: int) -> Column:
    return F.coalesce((F.col(c) < low) | (F.col(c) > high), F.lit(False))


def rule_checks() -> dict[str, Column]:
    """Rule name to a column that is true when the row breaks it; null values break nothing
    except a null address, which is not an address, and a null end time."""
    negative = F.lit(False)
    for c in ("packets", "bytes", "packets_rev", "bytes_rev"):
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return {
        "bad_ip": ~valid_address(F.col("src_ip")) | ~valid_address(F.col("dst_ip")),
        "bad_port": _outside("src_port", 0, 65535) | _outside("dst_port", 0, 65535),
        "bad_protocol": _outside("protocol", 0, 255),
        "no_end": F.col("time_last").isNull(),
        "ends_before_start": F.coalesce(F.col("time_last") < F.col("time_first"), F.lit(False)),
        "negative_count": negative,
    }


def with_broken_rules(flows: DataFrame) -> DataFrame:
    """Adds ``broken``: the array of rules the row breaks, in rule order (empty when valid)."""
    checks = rule_checks()
    broken = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return flows.withColumn("broken", broken)


def rule_violations(checked: DataFrame) -> DataFrame:
    """One row per (row, broken rule) of a table marked by ``with_broken_rules``."""
    return checked.select("family", "sample", "seq", F.explode("broken").alias("rule"))


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("broken") == 0).drop("broken")


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Whole offending rows with the rules they break."""
    return checked.where(F.size("broken") > 0).withColumnRenamed("broken", "rules")
