"""Collapsing of repeated flow records within a sample.

A flow meter exports several records per DNS exchange, a flow and its mirror image, and
occasionally repeated lines. Rows of one sample that share the direction-free address
and port pairs and the DNS name collapse to the row with the smallest ``seq``. This is
one aggregation with a map-side partial step, so a group repeated a billion times costs
one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandflow.functions.keys import compat_conversation_key, conversation_key
from sandflow.schema import SAMPLE_KEY


def row_order(columns: list[str]) -> Column:
    """Order of a sample's rows: by ``seq``, then by the other columns as they stand, nulls last.

    Rows that share a seq may differ. With every column in the order, the first row does not depend on
    partitioning or file order. ``packet_stats`` comes last, so it is compared only when all else is equal.
    """
    rest = [c for c in columns if c not in (*SAMPLE_KEY, "seq", "packet_stats")]
    parts = [F.col("seq")]
    for c in rest:
        parts += [F.col(c).isNull().alias(f"{c}_is_null"), F.col(c)]
    if "packet_stats" in columns:
        parts.append(F.col("packet_stats"))
    return F.struct(*parts)


def dedup_flows(flows: DataFrame, compat: bool = False) -> DataFrame:
    """Keep the first row (``row_order``) of each repeated flow; applying it again changes nothing.

    Protocol and times are ignored, and null names are equal to each other. With
    ``compat`` the pairs are concatenated as text without a separator, as the original
    tool did, so ports (1, 234) and (12, 34) collide. Callers that need no packet
    statistics drop that column first: the same rows stay, and far fewer bytes are shuffled.
    """
    key_cols = compat_conversation_key() if compat else conversation_key()
    keyed = flows.select(*SAMPLE_KEY, *key_cols, F.col("dns_name").alias("_name"),
                         row_order([c for c in flows.columns if c != "dns_name"]).alias("_row"))
    kept = keyed.groupBy(*keyed.columns[:-1]).agg(F.min("_row").alias("_row"))
    own = {"dns_name": F.col("_name"), **{c: F.col(c) for c in SAMPLE_KEY}}
    return kept.select(*[own.get(c, F.col(f"_row.{c}")).alias(c) for c in flows.columns])
