"""Lookup tables (display names, malware types, host aliases) and size-checked broadcasts.

A lookup key that is listed more than once is treated as having no entry, so a
conflicting table never duplicates rows of the data it is joined to. Lookups are joined
plainly: Spark broadcasts them when their files are below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandflow.session import max_broadcast_rows


def bounded_collect(df: DataFrame, max_rows: int) -> list:
    """Collect a configuration-sized table, refusing one that exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of configuration, found more")
    return rows


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when the table is proven small; otherwise let the planner choose.

    The check counts at most ``max_rows + 1`` rows. Beyond the bound the join falls back
    to a shuffle join, which adaptive execution may still turn into a broadcast at run time.
    """
    limit = max_rows if max_rows is not None else max_broadcast_rows(df.sparkSession)
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def single_entries(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Keys listed exactly once, with their value; keys listed more often are dropped."""
    return (
        lookup.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_entries"), F.first(value).alias(value))
        .where(F.col("_entries") == 1)
        .select(key, value)
    )


def duplicate_keys(lookup: DataFrame, name: str, key: str, value: str) -> DataFrame:
    """Keys listed more than once: ``(lookup, key, entries, values)``, values sorted byte-wise."""
    return (
        lookup.groupBy(F.col(key).alias("key"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.array_sort(F.collect_set(value)).alias("values"),
        )
        .where(F.col("entries") > 1)
        .select(F.lit(name).alias("lookup"), "key", "entries", "values")
    )


def validate_lookups(names: DataFrame, types: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every repeated key of the family-name, family-type and host-alias lookups."""
    return (
        duplicate_keys(names, "family_names", "family", "name")
        .unionByName(duplicate_keys(types, "family_types", "name", "type"))
        .unionByName(duplicate_keys(aliases, "host_aliases", "ip", "alias"))
    )


def canonical_family(flows: DataFrame, names: DataFrame, out: str = "display") -> DataFrame:
    """Add ``out``: the display name of the raw family label, or the label itself."""
    lookup = single_entries(names, "family", "name").withColumnRenamed("name", "_display")
    return flows.join(lookup, "family", "left").withColumn(
        out, F.coalesce(F.col("_display"), F.col("family"))
    ).drop("_display")


def with_family_type(df: DataFrame, types: DataFrame, name_col: str = "display") -> DataFrame:
    """Add ``type``: the category of a display name listed once, else null."""
    lookup = single_entries(types, "name", "type").withColumnRenamed("name", name_col)
    return df.join(lookup, name_col, "left")


def alias_table(aliases: DataFrame) -> DataFrame:
    """``(ip, alias)`` for addresses with exactly one alias."""
    return single_entries(aliases, "ip", "alias")


def alias_hosts(df: DataFrame, aliases: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the friendly name of the address in ``column``, or the address itself."""
    lookup = alias_table(aliases).select(F.col("ip").alias("_a_ip"), F.col("alias").alias("_a_alias"))
    return (
        df.join(lookup, F.col(column) == F.col("_a_ip"), "left")
        .withColumn(out, F.coalesce(F.col("_a_alias"), F.col(column)))
        .drop("_a_ip", "_a_alias")
    )


def address_labels(flows: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per distinct address seen as source or destination, with its label."""
    ips = flows.select(F.explode(F.array("src_ip", "dst_ip")).alias("ip")).distinct()
    return alias_hosts(ips, aliases, "ip", "label").select("ip", "label")


def remote_label(src_alias: Column, dst_alias: Column, local_prefix: str = "10.127.1.") -> Column:
    """The far end's name and port: the source when the destination is a local host."""
    local = F.col("dst_ip").startswith(local_prefix)
    return F.when(
        local, F.concat(src_alias, F.lit("\n:"), F.col("src_port").cast("string"))
    ).otherwise(F.concat(dst_alias, F.lit("\n:"), F.col("dst_port").cast("string")))


def with_remote_label(df: DataFrame, aliases: DataFrame, out: str = "label",
                      local_prefix: str = "10.127.1.") -> DataFrame:
    labelled = alias_hosts(alias_hosts(df, aliases, "src_ip", "_src_alias"), aliases, "dst_ip", "_dst_alias")
    return labelled.withColumn(
        out, remote_label(F.col("_src_alias"), F.col("_dst_alias"), local_prefix)
    ).drop("_src_alias", "_dst_alias")
