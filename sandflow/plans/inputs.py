"""Loading the job inputs from a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sandflow.schema import FLOW_COLUMNS
from sandflow.sources.tables import keep_patterns_list, read_table


def flows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "flow_records").select(*FLOW_COLUMNS)


def all_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Flow records together with those of quiet samples, which are kept in a table of their own."""
    return flows(spark, tables).unionByName(read_table(spark, tables, "quiet_records"), allowMissingColumns=True)


def packets(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "capture_packets")


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def keep_patterns(spark: SparkSession, tables: str) -> list[str]:
    return keep_patterns_list(spark, tables)
