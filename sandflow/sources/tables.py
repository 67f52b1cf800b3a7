"""Named parquet tables in one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep_patterns_list(spark: SparkSession, folder: str) -> list[str]:
    """The keep patterns as a list; it is configuration of bounded size."""
    from sandflow.operators.lookups import bounded_collect

    rows = bounded_collect(read_table(spark, folder, "keep_patterns").select("pattern"), 100_000)
    return [r["pattern"] for r in rows if r["pattern"] is not None]
