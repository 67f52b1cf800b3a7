"""Storage jobs: the partitioned dataset round trip and record validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sandflow.operators import validation
from sandflow.plans import inputs
from sandflow.session import run_dir
from sandflow.sources import dataset


def dataset_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Save the flows partitioned by family and as CSV, and return the reloaded columnar copy."""
    out = run_dir(spark, "dataset_round_trip")
    flows = inputs.flows(spark, tables)
    dataset.save_partitioned(flows, f"{out}/flows")
    reloaded = dataset.load_partitioned(spark, f"{out}/flows")
    dataset.export_csv(reloaded, f"{out}/csv")
    return reloaded


def validate_flow_records(spark: SparkSession, tables: str) -> DataFrame:
    """Check every row against the meter's value domains.

    Writes ``valid/`` (rows breaking no rule) and ``quarantine/`` (offending rows whole,
    with their rules) and returns one row per broken rule.
    """
    out = run_dir(spark, "validate_flow_records")
    checked = validation.with_broken_rules(inputs.flows(spark, tables))
    checked.write.mode("errorifexists").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    validation.valid_rows(stored).write.mode("errorifexists").parquet(f"{out}/valid")
    validation.quarantined_rows(stored).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return validation.rule_violations(stored)
