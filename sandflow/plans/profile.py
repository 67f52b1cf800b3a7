"""Profiling jobs: hosts, destinations, shared infrastructure and family summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandflow.operators import classify, lookups, metering, profiling, reporting, sketches
from sandflow.operators.dedup import dedup_flows as _dedup
from sandflow.plans import inputs
from sandflow.session import run_dir


def infer_host_ip(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.infer_host_ip(inputs.flows(spark, tables))


def sample_destinations(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.sample_destinations(inputs.flows(spark, tables))


def remote_destinations(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.remote_destinations(inputs.flows(spark, tables))


def shared_ips(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.shared_ips(inputs.flows(spark, tables))


def mine_ip_blocklist(spark: SparkSession, tables: str) -> DataFrame:
    """Mine shared destinations and write them as a removal list with header ``DST_IP,family``."""
    mined = profiling.shared_ips(inputs.flows(spark, tables))
    out = run_dir(spark, "mine_ip_blocklist")
    mined.select(F.col("ip").alias("DST_IP"), F.col("family_count").alias("family")).write.csv(out, header=True)
    from sandflow.sources.lists import read_ip_list

    return read_ip_list(spark, out)


def ip_list_drift(spark: SparkSession, tables: str) -> DataFrame:
    flows = inputs.flows(spark, tables)
    return profiling.ip_list_drift(inputs.table(spark, tables, "ip_blocklist"), profiling.shared_ips(flows))


def family_pair_shared_ips(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.family_pair_shared_ips(inputs.flows(spark, tables))


def sample_profile(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.sample_profile(inputs.flows(spark, tables))


def family_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reporting.family_summary(inputs.flows(spark, tables))


def canonical_family(spark: SparkSession, tables: str) -> DataFrame:
    return reporting.family_display_counts(inputs.flows(spark, tables), inputs.table(spark, tables, "family_names"))


def with_family_type(spark: SparkSession, tables: str) -> DataFrame:
    return reporting.family_types_by_display(
        inputs.flows(spark, tables),
        inputs.table(spark, tables, "family_names"),
        inputs.table(spark, tables, "family_types"),
    )


def family_report(spark: SparkSession, tables: str) -> DataFrame:
    return reporting.family_report(
        inputs.flows(spark, tables),
        inputs.table(spark, tables, "family_names"),
        inputs.table(spark, tables, "family_types"),
    )


def cleaned_family_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The headline table: the family report over the cleaned dataset, which is written first."""
    from sandflow.plans.clean import build, write_clean_result

    out = run_dir(spark, "cleaned_family_summary")
    cleaned = write_clean_result(build(spark, tables), out).kept
    report = reporting.family_report(
        cleaned, inputs.table(spark, tables, "family_names"), inputs.table(spark, tables, "family_types")
    )
    report.write.parquet(f"{out}/family_table")
    return spark.read.parquet(f"{out}/family_table")


def alias_hosts(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.address_labels(inputs.flows(spark, tables), inputs.table(spark, tables, "host_aliases"))


def validate_lookups(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.validate_lookups(
        inputs.table(spark, tables, "family_names"),
        inputs.table(spark, tables, "family_types"),
        inputs.table(spark, tables, "host_aliases"),
    )


def select_sample(spark: SparkSession, tables: str) -> DataFrame:
    return reporting.select_sample(inputs.flows(spark, tables))


def top_dns_names_per_family(spark: SparkSession, tables: str) -> DataFrame:
    return reporting.top_dns_names(inputs.flows(spark, tables))


def family_hourly_activity(spark: SparkSession, tables: str) -> DataFrame:
    return reporting.family_hourly_activity(inputs.flows(spark, tables))


def family_port_profile(spark: SparkSession, tables: str) -> DataFrame:
    return reporting.family_port_profile(inputs.flows(spark, tables))


def dedup_flows(spark: SparkSession, tables: str) -> DataFrame:
    return _dedup(inputs.flows(spark, tables))


def dedup_flows_compat(spark: SparkSession, tables: str) -> DataFrame:
    return _dedup(inputs.flows(spark, tables), compat=True)


def flow_keys(spark: SparkSession, tables: str) -> DataFrame:
    from sandflow.functions.keys import conversation_key, node_key

    return inputs.flows(spark, tables).select("family", "sample", "seq", node_key().alias("node_key"),
                                              *conversation_key())


def remote_labels(spark: SparkSession, tables: str) -> DataFrame:
    flows = inputs.flows(spark, tables)
    return lookups.with_remote_label(flows, inputs.table(spark, tables, "host_aliases")).select(
        "family", "sample", "seq", "label"
    )


def flow_duration_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return reporting.flow_duration_histogram(inputs.flows(spark, tables))


def family_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """The infrastructure that one family alone uses, once background traffic is removed."""
    from sandflow.plans.clean import cleaned_flows

    return profiling.family_indicators(cleaned_flows(spark, tables))


def find_beacons(spark: SparkSession, tables: str) -> DataFrame:
    """Which samples call which remote services at even intervals, as command-and-control beacons do?"""
    from sandflow.plans.clean import cleaned_flows

    return profiling.find_beacons(cleaned_flows(spark, tables))


def hunt_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Which family's own infrastructure, as known from the flow records, does each new capture contact?"""
    flows = metering.flow_records(metering.meter_packets(inputs.packets(spark, tables)))
    return profiling.hunt_indicators(flows, family_indicators(spark, tables))


def approx_family_cardinalities(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_family_cardinalities(inputs.flows(spark, tables))


def flow_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.flow_duration_quantiles(inputs.flows(spark, tables))


def approx_top_destinations(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_top_destinations(inputs.flows(spark, tables))


def sample_family_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each sample's family from its flow features; held-out samples measure the model."""
    return classify.train_and_predict(classify.sample_features(inputs.flows(spark, tables)))
