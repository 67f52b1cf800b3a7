"""Extraction jobs: captures to labelled flows, and the flow tree they are stored in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandflow.functions.dns import decode_question
from sandflow.operators import lookups, metering, naming
from sandflow.plans import inputs
from sandflow.schema import METERED_FLOW_COLUMNS
from sandflow.session import run_dir, ship_package
from sandflow.sources import captures as _captures
from sandflow.sources import flow_tree
from sandflow.sources.captures import capture_catalog as _catalog


def metered(spark: SparkSession, tables: str, dns: bool = False) -> DataFrame:
    return metering.meter_packets(inputs.packets(spark, tables), dns=dns)


def packet_flow_ids(spark: SparkSession, tables: str) -> DataFrame:
    return metering.packet_flow_ids(metered(spark, tables))


def packet_flows(spark: SparkSession, tables: str) -> DataFrame:
    return metering.packet_flows(metered(spark, tables))


def metering_hot_conversation(spark: SparkSession, tables: str) -> DataFrame:
    """Flows of captures in which one conversation that never rests holds most packets."""
    return metering.packet_flows(metering.meter_packets(inputs.table(spark, tables, "busy_packets"), dns=False))


def packet_sequences(spark: SparkSession, tables: str) -> DataFrame:
    return metering.packet_sequences(metered(spark, tables))


def dns_fields_from_packets(spark: SparkSession, tables: str) -> DataFrame:
    return metering.dns_fields(metered(spark, tables, dns=True))


def malformed_report(packets: DataFrame) -> DataFrame:
    """Per capture: packets, exact repeats, packets with impossible lengths, DNS messages that do not decode."""
    ship_package(packets.sparkSession)

    @F.pandas_udf("boolean")
    def undecodable(payload):
        return payload.map(lambda b: b is not None and decode_question(b) is None)

    return packets.groupBy("family", "sample").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("packet_no").alias("packets"),
        F.count_if((F.col("payload_len") > F.col("ip_len")) | (F.col("payload_len") < 0)).alias("bad_lengths"),
        F.count_if(undecodable("dns_payload")).alias("undecodable_dns"),
    )


def name_remote_hosts(packets: DataFrame) -> DataFrame:
    """Which name did the sample last look up for each flow's remote server?"""
    flows = metering.packet_flows(metering.meter_packets(packets, dns=False))
    return naming.name_remote_hosts(flows, naming.answered_addresses(metering.distinct_packets(packets)))


def extract_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Meter every capture's packets into flows; store them as a flow tree, with a report.

    Layout of the run folder: ``flows/`` (columnar copy), ``tree/<family>/<sample>``
    (CSV per sample, typed header), ``malformed/`` (per-capture report) and
    ``_COMPLETE`` (written last, once every capture is stored).
    """
    packets = inputs.packets(spark, tables)
    out = run_dir(spark, "extract_flows")
    flows = metering.flow_records(metering.meter_packets(packets)).select(*METERED_FLOW_COLUMNS)
    flows.write.partitionBy("family").parquet(f"{out}/flows")
    stored = spark.read.schema(flows.schema).parquet(f"{out}/flows").select(*METERED_FLOW_COLUMNS)
    columns = [c for c in METERED_FLOW_COLUMNS if c not in ("family", "sample")]
    flow_tree.write_flow_tree(stored, f"{out}/tree", order="flow_id", columns=columns).write.parquet(
        f"{out}/tree_index")
    malformed_report(packets).write.parquet(f"{out}/malformed")
    spark.createDataFrame([(out,)], "run string").write.json(f"{out}/_COMPLETE")
    return stored


def capture_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return _catalog(inputs.table(spark, tables, "capture_files"))


def extraction_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Which catalogued captures produced flows: ``ok``, ``no_flows`` or ``empty``."""
    catalog = _catalog(inputs.table(spark, tables, "capture_files"))
    packets = inputs.packets(spark, tables)
    counts = metering.distinct_packets(packets).groupBy("family", "sample").agg(
        F.count(F.lit(1)).alias("packets"))
    flows = metering.packet_flows(metering.meter_packets(packets, dns=False)).groupBy("family", "sample").agg(
        F.count(F.lit(1)).alias("flows"))
    joined = catalog.join(counts, ["family", "sample"], "left").join(flows, ["family", "sample"], "left")
    packets_n = F.coalesce(F.col("packets"), F.lit(0)).cast("long")
    flows_n = F.coalesce(F.col("flows"), F.lit(0)).cast("long")
    status = F.when(F.col("length") == 0, "empty").when(flows_n == 0, "no_flows").otherwise("ok")
    return joined.select("path", "family", "sample", packets_n.alias("packets"), flows_n.alias("flows"),
                         status.alias("status"))


def write_flow_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Store the flow records as a tree of per-sample CSV files and read the tree back."""
    flows = inputs.flows(spark, tables)
    out = run_dir(spark, "flow_tree")
    flow_tree.write_flow_tree(flows, out).write.parquet(f"{out}/_index")
    return flow_tree.read_flow_tree(spark, out)


def flow_file_selection(spark: SparkSession, tables: str) -> DataFrame:
    return flow_tree.flow_file_selection(inputs.table(spark, tables, "flow_files"))


def header_column_names(spark: SparkSession, tables: str) -> DataFrame:
    return flow_tree.header_column_names(inputs.table(spark, tables, "flow_files"))


def read_capture_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Decode every capture below ``root`` into the packet table, with a malformed-frame report.

    The decoded rows are written once (``decoded/``); the packet table and the per-capture
    report (``malformed_frames/``) are both read from that copy.
    """
    out = run_dir(spark, "read_packets")
    _captures.decode_captures(spark, root).write.parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    _captures.malformed_frames(decoded).write.parquet(f"{out}/malformed_frames")
    return _captures.read_packets(decoded)


def resume_extraction(spark: SparkSession, tables: str, root: str) -> DataFrame:
    """Meter every catalogued capture that has no completion marker below ``root``.

    Captures already marked complete are skipped and left as they are; captures with
    partial output are metered again and their output replaced. Returns the flows of
    every completed capture, which after a finished run equal those of one uninterrupted
    extraction.
    """
    from sandflow.sources import capture_outputs

    catalog = _catalog(inputs.table(spark, tables, "capture_files")).select("family", "sample")
    done = capture_outputs.completed_captures(spark, root).select("family", "sample")
    pending = catalog.join(lookups.bounded_broadcast(done), ["family", "sample"], "left_anti")
    packets = inputs.packets(spark, tables).join(lookups.bounded_broadcast(pending), ["family", "sample"],
                                                 "left_semi")
    flows = metering.flow_records(metering.meter_packets(packets))
    capture_outputs.write_capture_outputs(flows, pending, root).write.format("noop").mode("overwrite").save()
    return capture_outputs.stored_flows(spark, root)
