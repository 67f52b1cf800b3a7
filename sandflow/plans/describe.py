"""Describing jobs: per-sample graphs and timeline, and the dataset description."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandflow.operators import components, graphs, reporting
from sandflow.operators.dedup import dedup_flows
from sandflow.operators.lookups import canonical_family
from sandflow.plans import inputs
from sandflow.operators.ordering import beside_each_other, rows_and_hot_groups
from sandflow.plans.clean import cleaned_flows
from sandflow.schema import SAMPLE_KEY
from sandflow.session import hot_group_rows, run_dir, stored


def distinct_flows(flows: DataFrame, rows: int | None = None) -> DataFrame:
    """Deduplicated flows with the columns that graphs read; given the number of ``rows``, samples stay together.

    These come first in the order that decides which row of a repeated flow stays, so the others can't change them.
    """
    read = flows.select(*SAMPLE_KEY, "seq", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "time_first", "time_last", "dns_name")
    return dedup_flows(read if rows is None else beside_each_other(read, SAMPLE_KEY, rows))


def ordered_flows(flows: DataFrame) -> DataFrame:
    """Deduplicated flows in their orders.

    One shuffle brings the flows of a sample together; they are deduplicated and ordered there. Only hot samples,
    counted on the flows as they are, are deduplicated first and then spread over many tasks.
    """
    spark = flows.sparkSession
    rows, hot = rows_and_hot_groups(flows, SAMPLE_KEY, hot_group_rows(spark))
    if not hot:
        return graphs.order_flows(distinct_flows(flows, rows), hot=[])
    few = F.broadcast(spark.createDataFrame([tuple(r[k] for k in SAMPLE_KEY) for r in hot], flows.select(*SAMPLE_KEY).schema))
    usual = graphs.order_flows(distinct_flows(flows.join(few, SAMPLE_KEY, "left_anti"), rows), hot=[])
    return usual.unionByName(graphs.order_flows(distinct_flows(flows.join(few, SAMPLE_KEY, "left_semi")), hot=hot))


def ordered(spark: SparkSession, tables: str) -> DataFrame:
    return ordered_flows(inputs.flows(spark, tables))


def _aliases(spark: SparkSession, tables: str) -> DataFrame:
    return inputs.table(spark, tables, "host_aliases")


def host_graph_nodes(spark: SparkSession, tables: str) -> DataFrame:
    return graphs.host_graph(distinct_flows(inputs.flows(spark, tables)), _aliases(spark, tables)).nodes


def host_graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    return graphs.host_graph(distinct_flows(inputs.flows(spark, tables)), _aliases(spark, tables)).edges


def host_flow_graph_nodes(spark: SparkSession, tables: str) -> DataFrame:
    return graphs.host_flow_graph(ordered(spark, tables), _aliases(spark, tables)).nodes


def host_flow_graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    return graphs.host_flow_edges(ordered(spark, tables))


def host_flow_graph_edges_compat(spark: SparkSession, tables: str) -> DataFrame:
    return graphs.host_flow_edges(ordered(spark, tables), compat=True)


def start_order_edges(spark: SparkSession, tables: str) -> DataFrame:
    return graphs.start_order_edges(ordered(spark, tables))


def end_order_edges(spark: SparkSession, tables: str) -> DataFrame:
    return graphs.end_order_edges(ordered(spark, tables))


def temporal_graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    return graphs.temporal_edges(ordered(spark, tables))


def temporal_graph_nodes(spark: SparkSession, tables: str) -> DataFrame:
    return graphs.temporal_graph(ordered(spark, tables), _aliases(spark, tables)).nodes


def flow_timeline(spark: SparkSession, tables: str) -> DataFrame:
    return graphs.flow_timeline(ordered(spark, tables), _aliases(spark, tables))


GRAPH_NAMES = ("host", "host_flow", "temporal")


def write_sample_views(flows: DataFrame, aliases: DataFrame, out: str, timeline: bool = True) -> dict[str, DataFrame]:
    """Write every sample's graph tables (and timeline) partitioned by family; return the written tables.

    The ordered, deduplicated flows are kept on disk while the tables are written, so deduplication and ranking run
    once for all views. Each sample's flows stay together there, so repeated nodes and edges meet without a shuffle.
    """
    spark = flows.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        # Samples lie in order of their families, so each family gets a few large files. The schema keeps labels text.
        df.write.partitionBy("family").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}").select(*df.columns)

    in_order = ordered_flows(flows).persist(StorageLevel.DISK_ONLY)
    views = {
        "host": graphs.host_graph(in_order, aliases),
        "host_flow": graphs.host_flow_graph(in_order, aliases),
        "temporal": graphs.temporal_graph(in_order, aliases),
    }
    out_tables = {}
    for name, graph in views.items():
        for part, df in (("nodes", graph.nodes), ("edges", graph.edges)):
            out_tables[f"{name}_{part}"] = written(df, f"{name}_graph_{part}")
    if timeline:
        out_tables["timeline"] = written(graphs.flow_timeline(in_order, aliases), "flow_timeline")
    in_order.unpersist()
    return out_tables


def graph_sizes(flows: DataFrame, views: dict[str, DataFrame]) -> DataFrame:
    """Nodes and edges per sample and graph, with zeros for empty graphs."""
    samples = flows.select(*SAMPLE_KEY).distinct().select(
        *SAMPLE_KEY, F.explode(F.array(*[F.lit(g) for g in GRAPH_NAMES])).alias("graph")
    )
    counts = None
    for name in GRAPH_NAMES:
        n = views[f"{name}_nodes"].groupBy(*SAMPLE_KEY).agg(F.count(F.lit(1)).alias("nodes"))
        e = views[f"{name}_edges"].groupBy(*SAMPLE_KEY).agg(F.count(F.lit(1)).alias("edges"))
        both = n.join(e, SAMPLE_KEY, "full").withColumn("graph", F.lit(name))
        counts = both if counts is None else counts.unionByName(both)
    return samples.join(counts, [*SAMPLE_KEY, "graph"], "left").select(
        *SAMPLE_KEY,
        "graph",
        F.coalesce(F.col("nodes"), F.lit(0)).cast("long").alias("nodes"),
        F.coalesce(F.col("edges"), F.lit(0)).cast("long").alias("edges"),
    )


def build_all_sample_graphs(spark: SparkSession, tables: str) -> DataFrame:
    """Write all three graph views of every sample, and report each graph's size per sample."""
    flows = inputs.flows(spark, tables)
    views = write_sample_views(flows, _aliases(spark, tables), run_dir(spark, "sample_graphs"), timeline=False)
    return graph_sizes(flows, views)


def describe_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Family table of a cleaned dataset (before deduplication), plus every sample's graphs and timeline."""
    flows = inputs.flows(spark, tables)
    out = run_dir(spark, "describe_dataset")
    report = reporting.family_report(
        flows, inputs.table(spark, tables, "family_names"), inputs.table(spark, tables, "family_types")
    )
    report.write.parquet(f"{out}/family_table")
    write_sample_views(flows, _aliases(spark, tables), out)
    return spark.read.parquet(f"{out}/family_table")


def describe_named_sample(spark: SparkSession, tables: str, family: str | None = None,
                          sample: str | None = None) -> DataFrame:
    """Timeline of one sample, named by display family and sample name; its graphs are written beside it.

    Without names, the smallest sample name of the dataset is described. Names that match nothing give no rows.
    """
    flows, names = inputs.flows(spark, tables), inputs.table(spark, tables, "family_names")
    if sample is None:
        smallest = flows.groupBy("sample").agg(F.min("family").alias("family")).orderBy("sample").limit(1)
        for row in canonical_family(smallest, names).collect():
            family, sample = row["display"], row["sample"]
    chosen = reporting.named_sample(flows, names, family, sample)
    return write_sample_views(chosen, _aliases(spark, tables), run_dir(spark, "named_sample"))["timeline"]


def shared_infrastructure_components(spark: SparkSession, tables: str) -> DataFrame:
    """Clusters of cleaned samples connected through shared remote addresses or looked-up names."""
    return components.shared_infrastructure_components(stored(
        cleaned_flows(spark, tables).select(*SAMPLE_KEY, "seq", "src_ip", "dst_ip", "dns_name", "dns_qtype"),
        "cleaned_columns"))
