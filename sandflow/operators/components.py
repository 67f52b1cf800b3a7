"""Connected components of samples linked through shared indicators.

Samples and indicators (remote addresses, looked-up names) form a bipartite graph. Each
indicator is first turned into a star: every sample that has it links to the smallest
such sample, which gives n - 1 links per indicator instead of all n^2 pairs. Components
of the sample graph then come from minimum-label propagation with pointer jumping: each
round a node takes the smallest label among itself and its neighbours, then the label of
its label. Labels only decrease and each is a node of the same component, so the rounds
stop at the smallest node of every component. Every round is checkpointed to the shared
folder, which cuts the lineage and lets a lost executor's work be recomputed from the
last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandflow.operators.profiling import remote_destinations
from sandflow.schema import SAMPLE_KEY
from sandflow.session import reliable_checkpoint


def sample_node() -> F.Column:
    return F.concat(F.col("family"), F.lit("/"), F.col("sample"))


def sample_indicators(flows: DataFrame) -> DataFrame:
    """Distinct ``(family, sample, indicator)``: remote destinations and forward-lookup names."""
    dests = remote_destinations(flows).select(*SAMPLE_KEY, F.concat(F.lit("ip:"), "dst_ip").alias("indicator"))
    names = flows.where(
        F.col("dns_name").isNotNull() & (F.col("dns_name") != "")
        & (F.col("dns_qtype").isNull() | (F.col("dns_qtype") != 12))
    ).select(*SAMPLE_KEY, F.concat(F.lit("dns:"), "dns_name").alias("indicator"))
    return dests.unionByName(names).distinct()


def star_links(memberships: DataFrame) -> DataFrame:
    """``(src, dst)`` links from every member of a group to the group's smallest member.

    ``memberships`` holds ``(node, group)`` pairs, each once.
    """
    centers = memberships.groupBy("group").agg(F.min("node").alias("center"))
    return (
        memberships.join(centers, "group")
        .where(F.col("node") != F.col("center"))
        .select(F.col("node").alias("src"), F.col("center").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` with component = the smallest node of its component."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = reliable_checkpoint(both)
    labels = reliable_checkpoint(nodes.select("node", F.col("node").alias("label")).distinct())
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label")
        lowest = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        pointed = lowest.alias("a").join(
            lowest.alias("b"), F.col("a.label") == F.col("b.node"), "left"
        ).select(F.col("a.node").alias("node"), F.least("a.label", F.coalesce("b.label", "a.label")).alias("label"))
        pointed = reliable_checkpoint(pointed)
        changed = pointed.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = pointed
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def shared_infrastructure_components(flows: DataFrame) -> DataFrame:
    """One row per sample: its component (smallest ``family/sample`` text), size and family count."""
    samples = flows.select(*SAMPLE_KEY).distinct().withColumn("node", sample_node())
    samples = reliable_checkpoint(samples)
    indicators = sample_indicators(flows).select(sample_node().alias("node"), F.col("indicator").alias("group"))
    components = connected_components(samples.select("node"), star_links(indicators))
    members = samples.join(components, "node")
    sizes = members.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.count_distinct("family").alias("families"))
    return members.join(sizes, "component").select(*SAMPLE_KEY, "component", "size", "families")
