"""Graph views of each sample as node and edge tables, for all samples in one job.

All graphs are built from the deduplicated flows of a sample:

* host graph: undirected, who talks to whom, addresses replaced by their aliases;
* host-flow graph: directed, host -> flow -> host, plus links both ways between flows
  adjacent in file order;
* temporal graph: a link from each flow to the next one to start, and from each flow to
  the one that ended just before it, marking links that jump over the start order.

Per-sample orders are position columns (``sandflow.operators.ordering``), and each
"previous" or "next" flow is found in the pass that numbers the flows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandflow.functions.keys import node_key
from sandflow.operators.lookups import alias_hosts, alias_table, with_remote_label
from sandflow.operators.ordering import hot_groups, with_position
from sandflow.schema import SAMPLE_KEY
from sandflow.session import hot_group_rows

K = SAMPLE_KEY


@dataclass
class Graph:
    nodes: DataFrame
    edges: DataFrame


def with_node_key(flows: DataFrame) -> DataFrame:
    return flows.withColumn("node", node_key())


def order_flows(dedup: DataFrame, threshold: int | None = None, hot: list | None = None) -> DataFrame:
    """Deduplicated flows with their node key, file-order position, start rank and end rank.

    ``start_rank`` orders by (time_first, seq); ``end_rank`` by (time_last with nulls
    last, start_rank); ``file_pos`` by seq. All are 0-based within the sample. With them come
    the node of the flow before in the file (``prev_node``), of the next to start (``next_node``),
    and node and start rank of the one that ended just before (``ended_node``, ``ended_rank``).
    ``hot`` may pass the hot samples, counted before deduplication.
    """
    base = with_node_key(dedup.select(*K, "seq", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
                                      "time_first", "time_last"))
    if hot is None:
        hot = hot_groups(base, K, hot_group_rows(base.sparkSession) if threshold is None else threshold)
    base = with_position(base, K, ["seq"], "file_pos", hot=hot, near={"prev_node": ("node", -1)})
    base = with_position(base, K, ["time_first", "seq"], "start_rank", hot=hot, near={"next_node": ("node", 1)})
    return with_position(base, K, [F.col("time_last").asc_nulls_last(), F.col("start_rank")], "end_rank", hot=hot,
                         near={"ended_node": ("node", -1), "ended_rank": ("start_rank", -1)})


def host_graph(dedup: DataFrame, aliases: DataFrame) -> Graph:
    named = alias_hosts(alias_hosts(dedup.select(*K, "src_ip", "dst_ip"), aliases, "src_ip", "_a"),
                        aliases, "dst_ip", "_b")
    pairs = named.select(*K, F.least("_a", "_b").alias("node_a"), F.greatest("_a", "_b").alias("node_b"))
    nodes = pairs.select(*K, F.explode(F.array("node_a", "node_b")).alias("node")).distinct()
    return Graph(nodes, pairs.distinct())


def host_flow_edges(ordered: DataFrame, compat: bool = False) -> DataFrame:
    """Directed host-flow edges; ``compat`` leaves out each sample's first flow in file order."""
    linked = ordered.select(*K, "file_pos", "src_ip", "dst_ip", "node", "prev_node")
    if compat:
        linked = linked.where(F.col("file_pos") >= 1).withColumn("prev_node", F.when(F.col("file_pos") > 1, F.col("prev_node")))
    pairs = F.array(
        F.struct(F.col("src_ip").alias("src"), F.col("node").alias("dst")),
        F.struct(F.col("node").alias("src"), F.col("dst_ip").alias("dst")),
        F.struct(F.col("node").alias("src"), F.col("prev_node").alias("dst")),
        F.struct(F.col("prev_node").alias("src"), F.col("node").alias("dst")),
    )
    return (
        linked.select(*K, F.explode(pairs).alias("_e"))
        .where(F.col("_e.src").isNotNull() & F.col("_e.dst").isNotNull())
        .select(*K, F.col("_e.src").alias("src"), F.col("_e.dst").alias("dst"))
        .distinct()
    )


def host_flow_graph(ordered: DataFrame, aliases: DataFrame, compat: bool = False) -> Graph:
    edges = host_flow_edges(ordered, compat)
    flows = ordered if not compat else ordered.where(F.col("file_pos") >= 1)
    hosts = flows.select(*K, F.explode(F.array("src_ip", "dst_ip")).alias("node")).distinct()
    lookup = alias_table(aliases).select(F.col("ip").alias("node"), F.col("alias").alias("label"))
    hosts = hosts.join(lookup, "node", "left").select(*K, "node", F.lit("host").alias("kind"), "label")
    flow_nodes = flows.select(*K, "node").distinct().select(
        *K, "node", F.lit("flow").alias("kind"), F.lit(None).cast("string").alias("label")
    )
    return Graph(hosts.unionByName(flow_nodes), edges)


def start_order_edges(ordered: DataFrame) -> DataFrame:
    """An edge from each flow to the next one to start; the last flow has none."""
    return ordered.where(F.col("next_node").isNotNull()).select(
        *K,
        F.col("start_rank").cast("int").alias("position"),
        F.col("node").alias("src"),
        F.col("next_node").alias("dst"),
        F.lit("start").alias("kind"),
    )


def _end_links() -> list[F.Column]:
    """The edges that ``end_order_edges`` gives a flow, as structs; null where there is none."""
    jump = F.col("start_rank") - F.col("ended_rank")
    return [
        F.when(F.col("ended_node").isNotNull(), F.struct(
            F.lit("end").alias("kind"), F.col("node").alias("src"), F.col("ended_node").alias("dst"), (jump > 1).alias("is_jump"))),
        F.when(F.col("ended_node").isNotNull() & (jump < -1), F.struct(
            F.lit("return").alias("kind"), F.col("ended_node").alias("src"), F.col("node").alias("dst"), F.lit(True).alias("is_jump"))),
    ]


def end_order_edges(ordered: DataFrame) -> DataFrame:
    """An ``end`` edge from each flow to the one that ended just before it.

    With ``d`` the flow's start rank minus its predecessor's, the edge is a jump when
    ``d > 1``; when ``d < -1`` an extra ``return`` edge, predecessor -> flow, is the jump.
    """
    return (
        ordered.select(*K, F.col("end_rank").cast("int").alias("end_position"), F.explode(F.array(*_end_links())).alias("_e"))
        .where(F.col("_e").isNotNull())
        .select(*K, "end_position", "_e.kind", "_e.src", "_e.dst", "_e.is_jump")
    )


def temporal_edges(ordered: DataFrame) -> DataFrame:
    """Start-order and end-order edges as one simple graph; ``kinds`` says which of them an edge stands for."""
    start = F.when(F.col("next_node").isNotNull(), F.struct(
        F.lit("start").alias("kind"), F.col("node").alias("src"), F.col("next_node").alias("dst"), F.lit(False).alias("is_jump")))
    edges = ordered.select(*K, F.explode(F.array(start, *_end_links())).alias("_e")).where(F.col("_e").isNotNull())
    held = [F.when(F.bool_or(F.col("kind") == kind), F.lit(kind)) for kind in ("end", "return", "start")]
    return edges.select(*K, "_e.src", "_e.dst", "_e.kind", "_e.is_jump").groupBy(*K, "src", "dst").agg(
        F.array_compact(F.array(*held)).alias("kinds"), F.bool_or("is_jump").alias("is_jump")
    )


def temporal_graph(ordered: DataFrame, aliases: DataFrame, local_prefix: str = "10.127.1.") -> Graph:
    # Start order links all flows of a sample that has more than one.
    linked = ordered.where(F.col("next_node").isNotNull() | (F.col("start_rank") > 0))
    labels = with_remote_label(linked.select(*K, "node", "src_ip", "dst_ip", "src_port", "dst_port"), aliases, "label", local_prefix)
    return Graph(labels.select(*K, "node", "label").distinct(), temporal_edges(ordered))


def flow_timeline(ordered: DataFrame, aliases: DataFrame) -> DataFrame:
    """Start rank, end rank and the original tool's end-order column, with a destination label.

    ``end_order`` on a row is the start rank of the flow whose end rank equals this row's
    start rank: the i-th flow to finish.
    """
    finish = ordered.select(*K, F.col("end_rank").alias("start_rank"), F.col("start_rank").alias("end_order"))
    rows = ordered.select(*K, "start_rank", "end_rank", "dst_ip", "dst_port").join(finish, [*K, "start_rank"], "left")
    return alias_hosts(rows, aliases, "dst_ip", "label").select(
        *K,
        F.col("start_rank").cast("int").alias("start_rank"),
        F.col("end_rank").cast("int").alias("end_rank"),
        F.col("end_order").cast("int").alias("end_order"),
        "dst_ip",
        "dst_port",
        "label",
    )
