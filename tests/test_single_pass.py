"""Work that must be done once, or must not grow with the number of rows, however large the tables are."""

import socket

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from sandflow.operators import classify, graphs, ordering
from sandflow.plans import describe, inputs


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_classifier_learns_from_a_bounded_number_of_partitions(spark, small_tables, monkeypatch):
    seen = []

    def fit(self, rows):
        seen.append(rows.rdd.getNumPartitions())
        raise InterruptedError

    monkeypatch.setattr(Pipeline, "fit", fit)
    features = classify.sample_features(inputs.flows(spark, small_tables)).repartition(50)
    with pytest.raises(InterruptedError):
        classify.train_and_predict(features)
    assert seen == [spark.sparkContext.defaultParallelism]


@pytest.mark.parametrize("edges", [describe.host_flow_graph_edges, describe.host_flow_graph_edges_compat, describe.temporal_graph_edges])
def test_neighbouring_flows_need_no_join(spark, small_tables, edges):
    assert "Join" not in plan(edges(spark, small_tables))


def test_graphs_deduplicate_only_what_they_read(spark, small_tables):
    scans = describe.host_graph_edges(spark, small_tables)._jdf.queryExecution().sparkPlan().toString()
    assert "src_ip" in scans and "tcp_flags" not in scans


def test_neighbours_in_hot_samples_equal_those_in_ordinary_ones(spark, small_tables):
    flows = describe.distinct_flows(inputs.flows(spark, small_tables)).dropDuplicates(["family", "sample", "seq"]).localCheckpoint()
    ordinary, hot = graphs.order_flows(flows, threshold=1 << 40), graphs.order_flows(flows, threshold=20)
    assert ordinary.exceptAll(hot.select(*ordinary.columns)).count() == 0 and hot.count() == ordinary.count()


def shuffles(df):
    """Shuffles in the plan of ``df``, without those of tables that it takes from a cache."""
    text = df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    return text.count("Exchange ") - text.count("BroadcastExchange ")


@pytest.mark.parametrize("edges", [graphs.host_flow_edges, graphs.temporal_edges])
def test_flows_of_a_sample_meet_once_for_all_graphs(spark, small_tables, edges):
    flows = describe.ordered_flows(inputs.flows(spark, small_tables))
    assert shuffles(edges(flows)) == 1
    kept = flows.persist()
    kept.count()
    found = edges(kept)
    found.collect()
    assert shuffles(found) == 0
    kept.unpersist()


def test_tasks_that_order_flows_hold_a_bounded_number(spark, small_tables, monkeypatch):
    flows = inputs.flows(spark, small_tables).withColumn("sample", F.concat("sample", F.col("seq").cast("string")))
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 20)
    assert describe.ordered_flows(flows).rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism


def test_hot_samples_are_ordered_like_others(spark, odd_tables, monkeypatch):
    flows = inputs.flows(spark, odd_tables).dropDuplicates(["family", "sample", "seq"]).localCheckpoint()
    ordinary = describe.ordered_flows(flows).localCheckpoint()
    monkeypatch.setattr(describe, "hot_group_rows", lambda _: 20)
    hot = describe.ordered_flows(flows).select(*ordinary.columns).localCheckpoint()
    assert ordinary.exceptAll(hot).count() == 0 and hot.count() == ordinary.count() > 0
