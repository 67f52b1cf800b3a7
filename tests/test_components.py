"""Connected components against a union-find over the same links."""

from __future__ import annotations

import random

from sandflow.operators.components import connected_components, star_links


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_long_chain_and_isolated_nodes(spark):
    rng = random.Random(7)
    nodes = [f"n{i:04d}" for i in range(300)]
    chain = nodes[:120]
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:]))
    links += [(rng.choice(nodes[120:250]), rng.choice(nodes[120:250])) for _ in range(60)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(links, "src string, dst string"),
    )
    assert {r.node: r.component for r in got.collect()} == union_find(nodes, links)


def test_star_links_join_members_to_smallest(spark):
    memberships = spark.createDataFrame(
        [("b", "x"), ("a", "x"), ("c", "x"), ("c", "y"), ("d", "y"), ("e", "z")], "node string, group string")
    assert sorted(tuple(r) for r in star_links(memberships).collect()) == [("b", "a"), ("c", "a"), ("d", "c")]
