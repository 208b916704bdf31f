"""Approximate statistics, mention graph and learned models against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from postlens.operators import graph, words
from postlens.sources.tables import read_table


def _power_iteration(edges, damping=0.85, iters=500, extra=()):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges} | set(extra))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _, w in edges:
        out[idx[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        nxt = np.zeros(n)
        for a, b, w in edges:
            nxt[idx[b]] += r[idx[a]] * w / out[idx[a]]
        dangling = r[out == 0].sum()
        r = (1 - damping) / n + damping * (nxt + dangling / n)
    return dict(zip(nodes, r))


@pytest.mark.parametrize("max_broadcast_nodes", [graph.MAX_BROADCAST_NODES, 0])
def test_pagerank_matches_power_iteration(spark, max_broadcast_nodes):
    # Handles below are made up for the test. A bound of 0 nodes takes the
    # bucketed-table rounds meant for large graphs.
    rows = [
        ("ann", "the @bob and @cy"), ("bob", "@ann @ann hi"), ("cy", "@dee"),
        ("dee", "no mentions"), ("eve", "@bob @eve"), (None, "@ann"), ("fay", None),
    ]
    landed = spark.createDataFrame(rows, "username string, twitter_text string")
    edges = graph.mention_edges(landed)
    ranked = graph.pagerank(edges, max_broadcast_nodes=max_broadcast_nodes)
    got = {r["handle"]: r["rank"] for r in ranked.collect()}
    want = _power_iteration([(r["src"], r["dst"], r["weight"]) for r in edges.collect()])
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-8, k


@pytest.mark.parametrize("max_broadcast_nodes", [graph.MAX_BROADCAST_NODES, 0])
def test_communities_match_union_find(spark, small_dir, max_broadcast_nodes):
    # A bound of 0 nodes takes the shuffle joins meant for large graphs.
    landed = read_table(spark, small_dir, "lake_batches")
    edges = graph.mention_edges(landed)
    nodes = graph.undirected_nodes(landed, edges)
    found = graph.connected_components(nodes, edges, max_broadcast_nodes=max_broadcast_nodes)
    got = {r["handle"]: r["community"] for r in found.collect()}
    parent = {r["node"]: r["node"] for r in nodes.collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in edges.collect():
        a, b = find(r["src"]), find(r["dst"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    want = {v: min(group) for group in members.values() for v in group}
    assert got == want


def test_pagerank_with_every_author_as_node(spark):
    # Handles below are made up for the test.
    rows = [("ann", "@bob"), ("bob", "@ann"), ("cy", "quiet")]
    landed = spark.createDataFrame(rows, "username string, twitter_text string")
    edges = graph.mention_edges(landed)
    authors = landed.select(F.col("username").alias("node"))
    got = {r["handle"]: r["rank"] for r in graph.pagerank(edges, extra_nodes=authors).collect()}
    want = _power_iteration([(r["src"], r["dst"], r["weight"]) for r in edges.collect()], extra=["cy"])
    assert set(got) == set(want) == {"ann", "bob", "cy"}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-8, k


@pytest.mark.parametrize("max_broadcast_nodes", [graph.MAX_BROADCAST_NODES, 0])
def test_communities_on_a_long_chain(spark, max_broadcast_nodes):
    # A path a0 - a1 - ... - a39 plus a separate pair and an isolated author.
    rows = [(f"a{i:02d}", f"@a{i + 1:02d}") for i in range(39)] + [("zed", "@yan"), ("solo", "hi")]
    landed = spark.createDataFrame(rows, "username string, twitter_text string")
    edges = graph.mention_edges(landed)
    got = {r["handle"]: r["community"] for r in graph.connected_components(
        graph.undirected_nodes(landed, edges), edges, max_broadcast_nodes=max_broadcast_nodes).collect()}
    assert {got[f"a{i:02d}"] for i in range(40)} == {"a00"}
    assert got["zed"] == got["yan"] == "yan"
    assert got["solo"] == "solo"
