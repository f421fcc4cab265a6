"""Connected components against a brute-force union-find on made-up graphs."""

from __future__ import annotations

import random

from pyspark.sql.classic.dataframe import DataFrame

from tablecheck.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for nodes in by_key.values():
        if len(set(nodes)) > 1:
            for a in nodes[1:]:
                ra, rb = find(a), find(nodes[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    linked = {n for nodes in by_key.values() if len(set(nodes)) > 1 for n in nodes}
    groups = {}
    for n in linked:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_long_chain_converges_in_few_rounds(spark):
    # Node i shares key i with node i + 1: one component, diameter 299.
    edges = [(i, f"k{i}") for i in range(300)] + [(i + 1, f"k{i}") for i in range(299)]
    stats = {}
    result = connected_components(spark.createDataFrame(edges, "node bigint, key string"), stats=stats)
    got = {r.node: r.component for r in result.collect()}
    assert got == {i: 0 for i in range(300)}
    assert stats["rounds"] < 40


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(0, 400), f"k{rng.randint(0, 300)}") for _ in range(500)]
    edges += [(7, "hot")] * 3 + [(n, "hot") for n in range(0, 400, 9)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "node bigint, key string")).collect()}
    assert got == _union_find(edges)


def test_long_keys_are_not_carried_through_the_rounds(spark, monkeypatch):
    """What the rounds start from, and exchange again and again, are pairs of nodes."""
    stored, plain = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *args: stored.append(self.dtypes) or plain(self, *args))
    edges = spark.createDataFrame([(1, "a" * 500), (2, "a" * 500), (2, "b"), (3, "b"), (4, "c"), (5, None), (6, None)], "node bigint, key string")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(1, 1), (2, 1), (3, 1)}
    assert all(kind != "string" for columns in stored for _, kind in columns)


def test_rounds_exchange_only_links_between_groups(spark):
    """1,000 nodes share ten keys; one more key links two of these groups."""
    edges = spark.range(1000).selectExpr("id AS node", "concat('mail', id % 10) AS key").union(
        spark.sql("SELECT * FROM VALUES (501L, 'id'), (702L, 'id')"))
    stats = {}
    found = {r["node"]: r["component"] for r in connected_components(edges, stats=stats).collect()}
    assert found == {n: 1 if n % 10 == 2 else n % 10 for n in range(1000)}
    assert stats["links"] <= 10
