"""Graph algorithms against brute force on small made-up graphs."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph as G


def small_graph(spark, seed=5):
    rnd = random.Random(seed)
    edges = set()
    # two dense groups, a bridge, a hub, self-loops and repeats
    for group in (range(1, 15), range(20, 30)):
        g = list(group)
        for _ in range(40):
            a, b = rnd.choice(g), rnd.choice(g)
            edges.add((a, b))
    edges |= {(14, 20), (99, 5), (99, 25), (7, 7)}
    edges |= {(v, 50) for v in range(1, 30, 2)}
    rows = [(a, b) for a, b in edges] + [(1, 2), (1, 2)]
    links = spark.createDataFrame(rows, "src bigint, dst bigint")
    accounts = spark.createDataFrame([(i,) for i in [1, 2, 3, 60, 61]], "account_id bigint")
    return links, accounts


def truth(links, accounts):
    pairs = {(r[0], r[1]) for r in links.collect() if r[0] != r[1]}
    verts = {r[0] for r in accounts.collect()} | {a for p in pairs for a in p}
    return pairs, verts


def test_components_and_sizes(spark, scratch):
    links, accounts = small_graph(spark)
    pairs, verts = truth(links, accounts)
    parent = {v: v for v in verts}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = {v: min(u for u in verts if find(u) == find(v)) for v in verts}
    edges = G.simple_edges(links)
    vertices = G.graph_vertices(accounts, edges)
    got = {r[0]: r[1] for r in G.connected_components(vertices, edges, scratch + "/cc").collect()}
    assert got == comp
    sizes = {r[0]: (r[1], r[2]) for r in G.component_sizes(
        spark.createDataFrame(list(got.items()), "account_id bigint, component bigint"), edges).collect()}
    assert sum(s[0] for s in sizes.values()) == len(verts)
    assert sum(s[1] for s in sizes.values()) == len(pairs)


def test_components_resume(spark, scratch):
    links, accounts = small_graph(spark)
    edges = G.simple_edges(links)
    vertices = G.graph_vertices(accounts, edges)
    with pytest.raises(RuntimeError, match="run again"):
        G.connected_components(vertices, edges, scratch + "/cc", max_rounds=1)
    again = {tuple(r) for r in G.connected_components(vertices, edges, scratch + "/cc").collect()}
    fresh = {tuple(r) for r in G.connected_components(vertices, edges, scratch + "/cc2").collect()}
    assert again == fresh


def test_triangles(spark):
    links, accounts = small_graph(spark)
    pairs, verts = truth(links, accounts)
    und = {frozenset(p) for p in pairs}
    count = {v: 0 for v in verts}
    for a, b, c in itertools.combinations(sorted(verts), 3):
        if {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))} <= und:
            for v in (a, b, c):
                count[v] += 1
    edges = G.simple_edges(links)
    got = {r[0]: r[1] for r in G.triangle_counts(G.graph_vertices(accounts, edges), edges).collect()}
    assert got == count


def test_degrees(spark):
    links, accounts = small_graph(spark)
    pairs, verts = truth(links, accounts)
    edges = G.simple_edges(links)
    got = {r[0]: (r[1], r[2]) for r in G.degrees(G.graph_vertices(accounts, edges), edges).collect()}
    for v in verts:
        assert got[v] == (sum(1 for p in pairs if p[1] == v), sum(1 for p in pairs if p[0] == v))


def test_pagerank_solves_the_equations(spark, scratch):
    links, accounts = small_graph(spark)
    pairs, verts = truth(links, accounts)
    ids = sorted(verts)
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = {v: sum(1 for p in pairs if p[0] == v) for v in ids}
    m = np.zeros((n, n))
    for a, b in pairs:
        m[pos[b], pos[a]] += 1.0 / out[a]
    dangling = np.array([1.0 if out[v] == 0 else 0.0 for v in ids])
    # rank = 0.15 + 0.85 * (M rank + (d . rank) / N)
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, 0.15 * np.ones(n))
    edges = G.simple_edges(links)
    got = {r[0]: r[1] for r in G.pagerank(G.graph_vertices(accounts, edges), edges, scratch + "/pr").collect()}
    for v in ids:
        assert got[v] == pytest.approx(exact[pos[v]], rel=1e-3)
    assert sum(got.values()) == pytest.approx(n, rel=1e-6)


def test_pagerank_of_an_account_and_its_friends(spark, scratch):
    """Rank swings between the centre and its three friends before it settles."""
    links = spark.createDataFrame([p for v in (1, 2, 3) for p in ((0, v), (v, 0))], "src long, dst long")
    got = {r[0]: r[1] for r in G.pagerank(links.selectExpr("src AS account_id").distinct(), links, scratch + "/pr", max_iter=100).collect()}
    centre = (0.15 + 0.85 * 3 * 0.15) / (1 - 0.85**2)
    assert got == pytest.approx({0: centre, **{v: 0.15 + 0.85 * centre / 3 for v in (1, 2, 3)}}, rel=1e-3)


def test_rank_steps_keep_the_given_partitions(spark, scratch):
    links = spark.range(3000).selectExpr("id AS src", "(id * 7 + 1) % 3000 AS dst").where("src <> dst")
    G.pagerank(links.selectExpr("src AS account_id"), links, scratch + "/pr", partitions=3)
    step = spark.read.parquet(scratch + "/pr/round=00002")
    assert step.select(F.input_file_name()).distinct().count() == 3
