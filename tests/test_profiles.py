"""Similar items, rating features, segments and personal PageRank against direct computations on made-up rows."""

import itertools
import random

import numpy as np
import pytest

from kestrel.operators import graph as G
from kestrel.operators.clustering import segment_rows
from kestrel.operators.trees import predict_held_out


def test_trees_learn_from_named_columns(spark, scratch):
    rows = spark.createDataFrame([(i, i % 7, float(3 * (i % 7)), "x") for i in range(300)], "key long, a long, y double, prediction_of string")
    out = predict_held_out(rows.where("key < 200"), rows.where("key >= 200"), "y", ["a"], scratch + "/m", max_iter=3).collect()
    assert len(out) == 100 and all(abs(r["prediction"] - r["y"]) < 1 for r in out)
    with pytest.raises(FileExistsError):
        predict_held_out(rows, rows, "y", ["a"], scratch + "/m")


def test_segments_follow_the_counts(spark):
    groups = [(0, 0), (5, 900), (80, 3), (3000, 4000)]
    rows = spark.createDataFrame([(i, *groups[i % 4]) for i in range(100)], "id long, a long, b long")
    found = {(r["a"], r["b"]): r["segment"] for r in segment_rows(rows, ["a", "b"], 4).distinct().collect()}
    assert found == {g: i for i, g in enumerate(groups)}
    assert {r["segment"] for r in segment_rows(rows.where("a = 5"), ["a", "b"], 4).collect()} == {0}
    assert segment_rows(rows.where("false"), ["a", "b"], 4).count() == 0


def test_personal_pagerank_solves_the_equations(spark, scratch):
    rng = random.Random(5)
    pairs = {(rng.randrange(20), rng.randrange(25)) for _ in range(70)} | {(30, 31), (31, 30), (30, 0)}
    pairs = {(a, b) for a, b in pairs if a != b}
    ids = sorted({v for p in pairs for v in p} | {40})
    out = {v: sum(a == v for a, _ in pairs) for v in ids}
    start = np.array([0.5 if v in (0, 3) else 0.0 for v in ids])
    step = np.array([[(u, v) in pairs and 1 / out[u] for u in ids] for v in ids], dtype=float)
    step += np.outer(start, [out[u] == 0 for u in ids])
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * step, 0.15 * start)
    edges = spark.createDataFrame(sorted(pairs), "src long, dst long")
    vertices = spark.createDataFrame([(v,) for v in ids], "account_id long")
    ranks = G.pagerank(vertices, edges, scratch, tol=1e-6, sources=vertices.where("account_id IN (0, 3)"))
    got = {r["account_id"]: r["rank"] for r in ranks.collect()}
    assert [got[v] for v in ids] == pytest.approx(exact.tolist(), rel=5e-4)
    assert all((got[v] == 0) == (e == 0) for v, e in zip(ids, exact))
