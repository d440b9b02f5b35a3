"""Power iteration clustering on made-up graphs."""

import random

from pyspark.ml.clustering import PowerIterationClustering

from kestrel.operators.graph import power_iteration_clusters


def _two_groups():
    # A dense group and a sparse one, with one weak link between them.
    rng = random.Random(5)
    dense = [(a, b, 1.0) for a in range(20) for b in range(a) if rng.random() < 0.8]
    ring = [(100 + a, 100 + (a + 1) % 30, 0.1) for a in range(30)]
    return dense + ring + [(0, 100, 0.001)]


def test_groups_are_those_of_sparks_own_clusterer(spark):
    edges = spark.createDataFrame(_two_groups(), "src long, dst long, weight double")
    vertices = spark.range(200).selectExpr("id AS account_id")
    got = {r["account_id"]: r["cluster"] for r in power_iteration_clusters(vertices, edges).collect()}
    own = PowerIterationClustering(k=2, maxIter=20, initMode="degree", weightCol="weight").assignClusters(edges).collect()
    assert len(got) == 200 and {i for i, c in got.items() if c is not None} == {r["id"] for r in own}
    assert len({(got[r["id"]], r["cluster"]) for r in own}) == 2


def test_without_affinities_no_vertex_has_a_cluster(spark):
    edges = spark.createDataFrame([(1, 1, 2.0), (1, 2, 0.0)], "src long, dst long, weight double")
    rows = power_iteration_clusters(spark.range(3).selectExpr("id AS account_id"), edges).collect()
    assert [r["cluster"] for r in rows] == [None] * 3
