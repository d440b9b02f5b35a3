"""Laws that tie the jobs' results together, on the smallest table folder."""

import pytest
from pyspark.sql import functions as F

from kestrel.plans import clustering, graph, supervised


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_tree_results_agree(spark, tables):
    metrics = supervised.tree_classification(spark, tables).first()
    wrong = supervised.misclassified_rows(spark, tables)
    assert wrong.count() == metrics["n_wrong"]
    assert wrong.where(F.col("label") == F.col("prediction")).count() == 0
    nodes = {r["node_id"]: r for r in supervised.tree_nodes(spark, tables).collect()}
    root = [n for n in nodes.values() if n["depth"] == 0][0]
    assert max(n["depth"] for n in nodes.values()) <= 5
    for n in nodes.values():
        if not n["is_leaf"]:
            assert nodes[n["left_child"]]["n_rows"] + nodes[n["right_child"]]["n_rows"] == n["n_rows"]
    sweep = {r["max_depth"]: r for r in supervised.tree_depth_sweep(spark, tables).collect()}
    assert sweep[5]["n_wrong"] == metrics["n_wrong"] and sweep[5]["n_test"] == metrics["n_test"]
    assert root["n_rows"] + metrics["n_test"] == supervised.score_with_saved_model(spark, tables).count()


def test_save_reload_changes_nothing(spark, tables):
    r = supervised.model_save_reload(spark, tables).first()
    assert r["n_changed"] == 0 and r["n_scored"] > 0


def test_forest_results_agree(spark, tables):
    nodes = supervised.forest_nodes(spark, tables)
    assert sorted(r[0] for r in nodes.select("tree_id").distinct().collect()) == [0, 1, 2]
    dis = supervised.forest_vote_disagreement(spark, tables)
    assert dis.where(F.col("hard_prediction") == F.col("soft_prediction")).count() == 0


def test_boosting_curve_ends_at_the_model(spark, tables):
    full = supervised.gbt_regression(spark, tables).first()
    curve = {r["rounds"]: r for r in supervised.gbt_round_curve(spark, tables).collect()}
    assert curve[10]["test_mse"] == pytest.approx(full["test_mse"], rel=1e-9)
    assert full["sse_over_all_rows"] * full["n_all"] == pytest.approx(full["test_mse"] * full["n_test"])


def test_squared_errors_average_to_forest_mse(spark, tables):
    mse = supervised.forest_regression(spark, tables).first()["test_mse"]
    rows = supervised.squared_errors(spark, tables)
    assert rows.agg(F.avg("squared_error")).first()[0] == pytest.approx(mse, rel=1e-9)


def test_kmeans_views_agree(spark, tables):
    long = clustering.kmeans_clustering(spark, tables).collect()
    wssse = long[0]["wssse"]
    assign = clustering.cluster_assign(spark, tables)
    assert assign.agg(F.sum("sq_distance")).first()[0] == pytest.approx(wssse, rel=1e-9)
    centers = {r["cluster"]: r for r in clustering.cluster_centers(spark, tables).collect()}
    counts = {r["cluster"]: r["count"] for r in assign.groupBy("cluster").count().collect()}
    assert {c: r["n_points"] for c, r in centers.items() if r["n_points"]} == counts


def test_top_accounts_follow_pagerank(spark, tables):
    top = graph.top_accounts_by_rank(spark, tables).orderBy("rank_pos").collect()
    ranks = [r["rank"] for r in top]
    assert ranks == sorted(ranks, reverse=True)
    assert [r["rank_pos"] for r in top] == list(range(1, len(top) + 1))


def test_tree_regression_saves_where_told_and_refuses_to_replace(spark, data_dir, scratch):
    from pyspark.ml.regression import DecisionTreeRegressionModel

    folder = f"{scratch}/tree"
    tables = f"{data_dir}/sf0.001"
    first = supervised.tree_regression(spark, tables, model_dir=folder).collect()
    assert DecisionTreeRegressionModel.load(folder).depth <= 5
    with pytest.raises(FileExistsError):
        supervised.tree_regression(spark, tables, model_dir=folder)
    assert supervised.tree_regression(spark, tables, model_dir=folder, overwrite=True).collect() == first
