"""Trees, forests, hard voting, persistence, node tables and k-means."""

import random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from kestrel.operators.clustering import fit_kmeans, nearest, ordered_centers, wssse
from kestrel.operators.trees import (
    VotingForestModel,
    checked_features,
    feature_metadata,
    fit_forest_classifier,
    fit_tree_classifier,
    fit_tree_regressor,
    majority_vote,
    node_table,
    save_model,
    with_tree_predictions,
)


def labelled(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rnd.random() for _ in range(4)]
        y = 1.0 if x[0] + 0.3 * rnd.random() > 0.6 else 0.0
        rows.append((i, y, x))
    df = spark.createDataFrame(rows, "id bigint, label double, x array<double>")
    return df.select("id", "label", array_to_vector("x").alias("features"))


def test_hard_vote_matches_votes_by_hand(spark):
    df = labelled(spark)
    forest = fit_forest_classifier(df, num_classes=2, num_trees=5, max_depth=3, seed=3)
    model = VotingForestModel(forest, "hard")
    scored = model.transform(df, keep_both=True)
    per_tree, cols = with_tree_predictions(df, forest.trees)
    votes = {r["id"]: [r[c] for c in cols] for r in per_tree.collect()}
    for r in scored.collect():
        v = votes[r["id"]]
        ones = sum(1 for x in v if x == 1.0)
        expected = 1.0 if ones > len(v) - ones else 0.0
        assert r["hard_prediction"] == expected
        assert r["prediction"] == r["hard_prediction"]


def test_vote_ties_go_to_lowest_class(spark):
    df = spark.createDataFrame([([0.0, 1.0, 2.0],), ([2.0, 2.0, 1.0],)], "v array<double>")
    got = [r[0] for r in df.select(majority_vote(F.col("v"), 3)).collect()]
    assert got == [0.0, 2.0]


def test_forest_without_sampling_equals_tree(spark):
    df = labelled(spark)
    tree = fit_tree_classifier(df, num_classes=2, max_depth=4)
    forest = fit_forest_classifier(
        df, num_classes=2, num_trees=1, max_depth=4, bootstrap=False, feature_subset="all"
    )
    a = [r[0] for r in tree.transform(df).orderBy("id").select("prediction").collect()]
    b = [r[0] for r in VotingForestModel(forest).transform(df).orderBy("id").select("prediction").collect()]
    assert a == b


def test_one_class_training_keeps_declared_classes(spark):
    df = labelled(spark).withColumn("label", F.lit(0.0))
    model = fit_tree_classifier(df, num_classes=2, max_depth=2)
    assert model.numClasses == 2


def test_bad_label_fails(spark):
    df = labelled(spark).withColumn("label", F.when(F.col("id") == 3, -1.0).otherwise(F.col("label")))
    with pytest.raises(Exception):
        fit_tree_classifier(df, num_classes=2, max_depth=2)


def test_save_refuses_existing_and_voting_survives(spark, scratch):
    df = labelled(spark)
    forest = fit_forest_classifier(df, num_classes=2, num_trees=3, max_depth=3)
    VotingForestModel(forest, "hard").save(scratch + "/m")
    with pytest.raises(FileExistsError):
        VotingForestModel(forest, "hard").save(scratch + "/m")
    VotingForestModel(forest, "soft").save(scratch + "/m", overwrite=True)
    assert VotingForestModel.load(spark, scratch + "/m").voting == "soft"


def test_node_table_laws(spark, scratch):
    df = labelled(spark)
    tree = fit_tree_classifier(df, num_classes=2, max_depth=3)
    save_model(tree, scratch + "/t")
    nodes = {r["node_id"]: r for r in node_table(spark, scratch + "/t", ensemble=False).collect()}
    roots = [n for n in nodes.values() if n["depth"] == 0]
    assert len(roots) == 1 and roots[0]["raw_count"] == 400
    children = [c for n in nodes.values() if not n["is_leaf"] for c in (n["left_child"], n["right_child"])]
    assert sorted(children) == sorted(set(children))
    for n in nodes.values():
        assert n["depth"] <= 3
        if not n["is_leaf"]:
            l, r = nodes[n["left_child"]], nodes[n["right_child"]]
            assert l["raw_count"] + r["raw_count"] == n["raw_count"]
            assert l["depth"] == r["depth"] == n["depth"] + 1


def test_categorical_feature_splits_on_a_subset(spark):
    # The label is 1 for categories {0, 2, 5} of a six-valued feature.
    rows = [(float(c), [float(c), 0.5]) for c in range(6) for _ in range(20)]
    df = spark.createDataFrame(rows, "label double, x array<double>")
    cat = {0: 6}
    df = df.select(
        F.col("label").isin(0.0, 2.0, 5.0).cast("double").alias("label"),
        array_to_vector(checked_features(F.col("x"), cat)).alias("features", metadata=feature_metadata(2, cat)),
    )
    tree = fit_tree_regressor(df, max_depth=1)
    pred = tree.transform(df)
    assert pred.where(F.col("prediction") != F.col("label")).count() == 0


def test_categorical_out_of_range_is_rejected(spark):
    df = spark.createDataFrame([([7.0, 0.5],), ([1.5, 0.1],)], "x array<double>")
    with pytest.raises(Exception):
        df.select(checked_features(F.col("x"), {0: 6})).collect()


def test_kmeans_small_points(spark):
    vals = [0.0, 0.1, 0.2, 9.0, 9.1, 9.2]
    df = spark.createDataFrame([([v, v, v],) for v in vals], "x array<double>")
    df = df.select("x", array_to_vector("x").alias("features"))
    centers = ordered_centers(fit_kmeans(df, k=2, seed=1))
    assert centers[0] == pytest.approx([0.1] * 3) and centers[1] == pytest.approx([9.1] * 3)
    assert wssse(df, F.col("x"), centers) == pytest.approx(0.12)
    got = [r[0]["cluster"] for r in df.select(nearest(F.col("x"), centers)).collect()]
    assert got == [0, 0, 0, 1, 1, 1]
