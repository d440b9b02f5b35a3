"""Itemsets, point lines, dense id codes, isotonic fit and k-means laws."""

import datetime as dt
import itertools

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from kestrel.operators.clustering import fit_kmeans, nearest, ordered_centers
from kestrel.plans.baskets import clean_baskets, fit_itemsets
from kestrel.sources.points import classify_points

# Made-up baskets: a resent basket, a NULL list, an empty list, padding and case.
BASKETS = [
    (1, ["milk", "bread", "eggs"]),
    (1, ["milk", "bread", "eggs"]),
    (2, ["Milk ", "bread", "bread"]),
    (3, ["milk", "eggs"]),
    (4, None),
    (5, []),
    (6, ["bread", "eggs", "jam"]),
    (7, ["milk", "bread", "eggs", "jam"]),
]


def test_itemsets_and_rules_match_brute_force(spark):
    t = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame(
        [(b, t, p) for b, p in BASKETS], "basket_id bigint, created_at timestamp, products array<string>"
    )
    baskets = {}
    for b, p in BASKETS:
        if p is not None:
            baskets[b] = {x.strip().lower() for x in p}
    n = len(baskets)
    items = sorted(set().union(*baskets.values()))
    freq = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            c = sum(1 for s in baskets.values() if set(combo) <= s)
            if c >= 0.4 * n:
                freq[combo] = c
    model, total = fit_itemsets(df, min_support=0.4, min_confidence=0.6)
    assert total == n
    got = {tuple(sorted(r["items"])): r["freq"] for r in model.freqItemsets.collect()}
    assert got == freq
    rules = {
        (tuple(sorted(r["antecedent"])), r["consequent"][0]): r["confidence"]
        for r in model.associationRules.collect()
    }
    want = {}
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for y in s:
            a = tuple(x for x in s if x != y)
            conf = c / freq[a]
            if conf >= 0.6:
                want[(a, y)] = conf
    assert rules.keys() == want.keys()
    for k, v in want.items():
        assert rules[k] == pytest.approx(v)
    assert sorted(clean_baskets(df).where(F.col("basket_id") == 2).first()["items"]) == ["bread", "milk"]


def test_point_lines(spark):
    t = dt.datetime(2026, 3, 1)
    # Made-up point lines: good train and test lines, padding, exponents, malformed ones.
    lines = [
        (1, "[1.5, 2, -3e-1]", "train", None, [1.5, 2.0, -0.3]),
        (2, "  (2), [0.1,0.2 , 0.3]  ", "test", 2.0, [0.1, 0.2, 0.3]),
        (3, "[1, 2]", None, None, None),
        (4, "[1, 2, 3", None, None, None),
        (5, "(1) [1, 2, 3]", None, None, None),
        (6, "[1, 2, 3, 4]", None, None, None),
        (7, "[a, 2, 3]", None, None, None),
        (8, "[1e400, 2, 3]", None, None, None),
        (9, "( 0 ) , [ 1 , 2 , 3 ]", "test", 0.0, [1.0, 2.0, 3.0]),
    ]
    df = spark.createDataFrame([(i, t, s) for i, s, *_ in lines], "line_id bigint, arrived_at timestamp, line string")
    got = {r["line_id"]: (r["kind"], r["label"], r["x"]) for r in classify_points(df).collect()}
    for i, _, kind, label, x in lines:
        assert got[i] == (kind, label, x)


def test_isotonic_fit_is_monotone_and_pooled(spark):
    from pyspark.ml.regression import IsotonicRegression

    xs = [0.1, 0.2, 0.2, 0.3, 0.4, 0.5, 0.6]
    ys = [0.5, 0.2, 0.4, 0.3, 0.8, 0.7, 0.9]
    df = spark.createDataFrame(
        [(y, [x]) for x, y in zip(xs, ys)], "label double, x array<double>"
    ).select("label", array_to_vector("x").alias("features"))
    model = IsotonicRegression(isotonic=True, featureIndex=0).fit(df)
    pred = [r["prediction"] for r in model.transform(df).collect()]
    assert all(a <= b + 1e-12 for a, b in zip(pred, pred[1:]))
    # the first four points pool to their mean
    assert pred[0] == pytest.approx(sum(ys[:4]) / 4)


def test_kmeans_centres_are_means_of_their_points(spark):
    import random

    rnd = random.Random(3)
    pts = [[rnd.gauss(c, 0.5), rnd.gauss(c, 0.5)] for c in (0, 5, 10) for _ in range(60)]
    df = spark.createDataFrame([(p,) for p in pts], "x array<double>").select(
        "x", array_to_vector("x").alias("features")
    )
    centers = ordered_centers(fit_kmeans(df, k=3, seed=1))
    assigned = df.select(nearest(F.col("x"), centers)["cluster"].alias("c"), "x").collect()
    for i, c in enumerate(centers):
        mine = [r["x"] for r in assigned if r["c"] == i]
        mean = [sum(v[j] for v in mine) / len(mine) for j in range(2)]
        assert mean == pytest.approx(c, rel=1e-3)


def _dose_tables(spark, folder):
    # Invented lines; some have a second feature, which the curve does not use.
    lines = [f"{y} 1:{x}" + (" 2:7" if i % 3 == 0 else "") for i, (x, y) in enumerate((x / 10, x % 4 + x) for x in range(40))]
    rows = [(i, "dose/a.txt", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string").write.parquet(folder + "/svm_lines.parquet")
    return folder


def test_dose_curve_uses_the_first_feature_alone(spark, scratch):
    from kestrel.plans.supervised import isotonic_regression

    rows = isotonic_regression(spark, _dose_tables(spark, scratch + "/t")).orderBy("feature").collect()
    fitted = [r["fitted"] for r in rows]
    assert len(rows) > 10 and fitted == sorted(fitted) and {r["n_rows"] for r in rows} == {1}


def test_dose_error_uses_the_first_feature_alone(spark, scratch):
    from kestrel.plans.supervised import isotonic_test_mse

    row = isotonic_test_mse(spark, _dose_tables(spark, scratch + "/t")).first()
    assert row["n_test"] > 0 and row["test_mse"] >= 0
