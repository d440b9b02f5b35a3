"""Logistic regression, cut-offs and cross-validation against direct computations."""

import itertools

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kestrel.operators.logistic import fit_logistic, objective_bounds
from kestrel.operators.selection import select_regressor, selection_report
from kestrel.plans.selection import REGRESSORS, cutoff_table, logistic_classification, regression_model_selection


def frame(spark, x, y, fold=None):
    rows = [(Vectors.dense(a), float(b), int(i % 5 if fold is None else fold)) for i, (a, b) in enumerate(zip(x.tolist(), y))]
    return spark.createDataFrame(rows, ["features", "label", "fold"])


def newton(x, y, reg):
    """Least value of the logistic objective, by Newton's method."""
    x1, s = np.c_[np.ones(len(x)), x], 2 * y - 1
    w, penalty = np.zeros(x1.shape[1]), reg * np.diag([0.0] + [1.0] * x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(s * (x1 @ w)))
        w -= np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 / len(x) + penalty + 1e-12 * np.eye(len(w)), -(x1.T @ (s * p)) / len(x) + penalty @ w)
    return np.mean(np.logaddexp(0, -s * (x1 @ w))) + reg / 2 * w[1:] @ w[1:], w


def test_logistic_fit_is_close_to_the_minimum(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 4)) * [1, 30, 0.01, 1] + [0, 100, 0, 0]
    y = (x[:, 0] + x[:, 1] / 30 + rng.normal(size=300) > 3.5).astype(float)
    rows = frame(spark, x, y)
    least, weights = newton(x, y, 0.01)
    model = fit_logistic(rows)
    value, bound = objective_bounds(model, rows)
    assert bound <= least + 1e-12 and least - 1e-9 <= value <= least * 1.001 and value - bound <= 0.001 * bound
    assert model.coefficients.toArray() == pytest.approx(weights[1:], abs=0.02)
    with pytest.raises(ValueError, match="both must occur"):
        fit_logistic(rows.where("label = 1"))


def test_logistic_fit_after_an_observed_job(spark):
    spark.range(3).observe(Observation("seen"), F.count("*").alias("n")).collect()
    rows = frame(spark, np.array([[0.0], [1.0], [2.0], [3.0]]), np.array([0.0, 1.0, 0.0, 1.0]))
    model = fit_logistic(rows)
    assert model.transform(rows).where("prediction = label").count() >= 2


def test_cutoffs_count_pairs(spark, scratch):
    rng = np.random.default_rng(2)
    score, label = rng.integers(0, 12, 200) / 12, rng.integers(0, 2, 200)
    scored = spark.createDataFrame([(float(s), float(y)) for s, y in zip(score, label)], "score double, label double")
    rows = cutoff_table(scored, scratch + "/c").collect()
    wins = [(a > b) + (a == b) / 2 for a, b in itertools.product(score[label == 1], score[label == 0])]
    assert len(rows) == len(set(score))
    for r in rows:
        chosen = score >= r["score"]
        assert (r["n_selected"], r["n_hits"]) == (chosen.sum(), label[chosen].sum())
        assert (r["precision"], r["recall"]) == pytest.approx((label[chosen].mean(), label[chosen].sum() / label.sum()))
        assert r["auc"] == pytest.approx(np.mean(wins))
    one_class = cutoff_table(scored.where("label = 0"), scratch + "/n").first()
    assert one_class["recall"] is None and one_class["auc"] is None
    assert cutoff_table(scored.where("false"), scratch + "/e").count() == 0


def test_cross_validation_scores_every_row_unseen(spark, scratch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 2))
    y = 3 * x[:, 0] - x[:, 1] + rng.normal(size=120) / 10
    rows, test = frame(spark, x, y), frame(spark, x[:30], y[:30])
    candidates = {name: REGRESSORS[name] for name in ("mean", "ridge")}
    chosen = select_regressor(rows, candidates, scratch + "/model")
    fold = np.arange(120) % 5
    mean = np.mean([(y[i] - y[fold != fold[i]].mean()) ** 2 for i in range(120)])
    squares = 0.0
    for k in range(5):
        a, b = np.c_[np.ones(96), x[fold != k]], y[fold != k]
        w = np.linalg.solve(a.T @ a / 96 + 0.01 * np.diag([0, 1, 1]), a.T @ b / 96)
        squares += np.sum((y[fold == k] - np.c_[np.ones(24), x[fold == k]] @ w) ** 2)
    assert chosen.errors == pytest.approx({"mean": mean, "ridge": squares / 120}, rel=1e-6)
    report = {r["model"]: r for r in selection_report(chosen, test).collect()}
    assert report["ridge"]["is_best"] and report["ridge"]["test_mse"] < 0.1
    assert not report["mean"]["is_best"] and report["mean"]["test_mse"] is None
    with pytest.raises(FileExistsError):
        select_regressor(rows, candidates, scratch + "/model")
    with pytest.raises(ValueError, match="two folds"):
        select_regressor(rows.where("fold = 1"), candidates, scratch + "/other")


def test_jobs_on_tables(spark, data_dir):
    rows = regression_model_selection(spark, f"{data_dir}/sf0.001").collect()
    assert {r["model"] for r in rows} == set(REGRESSORS) and sum(r["is_best"] for r in rows) == 1
    coefficients = logistic_classification(spark, f"{data_dir}/sf0.001").collect()
    assert len({r["test_error"] for r in coefficients}) == 1 and coefficients[0]["test_error"] < 0.5
