"""Supervised jobs: fit on the train split, score the held-out rows, evaluate.

Every job follows load -> split -> fit -> score -> evaluate -> inspect ->
persist. Fitting runs in Spark ML (distributed histogram-based tree induction,
normal-equation and isotonic solvers whose statistics are aggregated across
tasks); scoring is a JVM projection; every metric is a one-pass global
aggregate. Models and node tables are written under the run folder, and the
reported scores come from the model as reloaded from disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    IsotonicRegression,
    LinearRegression,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.split import hash_split
from kestrel.functions.vectors import to_array
from kestrel.operators import metrics
from kestrel.operators.trees import (
    VotingForestModel,
    fit_forest_classifier,
    fit_forest_regressor,
    fit_gbt_regressor,
    fit_tree_classifier,
    fit_tree_regressor,
    node_table,
    save_model,
    staged_predictions,
)
from kestrel.plans.libsvm_jobs import SPLIT_ROWS_SQL
from kestrel.plans.prepare import Prepared, prepare_dataset
from kestrel.session import materialize, new_run_dir, refuse_existing
from kestrel.sources.libsvm import classify_lines
from kestrel.sources.tables import read_table

# Categorical features of the shipping dataset (zero-based position: number of
# categories): zone (12 values), service level (3) and fragile flag (2).
SHIPPING_CATEGORIES = {4: 12, 5: 3, 6: 2}


# ------------------------------------------------------ decision trees ----


@dataclass
class TreeRun:
    prepared: Prepared
    model: object
    model_path: str
    nodes: DataFrame
    scored_test: DataFrame


def _tree_nodes_columns(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        "node_id",
        "depth",
        "is_leaf",
        "feature",
        "threshold",
        "left_child",
        "right_child",
        "prediction",
        "impurity",
        F.col("raw_count").alias("n_rows"),
    )


def run_tree_classification(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "quality",
    num_classes: int = 2,
    max_depth: int = 5,
    max_bins: int = 32,
    model_path: str | None = None,
    overwrite: bool = False,
) -> TreeRun:
    """Fit a Gini tree, save it, write its node table, score test rows with the reloaded model."""
    if model_path:
        refuse_existing(spark, model_path, overwrite)
    prep = prepare_dataset(spark, tables_dir, dataset, f"tree_classification_{dataset}")
    model = fit_tree_classifier(
        prep.train, num_classes=num_classes, max_depth=max_depth, max_bins=max_bins
    )
    model_path = model_path or prep.run_dir + "/model"
    save_model(model, model_path, overwrite=overwrite)
    nodes = materialize(
        _tree_nodes_columns(node_table(spark, model_path, ensemble=False)),
        prep.run_dir + "/nodes",
    )
    loaded = DecisionTreeClassificationModel.load(model_path)
    scored = loaded.transform(prep.test).select("line_id", "label", "prediction")
    return TreeRun(prep, loaded, model_path, nodes, scored)


def tree_classification(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Test error of a depth-5 Gini tree on the binary quality data.

    The tree is saved to ``model_dir``, by default a new folder; an existing folder is
    refused unless ``overwrite`` is set.
    """
    run = run_tree_classification(spark, tables_dir, model_path=model_dir, overwrite=overwrite)
    return metrics.classification_error(run.scored_test)


def misclassified_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality rows that the depth-5 tree gets wrong."""
    run = run_tree_classification(spark, tables_dir)
    return run.scored_test.where(metrics.wrong()).select("line_id", "label", "prediction")


def tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality tree as a node table."""
    return run_tree_classification(spark, tables_dir).nodes


def model_save_reload(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Save the quality tree, load it in a fresh step, compare predictions on test rows.

    The tree is saved to ``model_dir``, by default a new folder; an existing folder is
    refused unless ``overwrite`` is set.
    """
    if model_dir:
        refuse_existing(spark, model_dir, overwrite)
    prep = prepare_dataset(spark, tables_dir, "quality", "model_save_reload")
    fitted = fit_tree_classifier(prep.train, num_classes=2, max_depth=5, max_bins=32)
    path = model_dir or prep.run_dir + "/model"
    save_model(fitted, path, overwrite)
    loaded = DecisionTreeClassificationModel.load(path)
    both = fitted.copy().setPredictionCol("fitted_prediction").setRawPredictionCol("")
    both = both.setProbabilityCol("").transform(prep.test)
    both = loaded.setRawPredictionCol("").setProbabilityCol("").transform(both)
    return both.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scored"),
        F.count_if(~F.col("fitted_prediction").eqNullSafe(F.col("prediction")))
        .cast("bigint")
        .alias("n_changed"),
    )


def score_with_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Load a saved quality tree and score every valid quality row.

    Without ``model_dir`` a tree is trained and saved first.
    """
    if model_dir is None:
        run = run_tree_classification(spark, tables_dir)
        model_dir, rows = run.model_path, run.prepared.rows
    else:
        rows = prepare_dataset(spark, tables_dir, "quality", "score_with_saved_model").rows
    loaded = DecisionTreeClassificationModel.load(model_dir)
    loaded = loaded.setRawPredictionCol("").setProbabilityCol("")
    return loaded.transform(rows).select("line_id", "prediction")


def tree_depth_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of the quality tree for each maximum depth 1..10."""
    prep = prepare_dataset(spark, tables_dir, "quality", "tree_depth_sweep")
    scored = prep.test
    depths = list(range(1, 11))
    for d in depths:
        m = fit_tree_classifier(prep.train, num_classes=2, max_depth=d, max_bins=32)
        m = m.setPredictionCol(f"_p{d}").setRawPredictionCol("").setProbabilityCol("")
        scored = m.transform(scored)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        *[F.count_if(metrics.wrong(prediction=f"_p{d}")).alias(f"w{d}") for d in depths],
    )
    stack = ", ".join(f"{d}, w{d}" for d in depths)
    out = agg.selectExpr("n_test", f"stack({len(depths)}, {stack}) AS (max_depth, n_wrong)")
    return out.select(
        F.col("max_depth").cast("int"),
        F.col("n_test").cast("bigint"),
        F.col("n_wrong").cast("bigint"),
        F.try_divide(F.col("n_wrong").cast("double"), F.col("n_test")).alias("test_error"),
    )


def tree_regression(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Depth-5 variance tree on the quality data: test MSE and SSE over all rows.

    The tree is saved to ``model_dir``, by default a new folder; an existing folder is
    refused unless ``overwrite`` is set.
    """
    if model_dir:
        refuse_existing(spark, model_dir, overwrite)
    prep = prepare_dataset(spark, tables_dir, "quality", "tree_regression")
    model = fit_tree_regressor(prep.train, max_depth=5, max_bins=32)
    path = model_dir or prep.run_dir + "/model"
    save_model(model, path, overwrite)
    materialize(
        node_table(spark, path, ensemble=False, classification=False),
        prep.run_dir + "/nodes",
    )
    loaded = DecisionTreeRegressionModel.load(path)
    scored = loaded.transform(prep.rows)
    return metrics.regression_error(scored, F.col("split") == "test")


def multiclass_tree_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of a depth-5 Gini tree on the three-class species data."""
    run = run_tree_classification(spark, tables_dir, dataset="species", num_classes=3)
    return metrics.classification_error(run.scored_test)


def multiclass_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out species rows counted by (label, prediction)."""
    run = run_tree_classification(spark, tables_dir, dataset="species", num_classes=3)
    return run.scored_test.groupBy("label", "prediction").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )


def categorical_tree_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipping-cost tree with zone, service level and fragile flag as categories."""
    prep = prepare_dataset(
        spark,
        tables_dir,
        "shipping",
        "categorical_tree_regression",
        categorical=SHIPPING_CATEGORIES,
    )
    model = fit_tree_regressor(prep.train, max_depth=5, max_bins=32)
    return metrics.test_mse(model.transform(prep.test))


# -------------------------------------------------------------- forests ----


@dataclass
class ForestRun:
    prepared: Prepared
    model: VotingForestModel
    model_path: str
    nodes: DataFrame


def run_forest_classification(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "quality",
    num_classes: int = 2,
    model_path: str | None = None,
    overwrite: bool = False,
) -> ForestRun:
    """Fit a 3-tree forest, save it with hard voting, write nodes, reload."""
    if model_path:
        refuse_existing(spark, model_path, overwrite)
    prep = prepare_dataset(spark, tables_dir, dataset, f"forest_classification_{dataset}")
    forest = fit_forest_classifier(
        prep.train, num_classes=num_classes, num_trees=3, max_depth=5, max_bins=32, seed=12345
    )
    model_path = model_path or prep.run_dir + "/model"
    VotingForestModel(forest, voting="hard").save(model_path, overwrite=overwrite)
    nodes = node_table(spark, model_path, ensemble=True).select(
        "tree_id",
        "node_id",
        "depth",
        "is_leaf",
        "feature",
        "threshold",
        "left_child",
        "right_child",
        "prediction",
        "impurity",
        F.col("weighted_count").alias("n_rows"),
    )
    nodes = materialize(nodes, prep.run_dir + "/nodes")
    loaded = VotingForestModel.load(spark, model_path)
    return ForestRun(prep, loaded, model_path, nodes)


def forest_classification(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Test error of a 3-tree hard-voting forest on the binary quality data.

    The forest is saved to ``model_dir``, by default a new folder; an existing folder is
    refused unless ``overwrite`` is set.
    """
    run = run_forest_classification(spark, tables_dir, model_path=model_dir, overwrite=overwrite)
    scored = run.model.transform(run.prepared.test)
    return metrics.classification_error(scored)


def multiclass_forest_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of a 3-tree hard-voting forest on the three-class species data."""
    run = run_forest_classification(spark, tables_dir, dataset="species", num_classes=3)
    scored = run.model.transform(run.prepared.test)
    return metrics.classification_error(scored)


def forest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tree of the quality forest as a node table."""
    return run_forest_classification(spark, tables_dir).nodes


def forest_vote_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality test rows where one-vote-per-tree and summed-probability votes differ."""
    run = run_forest_classification(spark, tables_dir)
    scored = run.model.transform(run.prepared.test, keep_both=True)
    return scored.where(F.col("hard_prediction") != F.col("soft_prediction")).select(
        "line_id", "label", "hard_prediction", "soft_prediction"
    )


def _forest_regression_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare_dataset(spark, tables_dir, "shipping", "forest_regression")
    model = fit_forest_regressor(prep.train, num_trees=5, max_depth=4, max_bins=32, seed=12345)
    return model.transform(prep.test)


def forest_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True test MSE of a 5-tree regression forest on the shipping data."""
    return metrics.test_mse(_forest_regression_scored(spark, tables_dir))


def squared_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per held-out shipping row: the forest's prediction and squared error."""
    scored = _forest_regression_scored(spark, tables_dir)
    return scored.select(
        "line_id", "label", "prediction", metrics.squared_error().alias("squared_error")
    )


# ------------------------------------------------------------ boosting ----


def _gbt_run(spark: SparkSession, tables_dir: str):
    prep = prepare_dataset(spark, tables_dir, "shipping", "gbt_regression")
    model = fit_gbt_regressor(prep.train, max_iter=10, max_depth=5, step_size=0.1, max_bins=32)
    return prep, model


def gbt_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten boosting rounds on the shipping data: test MSE and SSE over all rows."""
    prep, model = _gbt_run(spark, tables_dir)
    return metrics.regression_error(model.transform(prep.rows), F.col("split") == "test")


def gbt_round_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test MSE of the boosted model after each of its rounds."""
    prep, model = _gbt_run(spark, tables_dir)
    scored, stages = staged_predictions(prep.test, model)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        *[F.sum(metrics.squared_error(prediction=s)).alias(f"s{m}") for m, s in enumerate(stages, 1)],
    )
    stack = ", ".join(f"{m}, s{m}" for m in range(1, len(stages) + 1))
    out = agg.selectExpr("n_test", f"stack({len(stages)}, {stack}) AS (rounds, sse)")
    return out.select(
        F.col("rounds").cast("int"),
        F.col("n_test").cast("bigint"),
        F.try_divide(F.col("sse"), F.col("n_test")).alias("test_mse"),
    )


# ----------------------------------------------------------- baselines ----


def _split_rows(spark: SparkSession, tables_dir: str, datasets: list[str]) -> DataFrame:
    c = classify_lines(read_table(spark, tables_dir, "svm_lines"))
    return c.where((F.col("outcome") == "valid") & F.col("dataset").isin(datasets)).select(
        "dataset", "label", hash_split("line_id").alias("split")
    )


def baseline_classification_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of always predicting the most frequent training label.

    Rows are first reduced to counts per (dataset, split, label), so the only
    join is between two tables of at most one row per label.
    """
    datasets = ["quality", "species"]
    counts = _split_rows(spark, tables_dir, datasets).groupBy("dataset", "split", "label").count()
    majority = (
        counts.where(F.col("split") == "train")
        .groupBy("dataset")
        .agg(F.max(F.struct(F.col("count"), (-F.col("label")).alias("neg"))).alias("m"))
        .select("dataset", (-F.col("m.neg")).alias("majority_label"))
    )
    test = counts.where(F.col("split") == "test")
    names = spark.createDataFrame([(d,) for d in datasets], "dataset string")
    joined = names.join(majority, "dataset", "left").join(test, "dataset", "left")
    out = joined.groupBy("dataset", "majority_label").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce(
            F.sum(F.when(F.col("label") != F.col("majority_label"), F.col("count"))), F.lit(0)
        )
        .cast("bigint")
        .alias("n_wrong"),
    )
    return out.select(
        "dataset",
        "majority_label",
        "n_test",
        "n_wrong",
        F.try_divide(F.col("n_wrong").cast("double"), F.col("n_test")).alias("test_error"),
    )


def baseline_regression_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test MSE and SSE over all rows of always predicting the training mean."""
    datasets = ["shipping", "dose"]
    rows = _split_rows(spark, tables_dir, datasets)
    names = spark.createDataFrame([(d,) for d in datasets], "dataset string")
    means = (
        rows.where(F.col("split") == "train")
        .groupBy("dataset")
        .agg(F.avg("label").alias("train_mean"))
    )
    means = names.join(means, "dataset", "left")
    # One row per dataset: a bounded table, shipped to every task.
    scored = rows.join(F.broadcast(means), "dataset")
    is_test = F.col("split") == "test"
    sq = (F.col("train_mean") - F.col("label")) * (F.col("train_mean") - F.col("label"))
    agg = scored.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(is_test).alias("n_test"),
        F.sum(F.when(is_test, sq)).alias("sse"),
    )
    out = means.join(agg, "dataset", "left")
    return out.select(
        "dataset",
        "train_mean",
        F.coalesce(F.col("n_all"), F.lit(0)).cast("bigint").alias("n_all"),
        F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
        F.try_divide(F.col("sse"), F.col("n_test")).alias("test_mse"),
        F.try_divide(F.col("sse"), F.col("n_all")).alias("sse_over_all_rows"),
    )


# ----------------------------------------------------- linear models ----


def fit_ridge(train: DataFrame, reg: float = 0.01):
    """Exact ridge fit of ``label`` on raw ``features`` with an unpenalised intercept.

    Minimises ``(1/2n) * sum (label - b - w.x)^2 + (reg/2) * |w|^2``. Spark's
    normal-equation solver scales the penalty by the label's standard
    deviation, so the parameter passed is ``reg * std(label)``; the sums it
    needs are aggregated across tasks in one pass.
    """
    std = train.agg(F.stddev_pop("label")).first()[0] or 0.0
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        regParam=float(reg) * float(std),
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    )
    return lr.fit(train)


def _ridge_model(spark: SparkSession, tables_dir: str):
    prep = prepare_dataset(spark, tables_dir, "shipping", "ridge_regression")
    return prep, fit_ridge(prep.train, reg=0.01)


def ridge_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge coefficients of shipping cost: feature 0 is the intercept."""
    prep, model = _ridge_model(spark, tables_dir)
    coefs = [float(model.intercept)] + [float(c) for c in model.coefficients.toArray()]
    return spark.createDataFrame(
        list(enumerate(coefs)), "feature int, coefficient double"
    )


def ridge_test_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out MSE of the ridge model of shipping cost."""
    prep, model = _ridge_model(spark, tables_dir)
    return metrics.test_mse(model.transform(prep.test))


def fit_isotonic(train: DataFrame):
    """The best non-decreasing curve through ``label`` over the first feature.

    Rows of equal feature are first pooled into one, weighted by their number, which
    leaves the fit unchanged; the solver then merges blocks of those within each task.
    """
    pooled = train.groupBy(F.get(to_array("features"), 0).alias("x")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("n"))
    pooled = pooled.select("label", "n", array_to_vector(F.array("x")).alias("features"))
    return IsotonicRegression(isotonic=True, featureIndex=0, weightCol="n").fit(pooled)


def _isotonic(spark: SparkSession, tables_dir: str):
    prep = prepare_dataset(spark, tables_dir, "dose", "isotonic_regression", width=1, cut=True)
    return prep, fit_isotonic(prep.train)


def isotonic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best non-decreasing curve of dose response, at each training feature value."""
    prep, model = _isotonic(spark, tables_dir)
    xs = prep.train.groupBy(F.get(to_array("features"), 0).alias("feature")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    scored = model.transform(xs.withColumn("features", array_to_vector(F.array("feature"))))
    return scored.select("feature", "n_rows", F.col("prediction").alias("fitted"))


def isotonic_test_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out MSE of the dose curve, interpolated between training points."""
    prep, model = _isotonic(spark, tables_dir)
    return metrics.test_mse(model.transform(prep.test))


# --------------------------------------------------------------- checks ----


# DuckDB: the majority-label baseline of the two classification datasets.
BASELINE_CLASSIFICATION_ERROR_SQL = f"""
WITH r AS ({SPLIT_ROWS_SQL}),
d AS (SELECT * FROM (VALUES ('quality'), ('species')) t(dataset)),
c AS (SELECT dataset, label, count(*) AS n FROM r WHERE split = 'train' GROUP BY dataset, label),
m AS (SELECT dataset, arg_max(label, (n, -label)) AS majority_label FROM c GROUP BY dataset),
t AS (
  SELECT r.dataset, count(*) AS n_test,
         count(*) FILTER (WHERE r.label <> m.majority_label) AS n_wrong
  FROM r LEFT JOIN m ON m.dataset = r.dataset
  WHERE r.split = 'test' GROUP BY r.dataset
)
SELECT d.dataset, m.majority_label,
  coalesce(t.n_test, 0)::BIGINT AS n_test,
  coalesce(t.n_wrong, 0)::BIGINT AS n_wrong,
  CASE WHEN coalesce(t.n_test, 0) = 0 THEN NULL ELSE t.n_wrong::DOUBLE / t.n_test END AS test_error
FROM d LEFT JOIN m ON m.dataset = d.dataset LEFT JOIN t ON t.dataset = d.dataset
"""

# DuckDB: the training-mean baseline of the two regression datasets.
BASELINE_REGRESSION_ERROR_SQL = f"""
WITH r AS ({SPLIT_ROWS_SQL}),
d AS (SELECT * FROM (VALUES ('shipping'), ('dose')) t(dataset)),
m AS (SELECT dataset, avg(label) AS train_mean FROM r WHERE split = 'train' GROUP BY dataset),
a AS (
  SELECT r.dataset, count(*) AS n_all, count(*) FILTER (WHERE r.split = 'test') AS n_test,
         sum(CASE WHEN r.split = 'test' THEN (m.train_mean - r.label) * (m.train_mean - r.label) END) AS sse
  FROM r JOIN m ON m.dataset = r.dataset GROUP BY r.dataset
)
SELECT d.dataset, m.train_mean,
  coalesce(a.n_all, 0)::BIGINT AS n_all, coalesce(a.n_test, 0)::BIGINT AS n_test,
  CASE WHEN coalesce(a.n_test, 0) = 0 THEN NULL ELSE a.sse / a.n_test END AS test_mse,
  CASE WHEN coalesce(a.n_all, 0) = 0 THEN NULL ELSE a.sse / a.n_all END AS sse_over_all_rows
FROM d LEFT JOIN m ON m.dataset = d.dataset LEFT JOIN a ON a.dataset = d.dataset
"""
