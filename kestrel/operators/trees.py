"""Tree learners, one-vote-per-tree forests and node tables.

Fitting is Spark ML's distributed tree induction: rows are binned once, then
each level of nodes is grown from per-partition histograms that are merged by a
shuffle, so the cost grows with rows times features and the driver holds only
the tree. What this module adds around it:

* class counts declared on the label, so a training set that happens to hold
  one class still yields a model of ``num_classes`` classes;
* unordered categorical features declared on the feature vector, with values
  checked before training;
* hard voting for forests (each tree casts one vote for its leaf's majority
  class) next to Spark's soft vote (summed leaf class proportions);
* a saved forest keeps its voting mode;
* node tables: a fitted tree or forest as rows that can be filtered and joined.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import path_exists, refuse_existing

# ---------------------------------------------------------------- inputs ----


def checked_class_label(label: Column, num_classes: int) -> Column:
    """The label as a double, failing the job on a value that is not a class.

    Classes are 0, 1, ..., ``num_classes - 1``. A NULL, NaN, negative or
    fractional label stops the job instead of being dropped silently.
    """
    ok = (
        label.isNotNull()
        & ~F.isnan(label.cast("double"))
        & (label >= 0)
        & (label < num_classes)
        & (label == F.floor(label))
    )
    msg = F.concat(
        F.lit(f"label is not a class id in [0, {num_classes}): "),
        F.coalesce(label.cast("string"), F.lit("NULL")),
    )
    return F.when(ok, label.cast("double")).otherwise(F.raise_error(msg).cast("double"))


def with_class_count(df: DataFrame, label_col: str, num_classes: int) -> DataFrame:
    """Declare ``num_classes`` on the label and reject labels outside them."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": label_col}}
    return df.withColumn(
        label_col,
        checked_class_label(F.col(label_col), num_classes).alias(label_col, metadata=meta),
    )


def checked_real_label(label: Column) -> Column:
    """The label as a double, failing the job on NULL or non-finite values."""
    x = label.cast("double")
    ok = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    msg = F.concat(F.lit("label is not a finite number: "), F.coalesce(label.cast("string"), F.lit("NULL")))
    return F.when(ok, x).otherwise(F.raise_error(msg).cast("double"))


def checked_features(arr: Column, categorical: dict[int, int] | None = None) -> Column:
    """Check a dense ``array<double>`` of features before training.

    Every value must be finite. A feature at zero-based position ``i`` listed
    in ``categorical`` with ``k`` categories must be a whole number in
    ``[0, k)``; anything else stops the job.
    """
    categorical = categorical or {}
    finite = F.forall(arr, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    ok = finite
    for i, k in sorted(categorical.items()):
        v = F.get(arr, F.lit(i))
        ok = ok & v.isNotNull() & (v >= 0) & (v < k) & (v == F.floor(v))
    msg = F.concat(F.lit("feature values out of range: "), F.to_json(arr))
    return F.when(ok, arr).otherwise(F.raise_error(msg).cast("array<double>"))


def feature_metadata(width: int, categorical: dict[int, int] | None = None) -> dict:
    """ML attribute metadata for a vector of ``width`` with categorical slots."""
    categorical = categorical or {}
    numeric = [{"idx": i, "name": f"x{i + 1}"} for i in range(width) if i not in categorical]
    nominal = [
        {"idx": i, "name": f"x{i + 1}", "num_vals": int(k)}
        for i, k in sorted(categorical.items())
    ]
    attrs: dict = {}
    if numeric:
        attrs["numeric"] = numeric
    if nominal:
        attrs["nominal"] = nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": int(width)}}


# -------------------------------------------------------------- learners ----


def fit_tree_classifier(
    train: DataFrame,
    num_classes: int = 2,
    max_depth: int = 5,
    max_bins: int = 32,
    impurity: str = "gini",
    features_col: str = "features",
    label_col: str = "label",
    seed: int = 12345,
) -> DecisionTreeClassificationModel:
    """Greedy binary classification tree; a leaf predicts its majority class."""
    train = with_class_count(train, label_col, num_classes)
    est = DecisionTreeClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        impurity=impurity,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    return est.fit(train)


def fit_tree_regressor(
    train: DataFrame,
    max_depth: int = 5,
    max_bins: int = 32,
    features_col: str = "features",
    label_col: str = "label",
    seed: int = 12345,
) -> DecisionTreeRegressionModel:
    """Greedy regression tree on variance reduction; a leaf predicts its mean."""
    train = train.withColumn(label_col, checked_real_label(F.col(label_col)))
    est = DecisionTreeRegressor(
        featuresCol=features_col,
        labelCol=label_col,
        impurity="variance",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    return est.fit(train)


def fit_forest_classifier(
    train: DataFrame,
    num_classes: int = 2,
    num_trees: int = 3,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 12345,
    feature_subset: str = "auto",
    bootstrap: bool = True,
    features_col: str = "features",
    label_col: str = "label",
) -> RandomForestClassificationModel:
    """Bagged Gini trees with a random feature subset tried at each node."""
    train = with_class_count(train, label_col, num_classes)
    est = RandomForestClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        numTrees=num_trees,
        featureSubsetStrategy=feature_subset,
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        bootstrap=bootstrap,
    )
    return est.fit(train)


def fit_forest_regressor(
    train: DataFrame,
    num_trees: int = 5,
    max_depth: int = 4,
    max_bins: int = 32,
    seed: int = 12345,
    feature_subset: str = "auto",
    features_col: str = "features",
    label_col: str = "label",
) -> RandomForestRegressionModel:
    """Bagged variance trees; the prediction is the mean of the trees."""
    train = train.withColumn(label_col, checked_real_label(F.col(label_col)))
    est = RandomForestRegressor(
        featuresCol=features_col,
        labelCol=label_col,
        numTrees=num_trees,
        featureSubsetStrategy=feature_subset,
        impurity="variance",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    return est.fit(train)


def fit_gbt_regressor(
    train: DataFrame,
    max_iter: int = 10,
    max_depth: int = 5,
    step_size: float = 0.1,
    max_bins: int = 32,
    seed: int = 12345,
    features_col: str = "features",
    label_col: str = "label",
) -> GBTRegressionModel:
    """Gradient-boosted regression trees on squared error, no subsampling.

    The first tree fits the label with weight 1; each later tree fits the
    negative gradient of the squared loss and enters with weight
    ``step_size``.
    """
    train = train.withColumn(label_col, checked_real_label(F.col(label_col)))
    est = GBTRegressor(
        featuresCol=features_col,
        labelCol=label_col,
        lossType="squared",
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=max_bins,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        impurity="variance",
        seed=seed,
    )
    return est.fit(train)


def predict_held_out(
    train: DataFrame, test: DataFrame, label_col: str, feature_cols: list[str], model_dir: str, overwrite: bool = False, **settings
) -> DataFrame:
    """``test`` with the ``prediction`` of boosted trees trained on any table of numbers.

    The trees predict ``label_col`` from ``feature_cols`` (numeric, not NULL) and are saved
    to ``model_dir``; ``settings`` are those of :func:`fit_gbt_regressor`.
    """
    refuse_existing(train.sparkSession, model_dir, overwrite)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_features")
    model = fit_gbt_regressor(assembler.transform(train), features_col="_features", label_col=label_col, **settings)
    save_model(model, model_dir, overwrite)
    return model.transform(assembler.transform(test)).drop("_features")


# ------------------------------------------------------ per-tree scoring ----


def with_tree_predictions(
    df: DataFrame, trees, prefix: str = "_tree", features_col: str = "features"
) -> tuple[DataFrame, list[str]]:
    """Add one prediction column per tree; returns the frame and column names.

    Each tree scores through its own JVM transform (no Python per row); the
    plan grows by one projection per tree.
    """
    cols = []
    for i, tree in enumerate(trees):
        name = f"{prefix}{i}"
        tree.setFeaturesCol(features_col).setPredictionCol(name)
        if hasattr(tree, "setRawPredictionCol"):
            tree.setRawPredictionCol("").setProbabilityCol("")
        df = tree.transform(df)
        cols.append(name)
    return df, cols


def majority_vote(votes: Column, num_classes: int) -> Column:
    """Class with most votes in ``votes`` (array<double>); ties to the lowest."""
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(num_classes - 1)),
        lambda c: F.size(F.filter(votes, lambda v: v == c.cast("double"))),
    )
    return (F.array_position(counts, F.array_max(counts)) - 1).cast("double")


class VotingForestModel:
    """A random-forest classifier with a declared voting mode.

    ``voting="hard"``: each tree votes for its leaf's majority class and the
    class with most votes wins, ties to the lowest class. ``voting="soft"``:
    Spark's rule, the class with the largest sum of leaf class proportions.
    """

    VOTING_FOLDER = "voting"

    def __init__(self, forest: RandomForestClassificationModel, voting: str = "hard"):
        if voting not in ("hard", "soft"):
            raise ValueError("voting must be 'hard' or 'soft'")
        self.forest = forest
        self.voting = voting

    @property
    def num_classes(self) -> int:
        return int(self.forest.numClasses)

    @property
    def trees(self):
        return self.forest.trees

    def transform(
        self,
        df: DataFrame,
        prediction_col: str = "prediction",
        features_col: str = "features",
        keep_both: bool = False,
    ) -> DataFrame:
        """Score ``df``; with ``keep_both`` also add hard_prediction and soft_prediction."""
        if self.voting == "soft" and not keep_both:
            f = self.forest.copy()
            f.setFeaturesCol(features_col).setPredictionCol(prediction_col)
            f.setRawPredictionCol("").setProbabilityCol("")
            return f.transform(df)
        scored, cols = with_tree_predictions(df, self.trees, features_col=features_col)
        hard = majority_vote(F.array(*[F.col(c) for c in cols]), self.num_classes)
        scored = scored.withColumn("hard_prediction", hard).drop(*cols)
        if keep_both:
            f = self.forest.copy()
            f.setFeaturesCol(features_col).setPredictionCol("soft_prediction")
            f.setRawPredictionCol("").setProbabilityCol("")
            scored = f.transform(scored)
            chosen = "hard_prediction" if self.voting == "hard" else "soft_prediction"
            return scored.withColumn(prediction_col, F.col(chosen))
        return scored.withColumnRenamed("hard_prediction", prediction_col)

    def save(self, path: str, overwrite: bool = False) -> None:
        """Save the forest and its voting mode to ``path``.

        Refuses an existing ``path`` unless ``overwrite``; with it, the folder
        is replaced and holds only this model.
        """
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        refuse_existing(spark, path, overwrite)
        writer = self.forest.write()
        if overwrite:
            writer = writer.overwrite()
        writer.save(path)
        spark.createDataFrame(
            [(self.voting, json.dumps({"num_classes": self.num_classes}))],
            "voting string, info string",
        ).coalesce(1).write.mode("errorifexists").json(f"{path}/{self.VOTING_FOLDER}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VotingForestModel":
        forest = RandomForestClassificationModel.load(path)
        if not path_exists(spark, f"{path}/{cls.VOTING_FOLDER}/_SUCCESS"):
            raise FileNotFoundError(f"{path} holds no voting mode; the forest was not saved completely")
        voting = spark.read.json(f"{path}/{cls.VOTING_FOLDER}").first()["voting"]
        return cls(forest, voting)


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Save a Spark ML model, refusing an existing folder unless ``overwrite``.

    With ``overwrite`` the folder is replaced, so it holds only the new model.
    """
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def staged_predictions(
    df: DataFrame, gbt: GBTRegressionModel, features_col: str = "features"
) -> tuple[DataFrame, list[str]]:
    """Add ``_stage1 .. _stageM``: the boosted prediction after the first m trees."""
    scored, cols = with_tree_predictions(df, gbt.trees, prefix="_gbt", features_col=features_col)
    weights = list(gbt.treeWeights)
    stages = []
    running = None
    for m, (c, w) in enumerate(zip(cols, weights), start=1):
        term = F.col(c) * F.lit(float(w))
        running = term if running is None else running + term
        name = f"_stage{m}"
        scored = scored.withColumn(name, running)
        stages.append(name)
    return scored.drop(*cols), stages


# ----------------------------------------------------------- node tables ----

def _node_depths(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """``tree_id, node_id, depth`` from the parent-child links.

    A fitted model is held by the driver already; its links are model-sized
    (at most 2^(maxDepth+1) nodes per tree), so the walk from each root runs
    there.
    """
    links = nodes.select("tree_id", "node_id", "lc", "rc").collect()
    children: dict[tuple[int, int], tuple[int, int]] = {}
    is_child: set[tuple[int, int]] = set()
    for r in links:
        children[(r["tree_id"], r["node_id"])] = (r["lc"], r["rc"])
        for c in (r["lc"], r["rc"]):
            if c is not None and c >= 0:
                is_child.add((r["tree_id"], c))
    depth: dict[tuple[int, int], int] = {}
    stack = [(key, 0) for key in children if key not in is_child]
    while stack:
        key, d = stack.pop()
        depth[key] = d
        for c in children.get(key, (-1, -1)):
            if c is not None and c >= 0:
                stack.append(((key[0], c), d + 1))
    return spark.createDataFrame(
        [(t, n, d) for (t, n), d in depth.items()], "tree_id int, node_id int, depth int"
    )


def node_table(
    spark: SparkSession, model_path: str, ensemble: bool, classification: bool = True
) -> DataFrame:
    """A saved tree or ensemble as one row per node.

    Columns: ``tree_id, node_id, depth, is_leaf, feature`` (one-based),
    ``threshold`` (go left when value <= threshold; NULL for leaves and
    categorical splits), ``left_categories`` (categorical splits),
    ``left_child, right_child`` (NULL for leaves), ``prediction, impurity,
    raw_count`` (training rows reaching the node) and ``weighted_count``
    (rows weighted by bootstrap draws; for regression trees the first
    impurity statistic, for classification trees the sum of class counts).
    """
    data = spark.read.parquet(f"{model_path}/data")
    if ensemble:
        nodes = data.select(F.col("treeID").cast("int").alias("tree_id"), "nodeData.*")
    else:
        nodes = data.select(F.lit(0).alias("tree_id"), "*")
    nodes = nodes.select(
        "tree_id",
        F.col("id").cast("int").alias("node_id"),
        F.col("leftChild").cast("int").alias("lc"),
        F.col("rightChild").cast("int").alias("rc"),
        "prediction",
        "impurity",
        F.col("rawCount").cast("bigint").alias("raw_count"),
        F.aggregate("impurityStats", F.lit(0.0), lambda s, x: s + x).alias("stats_sum"),
        F.get(F.col("impurityStats"), 0).alias("stats0"),
        F.col("split.featureIndex").alias("fidx"),
        F.col("split.leftCategoriesOrThreshold").alias("lct"),
        F.col("split.numCategories").alias("ncat"),
    )
    depth = _node_depths(spark, nodes)
    is_leaf = F.col("lc") < 0
    categorical = F.col("ncat") >= 0
    return nodes.join(depth, ["tree_id", "node_id"]).select(
        "tree_id",
        "node_id",
        F.col("depth").cast("int").alias("depth"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("fidx") + 1).cast("int").alias("feature"),
        F.when(~is_leaf & ~categorical, F.get(F.col("lct"), 0)).alias("threshold"),
        F.when(~is_leaf & categorical, F.col("lct")).alias("left_categories"),
        F.when(~is_leaf, F.col("lc")).alias("left_child"),
        F.when(~is_leaf, F.col("rc")).alias("right_child"),
        "prediction",
        "impurity",
        "raw_count",
        (F.col("stats_sum") if classification else F.col("stats0")).alias("weighted_count"),
    )
