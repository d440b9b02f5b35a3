"""Logistic regression with a proven distance from the best possible fit.

For rows with labels s = 1 or -1, the fit minimises the mean of ln(1 + exp(-s (b + w.x)))
plus ``reg / 2`` times the squared length of w. Any weights between 0 and 1 on the rows,
equal in sum for both classes, give a lower bound for that minimum (its dual problem).
The probabilities of error of a fitted model are nearly such weights, so one more pass
over the data tells how far the model can be from the minimum.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import to_array
from kestrel.session import new_run_dir

REG = 0.01
MAX_EXCESS = 0.001  # share of the minimum


def objective_bounds(model: LogisticRegressionModel, rows: DataFrame, reg: float = REG) -> tuple[float, float]:
    """The model's objective on ``rows`` (``features``, ``label`` 0 or 1), and a value that no model can go below."""
    margin = F.element_at(to_array("raw"), 2)
    raw = model.copy().setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("")
    scored = raw.transform(rows).select("features", "label", F.when(F.col("label") == 1, margin).otherwise(-margin).alias("m"))
    scored = scored.withColumn("error", 1 / (1 + F.exp("m")))
    loss = F.when(F.col("m") > 0, F.log1p(F.exp(-F.col("m")))).otherwise(F.log1p(F.exp("m")) - F.col("m"))
    sums = scored.groupBy("label").agg(F.count("*").alias("n"), F.sum("error").alias("error"), F.sum(loss).alias("loss"))
    by_class = {int(row["label"]): row for row in sums.collect()}
    n = sum(row["n"] for row in by_class.values())
    least = min(row["error"] for row in by_class.values())
    # The class with the larger sum of weights is scaled down to the other's.
    scale = F.when(F.col("label") == 1, F.lit(least / by_class[1]["error"])).otherwise(F.lit(least / by_class[0]["error"]))
    weighted = scored.withColumn("a", scale * F.col("error"))
    entropy = lambda a: F.when(a > 0, -a * F.log(a)).otherwise(F.lit(0.0))
    means = Summarizer.metrics("mean")
    of_class = lambda c: means.summary(F.col("features"), F.when(F.col("label") == c, F.col("a")).otherwise(F.lit(0.0)))
    dual = weighted.agg(
        F.sum(entropy(F.col("a")) + entropy(1 - F.col("a"))).alias("entropy"), of_class(1).alias("one"), of_class(0).alias("zero")
    ).first()
    difference = (dual["one"]["mean"].toArray() - dual["zero"]["mean"].toArray()) * (least / n)
    weights = model.coefficients.toArray()
    value = sum(row["loss"] for row in by_class.values()) / n + reg / 2 * float(weights @ weights)
    return value, dual["entropy"] / n - float(difference @ difference) / (2 * reg)


def fit_logistic(train: DataFrame, reg: float = REG, max_excess: float = MAX_EXCESS) -> LogisticRegressionModel:
    """The logistic model of ``train`` (``features``, ``label`` 0 or 1), at most ``max_excess`` above the minimum.

    Features are taken as they are and the intercept is free. Fails if a class is missing.
    The model comes as read back from a new folder: one fresh from the fit refers to the
    session, which Spark cannot send to tasks once a job in it has observed a table.
    """
    classes = {row["label"] for row in train.select("label").distinct().limit(3).collect()}
    if classes != {0.0, 1.0}:
        raise ValueError(f"labels must be 0 and 1, and both must occur; found {sorted(classes)}")
    for tolerance in (1e-7, 1e-10, 1e-13):
        model = LogisticRegression(regParam=reg, elasticNetParam=0.0, standardization=False, maxIter=2000, tol=tolerance).fit(train)
        folder = new_run_dir(train.sparkSession, "logistic_fit")
        model.write().save(folder)
        model = LogisticRegressionModel.load(folder)
        value, bound = objective_bounds(model, train, reg)
        if value - bound <= max_excess * bound:
            return model
    raise RuntimeError(f"the fit stopped at {value}, but only {bound} is proven to be the least possible")
