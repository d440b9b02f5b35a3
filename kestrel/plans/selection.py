"""Linear classification and model choice on the LIBSVM datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.split import hash_bucket
from kestrel.functions.vectors import to_array
from kestrel.operators.logistic import fit_logistic
from kestrel.operators.metrics import classification_error
from kestrel.operators.running import running_totals
from kestrel.operators.selection import Fit, select_regressor, selection_report
from kestrel.operators.trees import fit_forest_regressor, fit_gbt_regressor, fit_tree_regressor, save_model
from kestrel.plans.prepare import prepare_dataset
from kestrel.plans.supervised import fit_ridge
from kestrel.session import refuse_existing

N_FOLDS = 5
TRAIN_BUCKETS = 7000  # of the 10,000 hash buckets of the split

# A tree without splits predicts the mean of its training rows.
REGRESSORS: dict[str, Fit] = {
    "mean": lambda train: fit_tree_regressor(train, max_depth=0),
    "ridge": fit_ridge,
    "forest": fit_forest_regressor,
    "boosted": fit_gbt_regressor,
}


def regression_model_selection(
    spark: SparkSession,
    tables_dir: str,
    candidates: dict[str, Fit] | None = None,
    model_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Choose a model of shipping cost by five-fold cross-validation; its error on held-out rows.

    The chosen model is saved to ``model_dir``, by default a new folder.
    """
    if model_dir:
        refuse_existing(spark, model_dir, overwrite)
    prep = prepare_dataset(spark, tables_dir, "shipping", "regression_model_selection")
    fold = F.floor(hash_bucket("line_id") / (TRAIN_BUCKETS // N_FOLDS)).cast("int")
    chosen = select_regressor(
        prep.train.withColumn("fold", fold), candidates or REGRESSORS, model_dir or prep.run_dir + "/model", overwrite=overwrite
    )
    return selection_report(chosen, prep.test)


def _logistic(spark: SparkSession, tables_dir: str, model_dir: str | None = None, overwrite: bool = False):
    if model_dir:
        refuse_existing(spark, model_dir, overwrite)
    prep = prepare_dataset(spark, tables_dir, "quality", "logistic_classification")
    model = fit_logistic(prep.train)
    save_model(model, model_dir or prep.run_dir + "/model", overwrite)
    return prep, model


def logistic_classification(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Coefficients of the logistic model of quality (feature 0 is the intercept) and its test error.

    The model is saved to ``model_dir``, by default a new folder.
    """
    prep, model = _logistic(spark, tables_dir, model_dir, overwrite)
    error = classification_error(model.transform(prep.test)).first()["test_error"]
    values = [model.intercept, *model.coefficients.toArray().tolist()]
    return spark.createDataFrame([(i, float(v), error) for i, v in enumerate(values)], "feature int, coefficient double, test_error double")


def cutoff_table(scored: DataFrame, path: str) -> DataFrame:
    """What each cut-off of ``score`` selects among rows with a 0/1 ``label``.

    A row per distinct score: rows with at least that score, how many have label 1,
    precision and recall, and the area under the ROC curve, the same on all rows.
    """
    counts = scored.groupBy("score").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("hits"))
    table = running_totals(counts, [F.desc("score")], {"n_selected": "n", "n_hits": "hits"}, path)
    # A score's hits beat the misses of all lower scores, and tie with its own.
    misses, misses_above = F.col("n") - F.col("hits"), F.col("n_selected") - F.col("n_hits")
    ties_and_above = F.sum(F.col("hits") * (misses_above - misses / 2))
    total = table.agg(F.sum("hits").alias("hits"), F.sum(misses).alias("misses"), ties_and_above.alias("lost")).first()
    pairs = (total["hits"] or 0) * (total["misses"] or 0)
    auc = F.lit(1 - total["lost"] / pairs if pairs else None).cast("double")
    return table.select(
        "score",
        "n_selected",
        "n_hits",
        (F.col("n_hits") / F.col("n_selected")).alias("precision"),
        F.try_divide(F.col("n_hits").cast("double"), F.lit(total["hits"] or 0)).alias("recall"),
        auc.alias("auc"),
    )


def classifier_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each cut-off of the logistic quality score selects among held-out rows."""
    prep, model = _logistic(spark, tables_dir)
    scored = model.transform(prep.test).select("label", F.element_at(to_array("probability"), 2).alias("score"))
    return cutoff_table(scored, prep.run_dir + "/cutoffs")
