"""Choosing a regression model by cross-validation.

A candidate is a function that fits training rows (``features``, ``label``) and returns a
Spark ML model. Each fold is scored by the candidate fitted on the other folds, so every
training row is scored once by a model that hasn't seen it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.metrics import squared_error, test_mse
from kestrel.operators.trees import save_model
from kestrel.session import refuse_existing

Fit = Callable[[DataFrame], Model]


@dataclass
class Selection:
    """``errors``: each candidate's cross-validated mean squared error. ``model``: the best, fitted on all rows."""

    errors: dict[str, float]
    best: str
    model: Model


def cross_validated_errors(train: DataFrame, candidates: dict[str, Fit], fold_col: str = "fold", at_once: int = 4) -> dict[str, float]:
    """Mean squared error of each candidate over all rows of ``train``, scored fold by fold.

    ``at_once`` fits run side by side, so that small steps of one fit leave no core idle.
    """
    folds = sorted(row[0] for row in train.select(fold_col).distinct().collect())
    if len(folds) < 2:
        raise ValueError(f"cross-validation needs rows in at least two folds; found {len(folds)}")

    def score(task: tuple[str, int]) -> tuple[str, float, int]:
        name, fold = task
        model = candidates[name](train.where(F.col(fold_col) != fold))
        scored = model.transform(train.where(F.col(fold_col) == fold))
        return name, *scored.agg(F.sum(squared_error()), F.count("*")).first()

    tasks = [(name, fold) for name in candidates for fold in folds]
    with ThreadPool(at_once) as pool:
        scores = pool.map(inheritable_thread_target(train.sparkSession)(score), tasks, chunksize=1)
    parts = {name: [s[1:] for s in scores if s[0] == name] for name in candidates}
    return {name: sum(sse for sse, _ in part) / sum(n for _, n in part) for name, part in parts.items()}


def select_regressor(
    train: DataFrame, candidates: dict[str, Fit], model_dir: str, fold_col: str = "fold", overwrite: bool = False, at_once: int = 4
) -> Selection:
    """Cross-validate ``candidates``, refit the best on all of ``train`` and save it to ``model_dir``.

    Of equally good candidates the first by name wins. An existing folder is refused
    before any fit, unless ``overwrite`` is set.
    """
    refuse_existing(train.sparkSession, model_dir, overwrite)
    errors = cross_validated_errors(train, candidates, fold_col, at_once)
    best = min(errors, key=lambda name: (errors[name], name))
    model = candidates[best](train)
    save_model(model, model_dir, overwrite)
    return Selection(errors, best, model)


def selection_report(selection: Selection, test: DataFrame) -> DataFrame:
    """``model, cv_mse, is_best, test_mse``: a row per candidate; only the best has a test error."""
    spark = test.sparkSession
    error = test_mse(selection.model.transform(test)).first()["test_mse"]
    rows = [(name, mse, name == selection.best, error if name == selection.best else None) for name, mse in selection.errors.items()]
    return spark.createDataFrame(rows, "model string, cv_mse double, is_best boolean, test_mse double")
