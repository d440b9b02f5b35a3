"""Hold-out metrics as one-row DataFrames, each computed in a single pass.

Counts and sums are global aggregates: Spark adds them up per partition and
merges the partial results, so nothing row-sized reaches the driver. Every
ratio is NULL on a zero denominator (``try_divide``), never an error or NaN.
A NULL label fails the job: averaging over fewer rows than were scored would
quietly change a metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _label(label: str) -> Column:
    return F.when(F.col(label).isNotNull(), F.col(label).cast("double")).otherwise(
        F.raise_error(F.lit("label is NULL")).cast("double")
    )


def wrong(label: str = "label", prediction: str = "prediction") -> Column:
    """True when the prediction differs from the label (SQL equality: 0.0 = -0.0)."""
    return F.col(prediction) != _label(label)


def squared_error(label: str = "label", prediction: str = "prediction") -> Column:
    d = F.col(prediction) - _label(label)
    return d * d


def classification_error(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """``n_test, n_wrong, test_error`` over all rows of ``scored``."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(wrong(label, prediction)).alias("n_wrong"),
    )
    return agg.select(
        F.col("n_test").cast("bigint").alias("n_test"),
        F.col("n_wrong").cast("bigint").alias("n_wrong"),
        F.try_divide(F.col("n_wrong").cast("double"), F.col("n_test")).alias("test_error"),
    )


def regression_error(
    scored: DataFrame,
    is_test: Column | None = None,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """``n_all, n_test, test_mse, sse_over_all_rows`` in one pass.

    ``scored`` holds every row of the dataset; ``is_test`` marks the held-out
    ones (all rows when omitted). ``sse_over_all_rows`` divides the test
    squared-error sum by the number of *all* rows, the figure some classic
    MLlib examples print as "MSE"; ``test_mse`` is the true mean.
    """
    is_test = F.lit(True) if is_test is None else is_test
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(is_test).alias("n_test"),
        F.sum(F.when(is_test, squared_error(label, prediction))).alias("sse"),
    )
    return agg.select(
        F.col("n_all").cast("bigint").alias("n_all"),
        F.col("n_test").cast("bigint").alias("n_test"),
        F.try_divide(F.col("sse"), F.col("n_test")).alias("test_mse"),
        F.try_divide(F.col("sse"), F.col("n_all")).alias("sse_over_all_rows"),
    )


def test_mse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n_test, test_mse`` over all rows of ``scored``."""
    return regression_error(scored, None, label, prediction).select(
        F.col("n_all").alias("n_test"), "test_mse"
    )
