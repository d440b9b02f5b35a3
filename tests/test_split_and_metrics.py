"""Hash split and hold-out metrics."""

import pytest
from pyspark.sql import functions as F

from kestrel.functions.split import hash_bucket, hash_split
from kestrel.operators import metrics


def test_split_depends_only_on_key(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "line_id")
    a = {r[0]: r[1] for r in df.repartition(1).select("line_id", hash_split("line_id")).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("line_id", hash_split("line_id")).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.65 < share < 0.75


def test_bucket_matches_md5_rule(spark):
    import hashlib

    rows = spark.createDataFrame([(1,), (123456789012,)], "k bigint").select("k", hash_bucket("k")).collect()
    for k, b in rows:
        h = int(hashlib.md5(f"12345:{k}".encode()).hexdigest()[:8], 16)
        assert b == h % 10000


def test_regression_metrics_by_hand(spark):
    # Ten rows; three held out with errors 1, 2 and 3.
    rows = [(float(i), float(i), False) for i in range(7)] + [
        (0.0, 1.0, True), (0.0, 2.0, True), (0.0, 3.0, True)
    ]
    df = spark.createDataFrame(rows, "label double, prediction double, test boolean")
    r = metrics.regression_error(df, F.col("test")).first()
    assert r["n_all"] == 10 and r["n_test"] == 3
    assert r["test_mse"] == pytest.approx(14 / 3)
    assert r["sse_over_all_rows"] == pytest.approx(1.4)


def test_empty_test_set_gives_null(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    r = metrics.classification_error(df).first()
    assert r["n_test"] == 0 and r["n_wrong"] == 0 and r["test_error"] is None
    r = metrics.test_mse(df).first()
    assert r["n_test"] == 0 and r["test_mse"] is None


def test_null_label_fails(spark):
    df = spark.createDataFrame([(None, 1.0)], "label double, prediction double")
    with pytest.raises(Exception):
        metrics.classification_error(df).collect()


def test_signed_zero_equals_zero(spark):
    df = spark.createDataFrame([(-0.0, 0.0), (1.0, 0.0)], "label double, prediction double")
    assert metrics.classification_error(df).first()["n_wrong"] == 1
