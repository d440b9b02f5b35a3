"""Keyed tables fed by batches, isotonic pooling and sparse vectors."""

import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from kestrel.functions.vectors import write_sparse_vectors
from kestrel.plans.supervised import fit_isotonic
from kestrel.streaming.keyed_table import KeyedTable


def test_batches_repeats_and_restarts(spark, scratch):
    rng = random.Random(1)
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    open_table = lambda: KeyedTable(spark, scratch + "/t", total, runs_at_once=3)
    assert open_table().read() is None
    want, batches = {}, [[(rng.randrange(9), rng.randrange(5)) for _ in range(6)] for _ in range(11)]
    for i, batch in enumerate(batches):
        rows = spark.createDataFrame(batch, "k long, n long")
        open_table().add(rows, i)
        if i % 4 == 0:
            open_table().add(rows, i)  # delivered again after a crash
        for k, n in batch:
            want[k] = want.get(k, 0) + n
        assert {r["k"]: r["n"] for r in open_table().read().collect()} == want
        assert len(open_table().runs()) <= 2 * 3
    # A row is rewritten once per level, not once per batch.
    assert [(r.first, r.last) for r in open_table().runs()] == [(0, 8), (9, 9), (10, 10)]


def test_pooled_isotonic_fit_is_unchanged(spark):
    rng = random.Random(3)
    rows = [(Vectors.dense(x := rng.randrange(20) / 10), x + rng.gauss(0, 0.5)) for _ in range(400)]
    train = spark.createDataFrame(rows, ["features", "label"])
    at = train.select("features").distinct()
    fits = [{r["features"][0]: r["prediction"] for r in m.transform(at).collect()}
            for m in (fit_isotonic(train), IsotonicRegression(isotonic=True).fit(train))]
    assert fits[0] == pytest.approx(fits[1])


def test_sparse_vectors_are_not_widened(spark, scratch):
    rows = spark.createDataFrame([(1, [(5_000_000, 2.0), (3, 1.0)]), (2, [])], "id long, features array<struct<index: long, value: double>>")
    got = {r["id"]: r["features"] for r in write_sparse_vectors(rows, 9_000_000, scratch + "/v").collect()}
    assert got == {1: Vectors.sparse(9_000_000, {3: 1.0, 5_000_000: 2.0}), 2: Vectors.sparse(9_000_000, {})}
