"""K-means jobs over the LIBSVM points dataset and the point-line stream table."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.vectors import to_array
from kestrel.operators.clustering import (
    centers_frame,
    centers_long,
    fit_kmeans,
    nearest,
    ordered_centers,
    wssse,
)
from kestrel.plans.prepare import prepare_dataset
from kestrel.session import materialize, new_run_dir
from kestrel.sources.points import classify_points
from kestrel.sources.tables import read_table

POINT_DIMS = 3


def _points(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """All valid rows of the LIBSVM points dataset as ``line_id, x, features``."""
    prep = prepare_dataset(spark, tables_dir, "points", job, width=POINT_DIMS)
    return prep.rows.select("line_id", to_array("features").alias("x"), "features")


def _kmeans_points(spark: SparkSession, tables_dir: str, job: str, k: int = 2):
    rows = _points(spark, tables_dir, job)
    model = fit_kmeans(rows, k=k, seed=1, max_iter=20, tol=1e-4)
    return rows, ordered_centers(model)


def kmeans_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-cluster k-means of the points dataset: centres and total squared error."""
    rows, centers = _kmeans_points(spark, tables_dir, "kmeans_clustering")
    return centers_long(spark, centers, wssse(rows, F.col("x"), centers))


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k-means centres of the points dataset with the number of points each holds."""
    rows, centers = _kmeans_points(spark, tables_dir, "cluster_centers")
    counts = (
        rows.select(nearest(F.col("x"), centers)["cluster"].alias("cluster"))
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n_points"))
    )
    return (
        centers_frame(spark, centers)
        .join(counts, "cluster", "left")
        .select("cluster", "center", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"))
    )


def cluster_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each points row with its nearest k-means centre and squared distance."""
    rows, centers = _kmeans_points(spark, tables_dir, "cluster_assign")
    n = nearest(F.col("x"), centers)
    return rows.select("line_id", n["cluster"].alias("cluster"), n["sq_distance"].alias("sq_distance"))


def kmeans_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared error and non-empty clusters of k-means for k = 2..8, to choose k.

    The seven fits run one after another; their costs come from one pass over
    the rows that assigns every row under all seven sets of centres.
    """
    rows = _points(spark, tables_dir, "kmeans_k_sweep")
    ks = list(range(2, 9))
    fits = {k: ordered_centers(fit_kmeans(rows, k=k, seed=1, max_iter=20, tol=1e-4)) for k in ks}
    assigned = rows.select(*[nearest(F.col("x"), fits[k]).alias(f"n{k}") for k in ks])
    agg = assigned.agg(
        *[F.sum(f"n{k}.sq_distance").alias(f"w{k}") for k in ks],
        *[F.size(F.collect_set(f"n{k}.cluster")).alias(f"c{k}") for k in ks],
    )
    stack = ", ".join(f"{k}, w{k}, c{k}" for k in ks)
    return agg.selectExpr(f"stack({len(ks)}, {stack}) AS (k, wssse, n_nonempty)").select(
        F.col("k").cast("int"), "wssse", F.col("n_nonempty").cast("int")
    )


# ----------------------------------------------------------- point lines ----


def scan_point_lines(spark: SparkSession, tables_dir: str, out_dir: str):
    """Parse point lines; write valid points and the malformed-line quarantine.

    Returns scans of ``out_dir/points`` and ``out_dir/malformed``. One row is
    kept per ``line_id`` (resent copies are identical).
    """
    c = classify_points(read_table(spark, tables_dir, "point_lines"))
    c = c.dropDuplicates(["line_id"]).persist()
    try:
        points = materialize(
            c.where(F.col("kind").isNotNull()).select("line_id", "arrived_at", "kind", "label", "x"),
            out_dir + "/points",
        )
        bad = materialize(
            c.where(F.col("kind").isNull()).select("line_id", "arrived_at", "line"),
            out_dir + "/malformed",
        )
    finally:
        c.unpersist()
    return points, bad


def point_lines_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and labelled test points of the point stream, one per line id."""
    points, _ = scan_point_lines(spark, tables_dir, new_run_dir(spark, "point_lines_scan"))
    return points


def point_kmeans_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-cluster k-means over all training points of the point stream."""
    points, _ = scan_point_lines(spark, tables_dir, new_run_dir(spark, "point_kmeans_batch"))
    train = points.where(F.col("kind") == "train").select(
        "x", array_to_vector("x").alias("features")
    )
    centers = ordered_centers(fit_kmeans(train, k=4, seed=1, max_iter=20, tol=1e-4))
    return centers_long(spark, centers, wssse(train, F.col("x"), centers))


# --------------------------------------------------------------- checks ----

_NUM = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_BR = rf"\[[ \t]*{_NUM}[ \t]*,[ \t]*{_NUM}[ \t]*,[ \t]*{_NUM}[ \t]*\]"

# DuckDB: valid point lines, one row per line_id.
POINT_LINES_SCAN_SQL = rf"""
WITH l AS (
  SELECT DISTINCT line_id, arrived_at, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS b
  FROM point_lines
), p AS (
  SELECT line_id, arrived_at,
    CASE WHEN regexp_full_match(b, '{_BR}') THEN 'train'
         WHEN regexp_full_match(b, '\([ \t]*{_NUM}[ \t]*\)[ \t]*,[ \t]*{_BR}') THEN 'test' END AS kind,
    b
  FROM l
), v AS (
  SELECT line_id, arrived_at, kind,
    CASE WHEN kind = 'test' THEN regexp_extract(b, '^\([ \t]*{_NUM}', 1)::DOUBLE END AS label,
    [regexp_extract(b, '{_BR}$', 1)::DOUBLE, regexp_extract(b, '{_BR}$', 2)::DOUBLE,
     regexp_extract(b, '{_BR}$', 3)::DOUBLE] AS x
  FROM p WHERE kind IS NOT NULL
)
SELECT * FROM v
WHERE NOT isinf(x[1]) AND NOT isinf(x[2]) AND NOT isinf(x[3])
  AND (label IS NULL OR NOT isinf(label))
"""
