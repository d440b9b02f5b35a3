"""K-means fitting, nearest-centre assignment and within-cluster squared error.

Fitting is Spark ML's k-means (k-means|| seeding, then Lloyd iterations whose
per-cluster sums are aggregated across tasks). Everything after the fit works
on the k centres as literals inside column expressions: assigning a row to its
nearest centre is a projection with no join and no shuffle, and the squared
error is a global sum. Centres are model-sized (k x d), never data-sized.

Cluster ids from Spark are arbitrary, so centres are renumbered by their
lexicographic order; ties in distance go to the lower number.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.vectors import squared_distance


def fit_kmeans(
    df: DataFrame,
    k: int,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    features_col: str = "features",
) -> KMeansModel:
    """Euclidean k-means on the vectors of ``features_col``."""
    return KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=features_col
    ).fit(df)


def ordered_centers(model: KMeansModel) -> list[list[float]]:
    """The model's centres as lists, in lexicographic order."""
    return sorted([float(v) for v in c] for c in model.clusterCenters())


def distances(x: Column, centers: list[list[float]]) -> Column:
    """``array<double>`` of squared distances from ``x`` to each centre."""
    return F.array(
        *[squared_distance(x, F.array(*[F.lit(float(v)) for v in c])) for c in centers]
    )


def nearest(x: Column, centers: list[list[float]]) -> Column:
    """``struct(cluster int, sq_distance double)``: the nearest centre, ties to the lower id."""
    d = distances(x, centers)
    best = F.array_min(d)
    return F.struct(
        (F.array_position(d, best) - 1).cast("int").alias("cluster"),
        best.alias("sq_distance"),
    )


def centers_frame(spark: SparkSession, centers: list[list[float]]) -> DataFrame:
    """One row per centre: ``cluster int, center array<double>``."""
    return spark.createDataFrame(
        [(i, c) for i, c in enumerate(centers)], "cluster int, center array<double>"
    )


def wssse(df: DataFrame, x: Column, centers: list[list[float]]) -> float | None:
    """Sum over rows of the squared distance to the nearest centre."""
    return df.agg(F.sum(F.array_min(distances(x, centers)))).first()[0]


def centers_long(
    spark: SparkSession, centers: list[list[float]], cost: float | None
) -> DataFrame:
    """``cluster, dim, center, wssse``: one row per centre coordinate."""
    rows = [
        (i, j, float(v), cost)
        for i, c in enumerate(centers)
        for j, v in enumerate(c)
    ]
    return spark.createDataFrame(rows, "cluster int, dim int, center double, wssse double")


def segment_rows(table: DataFrame, feature_cols: list[str], k: int, seed: int = 1, max_iter: int = 100) -> DataFrame:
    """``table`` with ``segment``, one of ``k`` groups of rows with similar counts in ``feature_cols``.

    A count c enters as ln(1 + c), centred and divided by the standard deviation over all
    rows. Rows of equal counts are one weighted point, so they always share a segment.
    Segments are numbered from 0 by the order of their centres.
    """
    logs = {c: F.log1p(F.col(c).cast("double")) for c in feature_cols}
    stats = table.agg(*[F.avg(v).alias(f"mean_{c}") for c, v in logs.items()], *[F.stddev_pop(v).alias(f"std_{c}") for c, v in logs.items()]).first()
    scaled = [(v - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"std_{c}"]) if stats[f"std_{c}"] else F.lit(0.0) for c, v in logs.items()]
    point = F.array(*scaled)
    points = table.groupBy(*feature_cols).agg(F.count("*").cast("double").alias("weight"))
    points = points.select("weight", array_to_vector(point).alias("features")).persist()
    few = points.select("features").distinct().limit(k + 1).collect()
    centers = sorted(row[0].toArray().tolist() for row in few) if len(few) <= k else []
    # Seeding may leave a group empty when there are few distinct points; other seeds then fill it.
    for attempt in range(20):
        if len(centers) >= min(k, len(few)):
            break
        model = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, tol=1e-6, weightCol="weight").fit(points)
        held = nearest(vector_to_array("features"), ordered_centers(model))["cluster"]
        used = sorted(row[0] for row in points.select(held).distinct().collect())
        if len(used) > len(centers):
            centers = [ordered_centers(model)[i] for i in used]
    points.unpersist()
    segment = nearest(point, centers)["cluster"] if centers else F.lit(None).cast("int")
    return table.withColumn("segment", segment)
