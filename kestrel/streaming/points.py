"""Streaming k-means over the point stream, with live predictions for test points.

Centres move with the data and forget old points: every slice of arrival time
(one day by default) first assigns that slice's test points to the nearest
current centre, then folds its training points into the centres with the
rule of MLlib's streaming k-means,

    weight' = weight * decay + m,   centre' = (centre * weight * decay + sum) / weight',

where ``m`` and ``sum`` are the count and the sum of the slice's points nearest
to the centre and ``decay = 0.5 ** (elapsed / half_life)``, with the time since the last
slice that had points. A slice that arrives in several batches counts as one: its points
are compared with the centres as they were when it began, and old points fade once. Points
of an earlier slice that arrive late count with the current one. Batch k-means seeds the
centres as soon as k training points have arrived; the points of earlier slices wait
in the written state and count with the slice in which that happens. A slice's counts and sums are one grouped
aggregate over that slice's points; the centres themselves are k rows.

The stream is deduplicated by ``line_id`` under a watermark on ``arrived_at``
(a resent copy repeats the whole row), malformed lines are left out (see the
point-line scan), and every micro-batch writes its predictions and the new
centres as folders named after the batch, replaced if the batch is retried, so
a restart never applies a batch twice.
"""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.clustering import fit_kmeans, nearest, ordered_centers
from kestrel.session import list_dir, new_run_dir, path_exists
from kestrel.sources.points import classify_points
from kestrel.sources.tables import read_table_stream

CENTER_SCHEMA = "cluster int, center array<double>, weight double, as_of timestamp"
# Also kept between batches: each centre as it was when the current slice began.
STATE_SCHEMA = CENTER_SCHEMA + ", start_center array<double>"
PREDICTION_SCHEMA = "line_id bigint, label double, cluster int, arrived_at timestamp"


def _committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    out = []
    for name in list_dir(spark, folder):
        if name.startswith(prefix) and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_centers(spark: SparkSession, state: str) -> DataFrame | None:
    versions = _committed(spark, state + "/centers", "batch=")
    if not versions:
        return None
    return spark.read.parquet(f"{state}/centers/batch={versions[-1]}").drop("start_center")


class StreamingKMeansState:
    """Fold micro-batches of points into decaying k-means centres."""

    def __init__(self, state: str, k: int = 4, slice_seconds: int = 86400, half_life_seconds: int = 86400 * 2, seed: int = 1):
        self.state = state
        self.k = k
        self.slice_seconds = slice_seconds
        self.half_life_seconds = half_life_seconds
        self.seed = seed

    def _load(self, spark: SparkSession, before: int):
        versions = [v for v in _committed(spark, self.state + "/centers", "batch=") if v < before]
        if not versions:
            return None, None, None, None
        kept = spark.read.schema(STATE_SCHEMA).parquet(f"{self.state}/centers/batch={versions[-1]}")
        rows = kept.withColumn("end", F.unix_seconds("as_of")).orderBy("cluster").collect()
        centers = [list(r["center"]) for r in rows]
        starts = [list(r["start_center"] or r["center"]) for r in rows]
        return centers, starts, [float(r["weight"]) for r in rows], rows[0]["end"]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, f"{self.state}/centers/batch={batch_id}/_SUCCESS"):
            return
        centers, starts, weights, end = self._load(spark, batch_id)
        if centers is None:
            waiting = [v for v in _committed(spark, self.state + "/waiting", "batch=") if v < batch_id]
            if waiting:
                batch = batch.unionByName(spark.read.parquet(f"{self.state}/waiting/batch={waiting[-1]}"))
        secs = F.unix_seconds("arrived_at")
        sliced = batch.withColumn(
            "slice", (F.floor(secs / self.slice_seconds) * self.slice_seconds).cast("bigint")
        ).persist()
        try:
            n_train = F.count_if(F.col("kind") == "train").alias("n")
            counts = sliced.groupBy("slice").agg(n_train).orderBy("slice").collect()
            if not counts:
                return
            slices = [r["slice"] for r in counts]
            open_slice = None if centers is None else end - self.slice_seconds
            if centers is None:
                so_far = accumulate(r["n"] for r in counts)
                slices = [s for s, n in zip(slices, so_far) if n >= self.k]
                if slices:
                    open_slice = slices[0]
                else:
                    sliced.drop("slice").write.mode("overwrite").parquet(f"{self.state}/waiting/batch={batch_id}")
            points = sliced
            if open_slice is not None:
                points = sliced.withColumn("slice", F.greatest("slice", F.lit(open_slice)))
                slices = sorted({max(s, open_slice) for s in slices})
            per_slice = []
            for s in slices:
                part = points.where(F.col("slice") == s)
                train = part.where(F.col("kind") == "train")
                if centers is None:
                    seed_rows = train.select(array_to_vector("x").alias("features"))
                    centers = ordered_centers(fit_kmeans(seed_rows, self.k, seed=self.seed))
                    starts, weights = centers, [0.0] * len(centers)
                elif s + self.slice_seconds > end:
                    decay = 0.5 ** ((s + self.slice_seconds - end) / self.half_life_seconds)
                    starts, weights = centers, [w * decay for w in weights]
                end = s + self.slice_seconds
                per_slice.append((s, starts))
                stats = (
                    train.select(nearest(F.col("x"), starts)["cluster"].alias("c"), "x")
                    .groupBy("c")
                    .agg(
                        F.count(F.lit(1)).alias("m"),
                        *[F.sum(F.get(F.col("x"), j)).alias(f"s{j}") for j in range(len(centers[0]))],
                    )
                    .collect()
                )
                by_cluster = {r["c"]: r for r in stats}
                new_centers, new_weights = [], []
                for i, (c, w) in enumerate(zip(centers, weights)):
                    r = by_cluster.get(i)
                    if r is None or r["m"] == 0:
                        new_centers.append(c)
                        new_weights.append(w)
                        continue
                    total = w + r["m"]
                    new_centers.append(
                        [(c[j] * w + r[f"s{j}"]) / total for j in range(len(c))]
                    )
                    new_weights.append(total)
                centers, weights = new_centers, new_weights
            tests = points.where(F.col("kind") == "test")
            if per_slice:
                assign = None
                for s, cs in per_slice:
                    cl = nearest(F.col("x"), cs)["cluster"]
                    assign = F.when(F.col("slice") == s, cl) if assign is None else assign.when(F.col("slice") == s, cl)
                preds = tests.select(
                    "line_id", "label", assign.alias("cluster"), "arrived_at"
                ).where(F.col("cluster").isNotNull())
            else:
                preds = spark.createDataFrame([], PREDICTION_SCHEMA)
            preds.write.mode("overwrite").parquet(f"{self.state}/predictions/batch={batch_id}")
            if centers is not None:
                as_of = datetime.fromtimestamp(end, tz=timezone.utc)
                spark.createDataFrame(
                    [(i, c, w, as_of, b) for i, (c, w, b) in enumerate(zip(centers, weights, starts))],
                    STATE_SCHEMA,
                ).coalesce(1).write.mode("overwrite").parquet(f"{self.state}/centers/batch={batch_id}")
        finally:
            sliced.unpersist()


def point_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Valid points of the point-line stream, one per ``line_id``."""
    lines = read_table_stream(spark, tables_dir, "point_lines", max_files)
    pts = classify_points(lines).where(F.col("kind").isNotNull())
    return (
        pts.withWatermark("arrived_at", "6 hours")
        .dropDuplicates(["line_id", "arrived_at"])
        .select("line_id", "arrived_at", "kind", "label", "x")
    )


def run_streaming_kmeans(
    spark: SparkSession, tables_dir: str, state: str, k: int = 4
) -> StreamingQuery:
    job = StreamingKMeansState(state, k=k)
    return (
        point_stream(spark, tables_dir)
        .writeStream.foreachBatch(job.process)
        .option("checkpointLocation", state + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def streaming_kmeans(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Latest streaming k-means centres of the point stream: ``cluster, center, weight, as_of``."""
    state = state_dir or new_run_dir(spark, "streaming_kmeans")
    run_streaming_kmeans(spark, tables_dir, state).awaitTermination()
    latest = latest_centers(spark, state)
    return latest if latest is not None else spark.createDataFrame([], CENTER_SCHEMA)


def stream_point_predictions(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Each test point of the stream with the nearest centre current at its arrival."""
    state = state_dir or new_run_dir(spark, "stream_point_predictions")
    run_streaming_kmeans(spark, tables_dir, state).awaitTermination()
    parts = [
        f"{state}/predictions/batch={b}" for b in _committed(spark, state + "/predictions", "batch=")
    ]
    if not parts:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return spark.read.parquet(*parts)
