"""Streaming k-means on a small made-up point stream, across a restart."""

import datetime as dt
import random

from pyspark.sql import functions as F

from kestrel.streaming.points import stream_point_predictions, streaming_kmeans

CENTRES = [(0.0, 0.0, 0.0), (10.0, 0.0, 0.0), (0.0, 10.0, 0.0), (0.0, 0.0, 10.0)]


def _lines(day, n, rnd, start_id):
    # Made-up stream lines around four fixed centres: training points, every
    # fifth line a labelled test point, and one malformed line.
    t0 = dt.datetime(2026, 3, 1) + dt.timedelta(days=day)
    rows = []
    for i in range(n):
        g = i % 4
        x = [round(v + rnd.gauss(0, 0.3), 4) for v in CENTRES[g]]
        if i % 5:
            line = f"[{x[0]}, {x[1]}, {x[2]}]"
        else:
            line = f"({g}), [{x[0]},{x[1]},{x[2]}]"
        rows.append((start_id + i, t0 + dt.timedelta(minutes=i), line))
    rows.append((start_id + n, t0, "[1, 2"))
    return rows


def test_centres_follow_the_stream_and_resume(spark, scratch):
    rnd = random.Random(1)
    schema = "line_id bigint, arrived_at timestamp, line string"
    tables, state = scratch + "/tables", scratch + "/state"
    folder = f"{tables}/point_lines.parquet"
    spark.createDataFrame(_lines(0, 200, rnd, 0), schema).coalesce(1).write.parquet(folder)
    assert streaming_kmeans(spark, tables, state).count() == 4
    more = _lines(1, 200, rnd, 1000)
    # the second file also resends three lines of itself
    spark.createDataFrame(more + more[:3], schema).coalesce(1).write.mode("append").parquet(folder)
    found = [r["center"] for r in streaming_kmeans(spark, tables, state).collect()]
    for c in CENTRES:
        nearest = min(sum((a - b) ** 2 for a, b in zip(c, f)) for f in found)
        assert nearest < 0.25
    preds = stream_point_predictions(spark, tables, scratch + "/state2")
    tests = 2 * len([i for i in range(200) if i % 5 == 0])
    assert preds.count() == tests
    assert preds.select("line_id").distinct().count() == tests
    # every test point of a group lands in the same cluster
    groups = preds.groupBy("label").agg(F.countDistinct("cluster").alias("n")).collect()
    assert all(r["n"] == 1 for r in groups)
