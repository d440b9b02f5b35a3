"""Streaming k-means on a made-up stream that starts with few points."""

import datetime as dt

from kestrel.streaming.points import StreamingKMeansState, latest_centers


def test_points_before_the_first_centres_are_not_lost(spark, scratch):
    schema = "line_id bigint, arrived_at timestamp, kind string, label double, x array<double>"
    row = lambda i, day, kind, x: (i, dt.datetime(2026, 3, 1 + day), kind, 1.0, [x])
    batches = [
        [row(0, 0, "train", 0.0), row(1, 0, "test", 0.1)],
        [row(2, 1, "test", 9.9)],
        [row(3, 2, "train", 10.0), row(4, 2, "test", 0.2), row(5, 3, "train", 10.0), row(6, 3, "test", 9.8)],
    ]
    job = StreamingKMeansState(scratch, k=2)
    for i, rows in enumerate(batches):
        job.process(spark.createDataFrame(rows, schema), i)
    found = spark.read.parquet(*(f"{scratch}/predictions/batch={i}" for i in range(3))).collect()
    cluster = {r["line_id"]: r["cluster"] for r in found}
    assert len(found) == 4 and cluster[1] == cluster[4] != cluster[2] == cluster[6]
    assert sorted(r["center"] for r in latest_centers(spark, scratch).collect()) == [[0.0], [10.0]]
