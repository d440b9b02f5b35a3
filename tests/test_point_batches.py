"""Streaming k-means on a made-up stream, cut into batches in different ways."""

import datetime as dt
import random

import pytest

from kestrel.streaming.points import StreamingKMeansState, latest_centers

SCHEMA = "line_id bigint, arrived_at timestamp, kind string, label double, x array<double>"


def day(number, rnd, n=40):
    start = dt.datetime(2026, 3, 1 + number)
    return [
        (number * 1000 + i, start + dt.timedelta(minutes=i), "test" if i % 5 == 4 else "train", 0.0, [10.0 * (i % 2) + rnd.random()])
        for i in range(n)
    ]


def run(spark, state, batches):
    job = StreamingKMeansState(state, k=2)
    for i, rows in enumerate(batches):
        job.process(spark.createDataFrame(rows, SCHEMA), i)
    found = spark.read.parquet(*(f"{state}/predictions/batch={i}" for i in range(len(batches))))
    centers = {r["cluster"]: (r["center"][0], r["weight"], r["as_of"]) for r in latest_centers(spark, state).collect()}
    return centers, {r["line_id"]: r["cluster"] for r in found.collect()}


def test_cuts_within_a_day_change_nothing(spark, scratch):
    rnd = random.Random(4)
    first, later = day(0, rnd), day(3, rnd)
    whole, one = run(spark, scratch + "/one", [first, later])
    parts, four = run(spark, scratch + "/four", [first] + [later[i : i + 10] for i in range(0, 40, 10)])
    assert one == four and len(one) == 16
    for cluster, (center, weight, as_of) in whole.items():
        assert parts[cluster] == (pytest.approx(center), pytest.approx(weight), as_of)
    # 16 training points a cluster and day; the first day's have faded for three days.
    assert [w for _, w, _ in whole.values()] == pytest.approx([16 * 0.5**1.5 + 16] * 2)


def test_late_points_count_with_the_current_day(spark, scratch):
    rnd = random.Random(5)
    centers, found = run(spark, scratch, [day(0, rnd), day(2, rnd), day(1, rnd)])
    assert [w for _, w, _ in centers.values()] == pytest.approx([16 * 0.5 + 32] * 2)
    assert len(found) == 24
