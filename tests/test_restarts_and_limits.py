"""Wide and odd lines, resumed window jobs, and limits that must not pass silently."""

import pytest
from pyspark.errors import PySparkException

from kestrel.functions.vectors import dense_array
from kestrel.operators.graph import connected_components
from kestrel.plans.libsvm_jobs import libsvm_rejects, libsvm_scan
from kestrel.streaming import posts


def test_wide_and_odd_libsvm_lines(spark, scratch):
    wide = "1 " + " ".join(f"{i}:0.5" for i in range(1, 200_001))
    lines = [(1, "points/a.txt", 1, wide), (2, "points/a.txt", 2, "1 1:0.5\r"), (3, "points/a.txt", 3, "1 1:0.5\n")]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string").write.parquet(
        scratch + "/svm_lines.parquet"
    )
    valid = libsvm_scan(spark, scratch).collect()
    assert [(r.line_id, len(r.indices)) for r in valid] == [(1, 200_000)]
    assert {r.line_id for r in libsvm_rejects(spark, scratch).collect()} == {2, 3}


def test_entries_beyond_the_width_fail(spark):
    vector = dense_array("i", "v", 3).alias("x")
    zero_beyond = spark.createDataFrame([([1, 4], [0.5, 0.0])], "i array<int>, v array<double>")
    assert zero_beyond.select(vector).first().x == [0.5, 0.0, 0.0]
    with pytest.raises(PySparkException):
        spark.createDataFrame([([4], [2.0])], "i array<int>, v array<double>").select(vector).collect()


@pytest.mark.parametrize("job", [posts.hashtag_sentiment_windows, posts.popular_hashtags_sliding])
def test_second_run_without_new_posts_changes_nothing(spark, data_dir, scratch, job):
    first = sorted(map(tuple, job(spark, f"{data_dir}/sf0.001", state_dir=scratch + "/state").collect()))
    again = sorted(map(tuple, job(spark, f"{data_dir}/sf0.001", state_dir=scratch + "/state").collect()))
    assert first == again


def test_unfinished_components_fail(spark, scratch):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    accounts = spark.range(41).withColumnRenamed("id", "account_id")
    with pytest.raises(RuntimeError):
        connected_components(accounts, path, scratch + "/state", max_rounds=1)
    resumed = connected_components(accounts, path, scratch + "/state")
    assert {r.component for r in resumed.collect()} == {0}
