"""Streaming jobs resume from their state and end with the batch answer."""

import datetime as dt

from pyspark.sql import functions as F
from kestrel.streaming.posts import posts_ingest_stream
from kestrel.streaming.ratings import ratings_upsert_stream


def _write_part(df, folder, name, i):
    """Add one file to the table folder, as a new arrival of the stream."""
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_sliding_tags_across_restart_equal_batch_answer(spark, scratch):
    from kestrel.streaming.posts import popular_hashtags_sliding, sliding_tag_counts, top_tags

    t = dt.datetime(2026, 3, 1)
    schema = (
        "post_id bigint, account_id bigint, created_at timestamp, received_at timestamp, "
        "lang string, body string"
    )

    def post(i, minutes, tags, late=False):
        created = t + dt.timedelta(minutes=minutes)
        received = created + dt.timedelta(minutes=30 if late else 1)
        return (i, 7, created, received, "en", " ".join(f"#{x}" for x in tags) + " text")

    # Made-up posts over three hours; one arrives late and one is redelivered.
    first = [post(i, i * 7, ["a", "b"] if i % 2 else ["a"]) for i in range(12)]
    second = [post(100 + i, 90 + i * 5, ["c", "a"]) for i in range(12)]
    second += [post(200, 150, ["z"], late=True), first[3]]
    second.sort(key=lambda r: r[3])
    tables, state = scratch + "/tables", scratch + "/state"
    folder = f"{tables}/posts.parquet"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(folder)
    popular_hashtags_sliding(spark, tables, state)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(folder)
    got = popular_hashtags_sliding(spark, tables, state)
    every = spark.createDataFrame(first + second, schema)
    on_time = every.where(F.col("received_at") <= F.col("created_at") + F.expr("INTERVAL 10 MINUTES"))
    want = top_tags(sliding_tag_counts(on_time.dropDuplicates(["post_id"]))).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.where(F.col("tag") == "z").count() == 0
