"""Streaming jobs over the post stream: ingest, hashtag sentiment, trending tags.

Posts arrive in ``received_at`` order. A post that arrives more than ten
minutes after its ``created_at`` is late; the windowed jobs leave late posts
out and use a ten-minute watermark on ``created_at``, so their state is
bounded: a window's counts are emitted once, when the watermark passes its
end, and its state is then dropped.

A finite input never moves the watermark past its last windows. After a run
over all available input, :func:`open_windows_cutoff` gives the last
watermark, and the still-open windows are computed from the same
transformation in batch mode and added to the emitted ones. A later run that
resumes from the same checkpoint emits those windows itself once they close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.text import hashtags
from kestrel.operators.sentiment import post_scores
from kestrel.plans.posts import FIRST_COPIES_SQL, POST_COLUMNS, POST_SENTIMENT_SQL, first_copies
from kestrel.session import list_dir, new_run_dir, path_exists
from kestrel.sources.tables import read_table, read_table_stream
from kestrel.streaming.keyed_table import KeyedTable

LATE_AFTER = "10 minutes"
WATERMARK = "10 minutes"


def on_time(posts: DataFrame) -> DataFrame:
    """Posts received within ten minutes of their creation."""
    return posts.where(F.col("received_at") <= F.col("created_at") + F.expr(f"INTERVAL {LATE_AFTER}"))
LONGEST_WINDOW_US = 3_600_000_000


def _stream_posts(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    """On-time posts of the stream, one copy per post, with a watermark."""
    posts = on_time(read_table_stream(spark, tables_dir, "posts", max_files))
    return posts.withWatermark("created_at", WATERMARK).dropDuplicates(["post_id", "created_at"])


def _open_posts(spark: SparkSession, tables_dir: str, closed_until: int | None) -> DataFrame:
    """Posts of the whole table that may lie in windows still open: the earliest copy, if on time."""
    posts = read_table(spark, tables_dir, "posts")
    if closed_until is not None:
        posts = posts.where(F.unix_micros("created_at") >= closed_until - LONGEST_WINDOW_US)
    return on_time(first_copies(posts))


def _closed_until(closed: DataFrame | None) -> int | None:
    """End of the last window written, in microseconds; every window up to it has been written."""
    return None if closed is None else closed.agg(F.max(F.unix_micros("window_end"))).first()[0]


def _still_open(windows: DataFrame, closed_until: int | None) -> DataFrame:
    """Windows that the stream has not written yet, whether or not this run read any new post."""
    return windows if closed_until is None else windows.where(F.unix_micros("window_end") > closed_until)


# ------------------------------------------------------------- ingest ----


def posts_table(spark: SparkSession, path: str) -> KeyedTable:
    """The ingested posts: the earliest copy of each, whichever batch brought it."""
    return KeyedTable(spark, path, first_copies)


def ingest_posts(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting the post stream into ``table`` (one row per post)."""
    stream = read_table_stream(spark, tables_dir, "posts", max_files_per_trigger).select(*POST_COLUMNS)
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: posts_table(spark, table).add(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def posts_ingest_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest the post stream into a table with one row per post; return the table.

    Pass the same ``state_dir`` to resume a stopped ingest.
    """
    state = state_dir or new_run_dir(spark, "posts_ingest_stream")
    ingest_posts(spark, tables_dir, state + "/table", state + "/checkpoint").awaitTermination()
    posts = posts_table(spark, state + "/table").read()
    return first_copies(read_table(spark, tables_dir, "posts").select(*POST_COLUMNS).where("false")) if posts is None else posts


# ------------------------------------------------- hashtag sentiment ----


def tagged_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``post_id, created_at, tag, score``: one row per distinct hashtag of a post."""
    with_tags = posts.select(
        "post_id", "account_id", "created_at", "body", hashtags(F.col("body")).alias("tags")
    )
    scored = post_scores(with_tags, lexicon, keys=["post_id", "created_at", "tags"])
    return scored.select("post_id", "created_at", F.explode("tags").alias("tag"), "score")


def hourly_tag_sentiment(tagged: DataFrame) -> DataFrame:
    """Per (hour window, tag): posts, total and mean sentiment."""
    return (
        tagged.groupBy(F.window("created_at", "1 hour").alias("w"), "tag")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("score").alias("total_score"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "tag",
            F.col("n_posts").cast("bigint"),
            F.col("total_score").cast("bigint"),
            (F.col("total_score") / F.col("n_posts")).alias("mean_score"),
        )
    )


def hashtag_sentiment_windows(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Per hashtag and hour of the post stream: posts, total and mean sentiment."""
    state = state_dir or new_run_dir(spark, "hashtag_sentiment_windows")
    lexicon = read_table(spark, tables_dir, "lexicon")
    stream = hourly_tag_sentiment(tagged_scores(_stream_posts(spark, tables_dir, None), lexicon))
    query = (
        stream.writeStream.format("parquet")
        .option("path", state + "/windows")
        .option("checkpointLocation", state + "/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    closed = spark.read.schema(stream.schema).parquet(state + "/windows")
    until = _closed_until(closed)
    windows = hourly_tag_sentiment(tagged_scores(_open_posts(spark, tables_dir, until), lexicon))
    still_open = _still_open(windows, until)
    return closed.unionByName(still_open).drop("window_end")


# ----------------------------------------------------- trending tags ----


def sliding_tag_counts(posts: DataFrame) -> DataFrame:
    """Per (one-hour window sliding every ten minutes, tag): number of posts."""
    tags = posts.select("created_at", F.explode(hashtags(F.col("body"))).alias("tag"))
    return (
        tags.groupBy(F.window("created_at", "1 hour", "10 minutes").alias("w"), "tag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "tag",
            F.col("n_posts").cast("bigint"),
        )
    )


def top_tags(counts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` tags of every window: most posts first, then tag name."""
    w = Window.partitionBy("window_start").orderBy(F.col("n_posts").desc(), F.col("tag").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("window_start", "window_end", "rank", "tag", "n_posts")
    )


def popular_hashtags_sliding(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """The ten most used hashtags of every sliding one-hour window of the post stream.

    The stream emits each window's tag counts once the window closes; every
    micro-batch then ranks the windows it closed (a closed window's counts all
    arrive in the same batch) and appends their top ten to the result table.
    """
    state = state_dir or new_run_dir(spark, "popular_hashtags_sliding")
    table = state + "/top"

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        top_tags(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    counts = sliding_tag_counts(_stream_posts(spark, tables_dir, None))
    query = (
        counts.writeStream.foreachBatch(rank_batch)
        .option("checkpointLocation", state + "/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    parts = [
        f"{table}/{n}" for n in list_dir(spark, table) if path_exists(spark, f"{table}/{n}/_SUCCESS")
    ]
    closed = spark.read.parquet(*parts) if parts else None
    until = _closed_until(closed)
    still_open = top_tags(_still_open(sliding_tag_counts(_open_posts(spark, tables_dir, until)), until))
    result = still_open if closed is None else closed.select(*still_open.columns).unionByName(still_open)
    return result.select("window_start", "rank", "tag", "n_posts")


# --------------------------------------------------------------- checks ----


# DuckDB: the distinct hashtags of each on-time post (earliest copy).
_TAGGED_POSTS_SQL = rf"""
SELECT post_id, created_at,
  list_distinct(list_filter(list_transform(
    list_filter(string_split_regex(coalesce(body, ''), '\s+'), lambda x: x <> ''),
    lambda t: CASE WHEN regexp_matches(t, '^#[\p{{L}}\p{{Nd}}]')
                   THEN regexp_replace(lower(substr(t, 2)), '[^\p{{L}}\p{{Nd}}]+$', '') END),
    lambda x: x IS NOT NULL AND x <> '')) AS tags
FROM ({FIRST_COPIES_SQL}) p
WHERE received_at <= created_at + INTERVAL 10 MINUTE
"""

HASHTAG_SENTIMENT_WINDOWS_SQL = f"""
WITH t AS ({_TAGGED_POSTS_SQL}),
s AS ({POST_SENTIMENT_SQL}),
x AS (SELECT t.created_at, unnest(t.tags) AS tag, s.score FROM t JOIN s ON s.post_id = t.post_id)
SELECT date_trunc('hour', created_at) AS window_start, tag,
  count(*)::BIGINT AS n_posts, sum(score)::BIGINT AS total_score,
  sum(score)::DOUBLE / count(*) AS mean_score
FROM x GROUP BY ALL
"""

POPULAR_HASHTAGS_SLIDING_SQL = f"""
WITH t AS ({_TAGGED_POSTS_SQL}),
x AS (SELECT created_at, unnest(tags) AS tag FROM t),
b AS (SELECT tag, (floor(epoch(created_at) / 600) * 600)::BIGINT AS last_start FROM x),
w AS (SELECT tag, unnest(generate_series(last_start - 3000, last_start, 600)) AS start FROM b),
c AS (SELECT make_timestamptz(start * 1000000) AS window_start, tag, count(*)::BIGINT AS n_posts
      FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_posts DESC, tag) AS rank FROM c)
SELECT window_start, rank::INTEGER AS rank, tag, n_posts FROM r WHERE rank <= 10
"""
