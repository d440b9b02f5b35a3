"""Keyed upserts of the ratings stream into the current-ratings table.

A rating replaces the stored one of its user and movie only if it is newer (larger
``ts``, or equal ``ts`` and a larger rating), and event counts add up. Both can be merged
in any order, so each micro-batch is reduced by itself and added to a
:class:`~kestrel.streaming.keyed_table.KeyedTable`; Structured Streaming's checkpoint
makes sure that no batch is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.plans.ratings import CURRENT_COLUMNS, valid_rating
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table_stream
from kestrel.streaming.keyed_table import KeyedTable


def merge_ratings(rows: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) of valid ratings that count ``n_events`` events each."""
    latest = F.max(F.struct("ts", "rating")).alias("latest")
    merged = rows.groupBy("user_id", "movie_id").agg(latest, F.sum("n_events").alias("n_events"))
    return merged.select("user_id", "movie_id", "latest.rating", "latest.ts", "n_events")


def ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, merge_ratings)


def upsert_ratings(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start merging the ratings stream into ``table``."""
    stream = read_table_stream(spark, tables_dir, "ratings", max_files_per_trigger)
    events = stream.where(valid_rating()).withColumn("n_events", F.lit(1).cast("long")).select(*CURRENT_COLUMNS)
    return (
        events.writeStream.foreachBatch(lambda batch, batch_id: ratings_table(spark, table).add(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ratings_upsert_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Keep the current-ratings table up to date from the ratings stream; return it.

    Pass the same ``state_dir`` to resume after a stop.
    """
    state = state_dir or new_run_dir(spark, "ratings_upsert_stream")
    upsert_ratings(spark, tables_dir, state + "/table", state + "/checkpoint").awaitTermination()
    current = ratings_table(spark, state + "/table").read()
    if current is None:
        return spark.createDataFrame(
            [], "user_id bigint, movie_id bigint, rating double, ts bigint, n_events bigint"
        )
    return current
