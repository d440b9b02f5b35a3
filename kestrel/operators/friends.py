"""Friend suggestions: accounts that share the most friends with an account.

Everyone who shares friend m with u is two steps away by way of m, so shared friends are
counted by joining the friendships with themselves on m. Accounts with very many friends
are dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.pairing import ROWS_PER_PIECE, pairs_by_key
from kestrel.session import materialize

TOP = 10


def mutual_edges(edges: DataFrame) -> DataFrame:
    """``account_id, friend_id``: a row each way for every two accounts that follow each other.

    ``edges`` holds distinct pairs ``src, dst``.
    """
    low, high = F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    both = edges.groupBy(low, high).agg(F.count("*").alias("n")).where("n = 2")
    ways = F.explode(F.array(F.struct(F.col("low").alias("account_id"), F.col("high").alias("friend_id")),
                             F.struct(F.col("high").alias("account_id"), F.col("low").alias("friend_id")))).alias("way")
    return both.select(ways).select("way.*")


def suggest_friends(
    edges: DataFrame, accounts: DataFrame, state_dir: str, top: int = TOP, friends_per_piece: int = ROWS_PER_PIECE
) -> DataFrame:
    """``account_id, rank, suggested_id, n_common``: per account, the ``top`` accounts it may know.

    Suggested are accounts with a row in ``accounts`` that the account doesn't follow and
    that share a friend with it, by falling number of shared friends, then by id.
    ``edges`` holds distinct pairs ``src, dst`` of different accounts.
    """
    friends = materialize(mutual_edges(edges), f"{state_dir}/friends").withColumnRenamed("friend_id", "via")
    known = accounts.select(F.col("account_id").alias("suggested_id")).where("suggested_id IS NOT NULL").distinct()
    others = friends.withColumnRenamed("account_id", "suggested_id").join(known, "suggested_id", "left_semi")
    two_steps = pairs_by_key(friends, others, "via", friends_per_piece).where("account_id <> suggested_id")

    # Accounts that are followed already are dropped by the same grouping that counts.
    follows = edges.select(F.col("src").alias("account_id"), F.col("dst").alias("suggested_id"), F.lit(None).cast("int").alias("shared"))
    pairs = two_steps.select("account_id", "suggested_id", F.lit(1).alias("shared")).unionByName(follows)
    counted = pairs.groupBy("account_id", "suggested_id").agg(F.count("shared").alias("n_common"), F.count("*").alias("n_rows"))
    best = Window.partitionBy("account_id").orderBy(F.desc("n_common"), "suggested_id")
    # Tasks keep their own best ``top`` of each account before these meet.
    ranked = counted.where("n_common = n_rows").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("account_id", F.col("rank").cast("int").alias("rank"), "suggested_id", "n_common")
