"""Word-list sentiment of posts, phrase-aware, on batch or streaming DataFrames.

A post's score is the sum of the word-list scores of the words and two-word
phrases it contains. Scanning left to right, two consecutive words that form a
listed phrase match it and are both used; otherwise a listed single word
matches. The scan is sequential within a post, so it runs in three steps that
all stay inside Spark:

1. every word position becomes a row carrying its word and the phrase it
   starts (``posexplode``), and both are looked up in the word list with
   equi-joins (the word list is small and its size is checked, so the join is
   a broadcast);
2. the matching positions of each post are gathered back by ``post_id``,
   together with one marker row per post so posts without any match keep a
   row;
3. a fold over the sorted positions applies the left-to-right rule.

Only positions that match something are shuffled in step 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import is_wordlike, tokens, word

# Word lists up to this many rows are shipped whole to every task.
BROADCAST_LEXICON_ROWS = 1_000_000


def _positions(posts: DataFrame, keys: list[str]) -> DataFrame:
    toks = tokens(F.col("body"))
    words = F.transform(toks, lambda t: F.when(is_wordlike(t), word(t)))
    following = F.concat(F.slice(words, 2, 1 << 30), F.array(F.lit(None).cast("string")))
    entries = F.zip_with(
        words,
        following,
        lambda a, b: F.struct(
            a.alias("uni"),
            F.when(a.isNotNull() & b.isNotNull(), F.concat(a, F.lit(" "), b)).alias("bi"),
        ),
    )
    return posts.select(*keys, F.posexplode(entries).alias("pos", "e")).select(
        *keys, "pos", F.col("e.uni").alias("uni"), F.col("e.bi").alias("bi")
    )


def _lexicon_side(lexicon: DataFrame, key: str, value: str) -> DataFrame:
    side = lexicon.select(F.col("term").alias(key), F.col("score").alias(value))
    return F.broadcast(side) if _small(lexicon) else side


def _small(lexicon: DataFrame) -> bool:
    """True when the word list has at most ``BROADCAST_LEXICON_ROWS`` rows."""
    if lexicon.isStreaming:
        return False
    return lexicon.limit(BROADCAST_LEXICON_ROWS + 1).count() <= BROADCAST_LEXICON_ROWS


def post_scores(
    posts: DataFrame, lexicon: DataFrame, keys: list[str] | None = None
) -> DataFrame:
    """``keys..., n_matched int, score int`` for every row of ``posts``.

    ``posts`` needs ``body`` and the ``keys`` (default ``post_id, account_id,
    created_at``), which must identify a post; ``lexicon`` has ``term, score``.
    A NULL or empty body scores 0 with 0 matches.
    """
    keys = keys or ["post_id", "account_id", "created_at"]
    pos = _positions(posts, keys)
    uni = _lexicon_side(lexicon, "uni", "uni_score")
    bi = _lexicon_side(lexicon, "bi", "bi_score")
    hits = (
        pos.where(F.col("uni").isNotNull() | F.col("bi").isNotNull())
        .join(uni, "uni", "left")
        .join(bi, "bi", "left")
        .where(F.col("uni_score").isNotNull() | F.col("bi_score").isNotNull())
        .select(*keys, F.struct("pos", "uni_score", "bi_score").alias("hit"))
    )
    marker = posts.select(*keys, F.lit(None).cast(hits.schema["hit"].dataType).alias("hit"))
    gathered = hits.unionByName(marker).groupBy(*keys).agg(F.collect_list("hit").alias("hits"))

    def step(acc, h):
        take_bi = h["bi_score"].isNotNull()
        take_uni = h["uni_score"].isNotNull()
        return (
            F.when(h["pos"] < acc["next"], acc)
            .when(
                take_bi,
                F.struct(
                    (h["pos"] + 2).alias("next"),
                    (acc["n"] + 1).alias("n"),
                    (acc["s"] + h["bi_score"]).alias("s"),
                ),
            )
            .when(
                take_uni,
                F.struct(
                    (h["pos"] + 1).alias("next"),
                    (acc["n"] + 1).alias("n"),
                    (acc["s"] + h["uni_score"]).alias("s"),
                ),
            )
            .otherwise(acc)
        )

    start = F.struct(F.lit(0).alias("next"), F.lit(0).alias("n"), F.lit(0).alias("s"))
    folded = F.aggregate(F.array_sort("hits"), start, step)
    return gathered.select(
        *keys,
        folded["n"].cast("int").alias("n_matched"),
        folded["s"].cast("int").alias("score"),
    )
