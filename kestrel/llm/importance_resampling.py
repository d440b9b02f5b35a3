"""Resampling documents towards the word distribution of a target corpus.

Words, or short runs of words, are hashed into buckets. A bucket's gain is the log ratio
of its share in the target to its share in the raw documents; a document's weight is the
mean gain of its features. Documents are then drawn without replacement by weight plus
Gumbel noise from a hash of their id.

Weights are sums over all buckets, taken bit by bit: bit i of a document's counts, over
all buckets, is a plane of as many bits as there are buckets, and so is bit j of the
gains. The buckets set in both planes add 2**(i+j) each. Everything is integer
arithmetic, so weights are exact whatever the order of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import materialize, new_run_dir
from kestrel.sources.tables import read_table
from kestrel.workers import ship_package

N_BUCKETS = 10_000
LONGEST_RUN = 1
GAIN_UNIT = 1000  # gains, weights and scores are in thousandths
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

TEXTS_AT_ONCE = 64
PIECE_BYTES = 1 << 20
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits

# Words hold digits, letters and characters beyond ASCII; A to Z count as a to z.
_FOLD = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """All words of a text, a piece of it at a time."""
    rest = b""
    for lo in range(0, len(text), PIECE_BYTES):
        piece = rest + text[lo : lo + PIECE_BYTES].translate(_FOLD)
        rest = b""
        if lo + PIECE_BYTES < len(text):
            cut = piece.rfind(b" ") + 1
            piece, rest = piece[:cut], piece[cut:]
        yield piece.split()


def feature_buckets(text: bytes | None, longest_run: int, n_buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest_run`` words."""
    n_words, found, before = 0, [np.zeros(0, np.int64)], []
    for words in _word_lists(text or b""):
        n_words += len(words)
        words = before + words
        runs = list(map(crc32, words))
        spaced = [b" " + word for word in words] if longest_run > 1 else []
        for length in range(1, longest_run + 1):
            if length > 1:
                runs = list(map(crc32, islice(spaced, length - 1, None), runs))
            new = runs[max(0, len(before) - length + 1) :]  # runs within ``before`` were counted
            found.append(np.array(new, dtype=np.int64) % n_buckets)
        before = words[max(0, len(words) - longest_run + 1) :]
    return n_words, np.concatenate(found)


def bit_planes(counts: np.ndarray) -> list[np.ndarray]:
    """Plane i holds bit i of every count, 64 counts to a number; counts are rows of integers from 0 up."""
    padded = np.zeros((len(counts), -(-counts.shape[1] // 64) * 64), dtype=counts.dtype)
    padded[:, : counts.shape[1]] = counts
    n_bits = int(counts.max(initial=0)).bit_length()
    return [np.packbits((padded >> i & 1).astype(bool), axis=1).view(np.uint64) for i in range(n_bits)]


def weighted_sums(counts: np.ndarray, gains: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
    """For each row of counts, the sum of count times gain, from their bit planes."""
    sums = np.zeros(len(counts), dtype=np.int64)
    for i, plane in enumerate(bit_planes(counts)):
        rows = np.flatnonzero(plane.any(axis=1))
        plane = plane[rows]
        for sign, j, gain in gains:
            sums[rows] += sign * (np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) << (i + j))
    return sums


def gain_planes(gains: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """Sign, bit number and plane of the gains above and below zero."""
    return [
        (sign, j, plane[0])
        for sign in (1, -1)
        for j, plane in enumerate(bit_planes(np.maximum(sign * gains, 0)[None, :]))
    ]


def bucket_totals(docs: DataFrame, text_col: str, longest_run: int, n_buckets: int) -> np.ndarray:
    """Features of all texts by bucket. Tasks add up their own texts, then one row a bucket is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), longest_run, n_buckets)[1], minlength=n_buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    parts = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, "bucket long, n long")
    totals = np.zeros(n_buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # n_buckets rows at most
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the raw texts, one added to every count."""
    n, all_raw, all_target = len(raw), int(raw.sum()), int(target.sum())
    ratio = lambda s, t: (t + 1.0) * (all_raw + n) / ((s + 1.0) * (all_target + n))
    return np.array([math.floor(GAIN_UNIT * math.log(ratio(s, t))) for s, t in zip(raw.tolist(), target.tolist())])


def document_weights(docs: DataFrame, gains: np.ndarray, longest_run: int, id_col: str, text_col: str) -> DataFrame:
    """The id, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0 without features)."""
    planes, n_buckets = gain_planes(gains), len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, texts = batch.slice(at, TEXTS_AT_ONCE).columns
                words, buckets = zip(*(feature_buckets(t.as_py(), longest_run, n_buckets) for t in texts))
                n = np.array([len(b) for b in buckets])
                counts = np.stack([np.bincount(b, minlength=n_buckets) for b in buckets])
                weights = np.where(n > 0, weighted_sums(counts, planes) // np.maximum(n, 1), 0)
                columns = [ids, pa.array(words, pa.int64()), pa.array(n), pa.array(weights)]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int, id_col: str) -> Column:
    """Noise from the id alone, so a document's luck is the same in every run."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-float(GAIN_UNIT) * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def _ranked(best: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """``best`` with ``rank`` (1, 2, 3 and so on in ``order``), sorted in ranges over all tasks."""
    dealt = best.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    dealt = materialize(dealt, folder).withColumn("_part", F.shiftright("_at", _LOCAL_BITS))
    # One row per range.
    before = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = dealt.groupBy("_part").agg(F.count("*").alias("n")).select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    local = F.col("_at").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return dealt.join(F.broadcast(ranges), "_part").withColumn("rank", F.col("_before") + local + 1).drop("_at", "_part", "_before")


def resampling_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    longest_run: int = LONGEST_RUN,
    n_buckets: int = N_BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Weigh all ``docs`` against the texts of ``target`` and draw ``percent`` of them.

    Columns: the id, ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus noise)
    and ``rank``: 1 for the highest score, NULL for documents that are not drawn. Only
    those of at least ``min_words`` words take part; ``percent`` is of their number. Ties
    go to the smaller id, those without an id last. NULL and empty texts have no features
    and weight 0. With an empty target, gains compare with an even spread over all buckets.
    """
    ship_package(docs.sparkSession)
    folder = new_run_dir(docs.sparkSession, "importance-resampling")
    raw = bucket_totals(docs, text_col, longest_run, n_buckets)
    gains = bucket_gains(raw, bucket_totals(target, target_text_col, longest_run, n_buckets))
    weighed = document_weights(docs, gains, longest_run, id_col, text_col)
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed, id_col)), f"{folder}/scores")

    # Scores are whole thousandths of a logarithm: some ten thousand values, however many documents.
    eligible = F.col("n_words") >= min_words
    by_score = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    n_drawn = percent * (by_score.agg(F.sum("n")).first()[0] or 0) // 100
    reached = by_score.withColumn("reached", F.sum("n").over(Window.orderBy(F.desc("score"))))
    lowest = reached.where(F.col("reached") >= n_drawn).agg(F.max("score")).first()[0] if n_drawn else None
    not_drawn = F.lit(None).cast("long").alias("rank")
    if lowest is None:
        return scored.select("*", not_drawn)
    in_reach = eligible & (F.col("score") >= lowest)
    order = [F.desc("score"), F.asc_nulls_last(id_col), F.asc("n_features"), F.asc("weight")]
    ranked = _ranked(scored.where(in_reach), order, f"{folder}/drawn")
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return scored.where(~in_reach).select("*", not_drawn).unionByName(drawn)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`resampling_ranks` draws; ids should be unique."""
    ranks = resampling_ranks(docs, target, id_col=id_col, **options)
    drawn = ranks.where(F.col("rank").isNotNull()).select(F.col(id_col).alias("_drawn"))
    return docs.join(drawn, docs[id_col].eqNullSafe(drawn["_drawn"]), "left_semi")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh and rank all ``documents`` by how much their words resemble those of ``benchmark``."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resampling_ranks(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
