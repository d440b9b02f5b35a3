"""Quality rules: structure rules, then an n-gram log-likelihood ratio.

Every word and word pair of a text is hashed into a bucket. Two multinomial
models over the buckets are counted from all documents: one of the whole
corpus, one of its trusted part. A document's ratio is the mean over its
n-grams of ``log(p_trusted / p_corpus)``: near or above zero for text that
reads like the trusted part, far below for symbol-laden or shouted text. It is
kept when it passes the structure rules and its ratio reaches a fixed
threshold, so the verdict never depends on chance or on the other documents of
its partition.

The trusted part is chosen by a strict row rule (:func:`_is_trusted`), so both
models come from one scan without a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bytewords import IS_SPACE, SpanHasher, find_words, mix, repeated, shingles, sums, text_blocks
from kestrel.sources.tables import read_table
from kestrel.workers import ship_package

N_BUCKETS = 1 << 16
MIN_RATIO = -0.15
WINDOW = 5

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_IS_CAPITAL = np.zeros(256, dtype=bool)
_IS_CAPITAL[ord("A") : ord("Z") + 1] = True

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _line_repeats(data: np.ndarray, offsets: np.ndarray, span_hash: SpanHasher) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    n = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    text = np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    ends = np.append(starts[1:] - 1, 0)
    last = np.append(text[1:] != text[:-1], True)
    ends[last] = offsets[text[last] + 1]
    inked = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
    worded = inked[ends] > inked[starts]
    starts, ends, text = starts[worded], ends[worded], text[worded]
    keys = mix(span_hash(starts, ends) + text.astype(np.uint64))
    order = np.lexsort((keys, text))
    again = np.append(False, (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1]))
    return np.bincount(text[order][again], minlength=n)


def _measure(data: np.ndarray, offsets: np.ndarray):
    """Statistics of every text of a block, its words' texts, and its n-grams' buckets and texts."""
    span_hash, words = SpanHasher(data), find_words(data, offsets)
    text, hashes = words.text, span_hash(words.starts, words.ends)
    inked = ~IS_SPACE[data]
    n_words = words.counts
    runs, at = shingles(hashes, text, WINDOW)
    twice = at[repeated(mix(runs + text[at].astype(np.uint64)))]
    cover = np.zeros(len(hashes) + 1, dtype=np.int32)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    statistics = {
        "n_words": n_words,
        "word_chars": sums(inked & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums(_IS_SYMBOL[data], offsets),
        "n_dup_lines": _line_repeats(data, offsets, span_hash),
        "n_repeat_words": sums(np.cumsum(cover[:-1]) > 0, words.first),
    }
    pairs, pair_at = shingles(hashes, text, 2)
    buckets = (np.concatenate([hashes, pairs]) >> np.uint64(48)).astype(np.int64)
    return statistics, buckets, np.concatenate([text, text[pair_at]])


def _base_failed(s: dict) -> np.ndarray:
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def _is_trusted(s: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Passes the base rules with room to spare: hardly any symbols, repeats or capitals."""
    return (
        ~_base_failed(s)
        & (50 * s["n_symbols"] <= s["n_words"])
        & (s["n_dup_lines"] == 0)
        & (20 * s["n_repeat_words"] <= s["n_words"])
        & (5 * sums(_IS_CAPITAL[data], offsets) <= s["word_chars"])
    )


def count_ngrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``bucket, in_corpus, in_trusted``: n-gram counts over all documents.

    Each task adds its counts up before the shuffle, so it sends one row per
    bucket at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, trusted = np.zeros(N_BUCKETS, np.int64), np.zeros(N_BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                s, buckets, text = _measure(data, offsets)
                corpus += np.bincount(buckets, minlength=N_BUCKETS)
                trusted += np.bincount(buckets[_is_trusted(s, data, offsets)[text]], minlength=N_BUCKETS)
        seen = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(corpus[seen]), pa.array(trusted[seen])],
            ["bucket", "in_corpus", "in_trusted"],
        )

    counted = docs.select(text_col).mapInArrow(count, "bucket long, in_corpus long, in_trusted long")
    return counted.groupBy("bucket").agg(
        F.sum("in_corpus").alias("in_corpus"), F.sum("in_trusted").alias("in_trusted")
    )


def log_ratios(counts: DataFrame) -> np.ndarray:
    """``log(p_trusted / p_corpus)`` of every bucket, with add-one smoothing.

    At most ``N_BUCKETS`` rows reach Spark's driver.
    """
    table = np.ones((2, N_BUCKETS))
    for row in counts.collect():
        table[:, row["bucket"]] += row["in_trusted"], row["in_corpus"]
    p = table / table.sum(axis=1, keepdims=True)
    return np.log(p[0] / p[1])


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Statistics, ratio and verdict of every document.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``ratio``. NULL and empty texts have no words and fail the base rules, with
    ratio 0. Equal texts get equal verdicts; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(count_ngrams(docs, text_col)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(1)):
                s, buckets, text = _measure(data, offsets)
                total = np.bincount(text, weights=ratios.value[buckets], minlength=hi - lo)
                ratio = total / np.maximum(1, np.bincount(text, minlength=hi - lo))
                failed = _base_failed(s)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], *(pa.array(v.astype(np.int64)) for v in s.values()),
                     pa.array(failed), pa.array(~failed & (ratio >= min_ratio)), pa.array(ratio)],
                    [id_col, *s, "base_failed", "kept", "ratio"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        score, f"`{id_col}` {id_type}, {STATISTICS}, base_failed boolean, kept boolean, ratio double"
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the quality rules to every row of ``documents``."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
