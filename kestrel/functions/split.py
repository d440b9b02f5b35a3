"""Reproducible train/test assignment from a row key.

A seeded ``DataFrame.randomSplit`` depends on how rows are partitioned, so the
same seed can put a row on different sides on different clusters. Hashing a
key instead gives a side that depends on the key alone: the MD5 digest of
``'<seed>:<key>'``, its first 8 hex digits read as an unsigned integer ``h``,
and the row is in the first part when ``h mod buckets`` is below a cut. The
expression is a plain column, so it runs inside whole-stage code generation and
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = "12345"
DEFAULT_BUCKETS = 10000


def hash_bucket(
    *key_parts: Column | str,
    seed: str = DEFAULT_SEED,
    buckets: int = DEFAULT_BUCKETS,
) -> Column:
    """``h mod buckets`` for the key made of ``key_parts`` joined with ':'."""
    parts = [F.col(p) if isinstance(p, str) else p for p in key_parts]
    text = F.concat_ws(":", F.lit(seed), *[p.cast("string") for p in parts])
    first8 = F.substring(F.md5(text), 1, 8)
    h = F.conv(first8, 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets))


def hash_split(
    *key_parts: Column | str,
    train_fraction: float = 0.7,
    seed: str = DEFAULT_SEED,
    buckets: int = DEFAULT_BUCKETS,
) -> Column:
    """'train' for keys whose bucket is below ``train_fraction * buckets``."""
    cut = int(round(train_fraction * buckets))
    return F.when(
        hash_bucket(*key_parts, seed=seed, buckets=buckets) < cut, F.lit("train")
    ).otherwise(F.lit("test"))


def stored_row_split(train_fraction: float = 0.7, seed: str = DEFAULT_SEED) -> Column:
    """A random 'train' or 'test' for rows without a key, read from Parquet files.

    Each row is drawn by its file and its position in it, so equal rows may part, and
    the same seed splits the same files alike however Spark cuts them into tasks.
    """
    return hash_split("_metadata.file_path", "_metadata.row_index", train_fraction=train_fraction, seed=seed)
