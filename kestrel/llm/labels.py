"""Samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, usable: Column, label_col: str, max_docs: int, max_chars: int
) -> DataFrame:
    """At most ``max_docs`` labelled documents of at most ``max_chars`` characters, with ``label``.

    Rows of ``labels`` (``doc_id`` and ``label_col``) count if their label is 0 or 1 and
    ``usable`` admits them. They are drawn by hash, so the sample is the same on every
    run. Only their ids and labels are broadcast, ``max_docs`` rows at most; no text is
    shuffled.
    """
    chosen = (
        labels.where(usable & F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_docs)
    )
    known = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars).drop("label")
    return known.join(F.broadcast(chosen), "doc_id")
