"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

``run(spark, tables_dir)`` applies the stages in order to the table ``documents``. Every
stage reads what the one before it wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import byte_bpe, mixing, near_duplicates, quality_model, toxicity
from kestrel.llm.tokenizer_files import tokenizer_file
from kestrel.session import materialize, new_run_dir
from kestrel.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model.drop_low_quality(docs, quality_model.fit_on_tables(spark, tables_dir, docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_tables(spark, tables_dir, docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and a digest of what they decode to.

    The ids are written before they are decoded. Otherwise every task would keep two Python
    workers at once, each with tables of its own.
    """
    rank_file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "text"), rank_file)
    encoded = materialize(encoded, new_run_dir(spark, "token-ids") + "/encoded")
    return byte_bpe.decode(encoded, rank_file).select(
        "doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the encoded documents."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/stage-{i}")
    return docs
