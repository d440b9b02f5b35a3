"""Document fingerprints from closed syncmers.

A text is cut into words (long ones into pieces). Of all runs of eight words, those are
chosen whose smallest pair of neighbouring words, by hash, is the run's first or last
pair. The choice depends on the run alone, never on its surroundings, so a passage has the
same anchors in every text that holds it, and an edit only changes anchors it touches.
The anchors' positions tell where two texts match.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

RUN = 8  # words per run
PAIRS = RUN - 1  # neighbouring pairs in a run
PIECE = r"[^\x00-\x20]{1,16}"
ROWS_PER_RANGE = 500
MOST_RANGES = 50_000  # larger tables have larger ranges, so that the list of ranges stays small
ROWS_PER_TASK = 2_000


def add_anchors(docs: DataFrame, text_col: str, prefix: str = "") -> DataFrame:
    """``docs`` with ``<prefix>positions`` and ``<prefix>anchors``, in text order.

    Positions count words from 0. Anchors are 32-bit hashes of the chosen runs. A text of
    fewer than eight words, NULL and empty ones included, has one anchor for all its words;
    so has a longer one of which no run is chosen.
    """
    words, pairs, positions, anchors = f"{prefix}_words", f"{prefix}_pairs", f"{prefix}positions", f"{prefix}anchors"
    text = F.coalesce(F.col(text_col), F.lit(""))
    pair = lambda i, j: F.xxhash64(i, j)
    last = F.size(pairs) - PAIRS

    def at_edge(i):
        inner = F.array_min(F.slice(pairs, i + 2, PAIRS - 2))
        return F.least(F.get(pairs, i), F.get(pairs, i + PAIRS - 1)) <= inner

    return (
        docs.withColumn(words, F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda w: F.xxhash64(w)))
        .withColumn(pairs, F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), pair))
        .withColumn(positions, F.when(last < 0, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), at_edge)))
        .withColumn(anchors, F.when(F.size(positions) == 0, F.array(F.hash(words))).otherwise(F.transform(positions, lambda i: F.hash(F.slice(words, i + 1, RUN)))))
        .withColumn(positions, F.when(F.size(positions) == 0, F.array(F.lit(0))).otherwise(F.col(positions)))
        .drop(words, pairs)
    )


def as_text(anchors: str):
    """Fingerprint string: eight hex digits per anchor, in text order."""
    digits = lambda a: F.lpad(F.lower(F.hex(a.cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0")
    return F.array_join(F.transform(anchors, digits), "")


def likeness(one: str, other: str):
    """Share of the distinct anchors of two texts that both have (0 to 1)."""
    shared = F.size(F.array_intersect(one, other))
    return shared / (F.size(F.array_distinct(one)) + F.size(F.array_distinct(other)) - shared)


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text, next_text``: every document with the text of the next higher id.

    The highest id is followed by the lowest. Documents are dealt into ranges of ids of
    about equal row counts; each range also gets a copy of the first document of the
    following range, so texts are shuffled once. The number of tasks follows the number of
    rows, and each gets several small ranges, which levels their load.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    n = docs.count()
    parts = min(max(1, round(n / ROWS_PER_RANGE)), MOST_RANGES)
    cuts = docs.select(F.col("id").cast("double").alias("id")).approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts) if n and parts > 1 else []
    edges = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    ranges = Bucketizer(splits=edges, inputCol="_place", outputCol="range")
    placed = lambda df: ranges.transform(df.withColumn("_place", F.col("id").cast("double"))).drop("_place").withColumn("range", F.col("range").cast("int"))

    # One row per range: its first document, and the range before it, which needs a copy.
    first = placed(docs.select("id")).groupBy("range").agg(F.min("id").alias("id"))
    around = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(around), F.last("range").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    first = first.select("id", before.alias("copy_to"))

    own = F.struct(F.col("range"), F.lit(0).alias("copy"))
    copy = F.struct(F.col("copy_to").alias("range"), F.lit(1).alias("copy"))
    dealt = (
        placed(docs).join(F.broadcast(first), "id", "left")
        .withColumn("to", F.explode(F.when(F.col("copy_to").isNull(), F.array(own)).otherwise(F.array(own, copy))))
        .select("id", "text", "to.*")
        .repartition(min(parts, ceil(n / ROWS_PER_TASK) or 1), "range")
    )
    in_range = Window.partitionBy("range").orderBy("copy", "id", "text")
    return dealt.withColumn("next_text", F.lead("text").over(in_range)).where("copy = 0").drop("copy")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all documents, and how they hold against an edit and against another text.

    The edited text has its last quarter (in characters, rounded down) replaced by as many
    characters from the start of the next document. Columns: the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited text and to the next document). NULL counts as
    the empty text; a single document is its own next. Ids must be unique integers.
    """
    n_chars = F.length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - quarter), F.substring("next_text", F.lit(1), quarter))
    texts = with_next(docs, id_col, text_col).withColumn("edited", edited)
    marked = add_anchors(add_anchors(add_anchors(texts, "text"), "edited", "edited_"), "next_text", "next_")
    return marked.select(
        F.col("id").alias(id_col),
        n_chars.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text("anchors").alias("fingerprint"),
        as_text("edited_anchors").alias("edited_fingerprint"),
        likeness("anchors", "edited_anchors").alias("near_edited"),
        likeness("anchors", "next_anchors").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every row of ``documents``."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
