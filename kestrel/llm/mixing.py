"""Mixing sources to target weights by capped water-filling.

Every source has a weight and should supply its share of the mix. A source stops at
a maximum number of epochs (times its own size); what it cannot supply is shared
among the others by weight, until no target is above its cap. A target of 2.4 epochs
takes every document twice and, in a seeded random order, 0.4 of the source's words
once more.

The random order is cut into buckets by hash. Only the one bucket per source in which
the fraction ends needs sorting; all others are taken or left as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import materialize, new_run_dir
from kestrel.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
SEED = 12345
N_BUCKETS = 4096


def n_words(text: Column) -> Column:
    """Longest runs of characters other than space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source, source_size``, a row each) with its ``target``.

    Sources in code-point order, NULL last, get ``weights`` in turn; targets add up
    to the total size. With sources ordered by the level at which they reach their
    cap, those below the final water level are capped, and the level follows from
    running sums: no iteration is needed.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighted = sources.withColumn("weight", weight).withColumn("cap", max_epochs * F.col("source_size"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    lower = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(lower), F.lit(0.0))) / F.sum(
        "weight"
    ).over(by_level.rowsBetween(0, Window.unboundedFollowing))
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (
        weighted.withColumn("level", level)
        .withColumn("water", F.max(open_level).over(Window.partitionBy()))
        .select(
            "source",
            "source_size",
            F.least("cap", F.coalesce(F.col("water") * F.col("weight"), F.col("cap"))).alias("target"),
        )
    )


def _draw(seed: int, id_col: str, text_col: str) -> Column:
    """A document's place in the random order, by its id, or by its text if it has none."""
    of_text = F.xxhash64(F.lit(seed), F.col(text_col))
    return F.when(F.col(id_col).isNull(), of_text).otherwise(F.xxhash64(F.lit(seed), F.col(id_col)))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Columns: the id, ``source``, ``draw`` (its place in the random order), ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``repeats``. NULL is a source like any other; NULL and empty texts have size 0 and
    are repeated with their source's whole epochs. The same rows and seed always give
    the same mix. Rows of a source that repeat an id share its place in the order and are
    taken equally often; so are those without an id that have equal texts.
    """
    folder = new_run_dir(docs.sparkSession, "mixing")
    draw = _draw(seed, id_col, text_col)
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        n_words(F.col(text_col)).alias("size"),
        draw.alias("draw"),
        F.pmod(draw, F.lit(N_BUCKETS)).alias("bucket"),
    )
    sized = materialize(sized, f"{folder}/sizes")
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    plan = targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0))
    plan = plan.withColumn("whole", F.floor(epochs + 1e-9)).withColumn(
        "extra", F.greatest(F.lit(0.0), epochs - F.col("whole")) * F.col("source_size")
    )
    plan = materialize(plan, f"{folder}/targets")

    # Per source, the bucket in which the extra words end, and the words before it.
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    running = buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("b")
    ends = running.join(plan.alias("p"), F.expr("b.source <=> p.source AND before < extra AND before + words >= extra"))
    plan = plan.alias("p").join(
        ends.select(F.col("b.source").alias("s"), F.col("bucket").alias("last_bucket"), "before"),
        F.expr("p.source <=> s"), "left",
    )
    plan = materialize(plan.drop("s"), f"{folder}/plan")

    planned = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).drop(F.col("p.source"))
    up_to_here = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_place = Window.partitionBy("source", "draw")
    middle = F.col("before") + F.sum("size").over(up_to_here) - F.sum("size").over(same_place) / 2
    at_end = planned.where("bucket = last_bucket").withColumn("more", (middle <= F.col("extra")).cast("long"))
    others = planned.where("last_bucket IS NULL OR bucket <> last_bucket").withColumn(
        "more", F.coalesce(F.col("bucket") < F.col("last_bucket"), F.lit(False)).cast("long")
    )
    return at_end.unionByName(others).select(
        F.col("id").alias(id_col), "source", "draw", "size", "source_size", "target", (F.col("whole") + F.col("more")).alias("repeats")
    )


def repeat_documents(
    docs: DataFrame, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as :func:`mix_sources` says, or not at all."""
    mixed = mix_sources(docs, seed=seed, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    repeats = mixed.where("repeats > 0").groupBy("source", "draw").agg(F.max("repeats").alias("repeats"))
    placed = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("of"), _draw(seed, id_col, text_col).alias("place"))
    kept = placed.join(repeats, F.expr("place = draw AND of <=> source"))
    copies = F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))
    return kept.select("row", copies.alias("copy")).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all ``documents``: each document's size, its source's target and the words taken."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
