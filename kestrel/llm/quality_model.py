"""Quality classifier: a factorisation machine over words, structure and metadata.

A factorisation machine gives every feature a weight and a short vector. Pairs of
features interact with the dot product of their vectors, and the sum over all pairs
equals half the difference between the square of the summed vectors and the sum of
their squares, so a document is scored in time linear in its features.

Features of a text, all computed by Spark's own functions:

* its words, hashed and scaled to length one;
* structure statistics (symbols, capitals, repeated words, lines and so on), each cut
  into steps of its own, so the machine can weigh every step by itself;
* metadata: the stored character count, in steps that double.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.labels import labelled_sample
from kestrel.session import materialize, new_run_dir
from kestrel.sources.tables import read_table

WORD_FEATURES = 1 << 12
STEP_FEATURES = 1 << 10
SAMPLE_DOCS = 6000
SAMPLE_CHARS = 100_000
THRESHOLD = 0.3

_ECHO = r"(?<!\S)(\S++)(?=\s++\1(?!\S))"  # a word that the next word repeats


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def _steps(name: str, value: Column, *bounds: float) -> Column:
    """``name`` with the number of ``bounds`` that ``value`` exceeds."""
    step = sum(((value > bound).cast("int") for bound in bounds), F.lit(0))
    return F.concat(F.lit(f"{name}:"), F.coalesce(step.cast("string"), F.lit("unknown")))


def add_features(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_words`` and ``_steps``, the terms that the machine hashes.

    Reads ``text`` and ``n_chars``; a missing character count is a step of its own.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    count = lambda signs: F.regexp_count(text, F.lit(signs))
    n_words, length = F.size("_words"), F.length(text)
    return docs.withColumn("_words", words).withColumn(
        "_steps",
        F.array(
            _steps("symbols", _share(count(r"[#*$%&|<>{}\[\]\\^~=_@]"), n_words), 0.01, 0.05, 0.15, 0.4, 1.0, 2.0),
            _steps("shouts", _share(count("[!?]"), n_words), 0.01, 0.05, 0.2, 0.6),
            _steps("capitals", _share(count("[A-Z]"), length), 0.03, 0.08, 0.2, 0.5),
            _steps("digits", _share(count("[0-9]"), length), 0.01, 0.05, 0.2),
            _steps("stops", _share(count("[.]"), n_words), 0.01, 0.03, 0.1, 0.3),
            _steps("distinct", _share(F.size(F.array_distinct("_words")), n_words), 0.2, 0.4, 0.55, 0.7, 0.85, 0.95),
            _steps("echoes", _share(count(_ECHO), n_words), 0.01, 0.05, 0.2, 0.4, 0.7),
            _steps("word length", _share(length, n_words), 3, 4.5, 6, 8, 10, 15),
            _steps("words", n_words, 0, 5, 10, 20, 50, 200, 1000, 5000),
            _steps("stored size", F.log2(F.col("n_chars") + 1), *range(4, 18, 2)),
        ),
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_docs: int = SAMPLE_DOCS, max_chars: int = SAMPLE_CHARS
) -> PipelineModel:
    """Fit on a bounded sample of the rows of ``labels`` (``doc_id, quality``) that ``usable`` admits.

    At most ``max_docs`` documents of ``max_chars`` characters are used. Fails when the
    sample holds no labelled document.
    """
    usable = F.lit(True) if usable is None else usable
    sample = labelled_sample(docs, labels, usable, "quality", max_docs, max_chars)
    if "n_chars" not in sample.columns:
        sample = sample.withColumn("n_chars", F.lit(None).cast("long"))
    terms = add_features(sample).select("_words", "_steps", "label")
    folder = new_run_dir(docs.sparkSession, "quality-model")
    terms = materialize(terms, f"{folder}/sample")
    model = Pipeline(
        stages=[
            HashingTF(inputCol="_words", outputCol="_word_counts", numFeatures=WORD_FEATURES),
            Normalizer(inputCol="_word_counts", outputCol="_word_vector", p=2.0),
            HashingTF(inputCol="_steps", outputCol="_step_vector", numFeatures=STEP_FEATURES, binary=True),
            VectorAssembler(inputCols=["_word_vector", "_step_vector"], outputCol="_features"),
            FMClassifier(
                featuresCol="_features", labelCol="label", probabilityCol="_probability", rawPredictionCol="_raw",
                predictionCol="_prediction", factorSize=4, initStd=0.01, regParam=1e-4, stepSize=0.1, maxIter=60,
                solver="adamW", seed=12345,
            ),
        ]
    ).fit(terms)
    # A fitted model drags its training data along; the saved one holds parameters only.
    model.save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def _scored(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """``row`` (all columns of ``docs``, as a struct) and ``score``."""
    n_chars = F.col("n_chars") if "n_chars" in docs.columns else F.lit(None).cast("long")
    packed = docs.select(F.struct("*").alias("row"), "text", n_chars.alias("n_chars"))
    return model.transform(add_features(packed)).select("row", vector_to_array("_probability")[1].alias("score"))


def score_quality(docs: DataFrame, model: PipelineModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` of every document, read as a whole.

    NULL and empty texts are scored as texts of no words. Equal texts of equal stored
    size score alike. Columns other than ``text`` and ``n_chars`` are ignored.
    """
    needed = docs.select(*[c for c in ("doc_id", "text", "n_chars") if c in docs.columns])
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return _scored(needed, model).select("row.doc_id", "score", predicted)


def drop_low_quality(docs: DataFrame, model: PipelineModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    return _scored(docs, model).where(F.col("score") >= threshold).select("row.*")


def is_held_out() -> Column:
    """A fifth of all documents, by the checksum of their id, from which no label is learnt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_on_tables(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> PipelineModel:
    """Fit on the labelled documents outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    return fit_quality(docs, read_table(spark, tables_dir, "labels"), ~is_held_out())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, fit_on_tables(spark, tables_dir, docs))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
