"""Distributed LIBSVM scan: text lines to labelled sparse rows, with a quarantine.

Input is a table of text lines (``line_id``, ``file_name``, ``line``), one row
per line of a LIBSVM file, so the scan is an ordinary projection that Spark
splits across any number of tasks: no line depends on another. Every line ends
in exactly one of three outcomes:

* skipped: empty, blank or a ``#`` comment;
* valid: one row of ``(line_id, dataset, label, indices, values)`` with the
  non-zero entries in rising one-based index order;
* rejected: one row with the first rule the line breaks.

Rules, checked in this order, the first failure naming the reason:

``bad_label``    the first token is not a finite decimal, or is not a class
                 declared for the dataset;
then for each later token, left to right:
``bad_token``    not digits, a colon and a non-empty rest;
``bad_index``    the index is below 1;
``index_order``  the index is not above the previous token's;
``bad_value``    the value is not a finite decimal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numbers import DECIMAL, DECIMAL_FULL, is_finite, parse_decimal
from kestrel.session import materialize, refuse_existing

# Classes each classification dataset declares; a label outside its set is
# rejected. Datasets not listed accept any finite label.
CLASS_LABELS: dict[str, tuple[float, ...]] = {
    "quality": (0.0, 1.0),
    "species": (0.0, 1.0, 2.0),
}

SCAN_COLUMNS = ["line_id", "dataset", "label", "indices", "values"]
REJECT_COLUMNS = ["line_id", "dataset", "reason", "line"]

_INT_MAX = 2147483647

# A whole line of well-shaped tokens: a decimal label, then index:value pairs.
# The possessive group keeps Java from recursing once per pair on wide lines.
_WELL_SHAPED = "^" + DECIMAL + r"(?:[ \t]+[0-9]+:" + DECIMAL + r")*+\z"


def _label_allowed(dataset: Column, label: Column, class_labels) -> Column:
    allowed = F.lit(True)
    for name, classes in class_labels.items():
        allowed = F.when(
            dataset == F.lit(name), label.isin([F.lit(c) for c in classes])
        ).otherwise(allowed)
    return allowed


def classify_lines(
    lines: DataFrame, class_labels: dict[str, tuple[float, ...]] | None = None
) -> DataFrame:
    """Annotate every line with its outcome.

    Returns ``line_id, dataset, line, outcome ('skipped'|'valid'|'invalid'),
    reason, label, indices, values, max_index``. ``max_index`` is the largest
    index written on a valid line, explicit zeros included (0 for a label-only
    line); it gives the feature width of a dataset.

    A line whose tokens are all well shaped matches one anchored expression;
    its indices and values then come out as whole arrays and the remaining
    rules (classes, index range and order, finite values) are array checks.
    Only the lines that fail this fast path are parsed token by token, with
    the order-dependent rules as one left-to-right fold, to name the first
    rule they break. Either way the work per line is linear in its tokens.
    """
    class_labels = CLASS_LABELS if class_labels is None else class_labels
    lines = _spread(lines)
    dataset = F.substring_index(F.col("file_name"), "/", 1)
    body = F.regexp_replace(F.col("line"), r"^[ \t]+|[ \t]+\z", "")
    df = lines.select(
        "line_id", dataset.alias("dataset"), "line", body.alias("_body")
    ).withColumn(
        "_skipped", (F.col("_body") == "") | F.col("_body").startswith("#")
    )
    label_tok = F.regexp_extract(F.col("_body"), r"^([^ \t]*)", 1)
    well_shaped = F.col("_body").rlike(_WELL_SHAPED)
    df = df.select(
        "line_id",
        "dataset",
        "line",
        "_body",
        "_skipped",
        F.when(~F.col("_skipped"), parse_decimal(label_tok)).alias("_label"),
        F.when(
            ~F.col("_skipped") & well_shaped,
            F.regexp_extract_all(F.col("_body"), F.lit(r"[ \t]([0-9]+):"), 1).try_cast("array<bigint>"),
        ).alias("_fidx"),
        F.when(
            ~F.col("_skipped") & well_shaped,
            F.regexp_extract_all(F.col("_body"), F.lit(r":([^ \t]+)"), 1).cast("array<double>"),
        ).alias("_fval"),
    )
    label_ok = F.col("_label").isNotNull() & _label_allowed(
        F.col("dataset"), F.col("_label"), class_labels
    )
    fidx, fval = F.col("_fidx"), F.col("_fval")
    fast_ok = (
        fidx.isNotNull()
        & label_ok
        & ~F.exists(fidx, lambda i: i.isNull())
        & (F.coalesce(F.array_min(fidx), F.lit(1)) >= 1)
        & (F.coalesce(F.array_max(fidx), F.lit(1)) <= _INT_MAX)
        & (F.array_sort(fidx) == fidx)
        & (F.size(F.array_distinct(fidx)) == F.size(fidx))
        & ~F.array_contains(fval, F.lit(float("inf")))
        & ~F.array_contains(fval, F.lit(float("-inf")))
    )
    df = df.withColumn("_fast", F.coalesce(fast_ok, F.lit(False)))

    def parse_token(t):
        idx_txt = F.substring_index(t, ":", 1)
        val_txt = F.substring(t, F.length(idx_txt) + 2, 1 << 30)
        shaped = (F.instr(t, ":") > 0) & idx_txt.rlike(r"^[0-9]+\z") & (val_txt != "")
        idx = F.when(shaped, idx_txt.try_cast("bigint"))
        val = F.when(val_txt.rlike(DECIMAL_FULL), val_txt.cast("double"))
        return F.struct(shaped.alias("ok"), idx.alias("i"), val.alias("v"))

    def check(acc, x):
        reason = (
            F.when(~x["ok"], F.lit("bad_token"))
            .when(x["i"].isNull() | (x["i"] < 1) | (x["i"] > _INT_MAX), F.lit("bad_index"))
            .when(x["i"] <= acc["prev"], F.lit("index_order"))
            .when(~is_finite(x["v"]), F.lit("bad_value"))
        )
        return F.when(acc["reason"].isNotNull(), acc).otherwise(
            F.struct(x["i"].alias("prev"), reason.alias("reason"))
        )

    toks = F.split(F.col("_body"), r"[ \t]+")
    feats = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    start = F.struct(F.lit(0).cast("bigint").alias("prev"), F.lit(None).cast("string").alias("reason"))
    slow_reason = F.aggregate(F.transform(feats, parse_token), start, check)["reason"]
    reason = (
        F.when(F.col("_skipped") | F.col("_fast"), F.lit(None).cast("string"))
        .when(~label_ok, F.lit("bad_label"))
        .otherwise(slow_reason)
    )
    valid = F.col("_fast")
    pairs = F.arrays_zip(fidx.alias("i"), fval.alias("v"))
    nonzero = F.filter(pairs, lambda e: e["v"] != 0)
    return df.select(
        "line_id",
        "dataset",
        "line",
        F.when(F.col("_skipped"), F.lit("skipped"))
        .when(valid, F.lit("valid"))
        .otherwise(F.lit("invalid"))
        .alias("outcome"),
        reason.alias("reason"),
        F.when(valid, F.col("_label")).alias("label"),
        F.when(valid, F.transform(nonzero, lambda e: e["i"].cast("int"))).alias("indices"),
        F.when(valid, F.transform(nonzero, lambda e: e["v"])).alias("values"),
        F.when(valid, F.coalesce(F.array_max(fidx), F.lit(0)).cast("int")).alias("max_index"),
    )


def _spread(lines: DataFrame) -> DataFrame:
    """Spread a line table over the cluster's cores when it arrives in few splits.

    Parsing is CPU-bound; a table stored as one Parquet row group would be
    parsed by a single task. Large inputs already have many splits and are
    left as they are.
    """
    sc = lines.sparkSession.sparkContext
    if lines.rdd.getNumPartitions() < sc.defaultParallelism:
        return lines.repartition(sc.defaultParallelism)
    return lines


def scan_rows(classified: DataFrame) -> DataFrame:
    """Valid lines as ``line_id, dataset, label, indices, values``."""
    return classified.where(F.col("outcome") == "valid").select(*SCAN_COLUMNS)


def reject_rows(classified: DataFrame) -> DataFrame:
    """Invalid lines as ``line_id, dataset, reason, line`` (line untrimmed)."""
    return classified.where(F.col("outcome") == "invalid").select(*REJECT_COLUMNS)


@dataclass
class ScanResult:
    """Scans of the tables a LIBSVM scan wrote.

    ``rows`` holds the valid rows plus ``max_index``, partitioned on disk by
    dataset so that reading one dataset prunes the others; ``rejects`` is the
    quarantine table.
    """

    rows: DataFrame
    rejects: DataFrame
    rows_path: str
    rejects_path: str

    def dataset(self, name: str) -> DataFrame:
        return self.rows.where(F.col("dataset") == F.lit(name))


def scan_to_tables(
    lines: DataFrame,
    out_dir: str,
    class_labels: dict[str, tuple[float, ...]] | None = None,
    overwrite: bool = False,
) -> ScanResult:
    """Parse ``lines`` and write the valid rows and the quarantine under ``out_dir``.

    Valid rows go to ``out_dir/rows`` (partitioned by dataset), rejected lines
    to ``out_dir/rejects``. Both writes read one persisted classification, so
    the text is parsed once.
    """
    spark = lines.sparkSession
    refuse_existing(spark, out_dir, overwrite)
    classified = classify_lines(lines, class_labels)
    classified = classified.where(F.col("outcome") != "skipped").persist()
    rows_path, rejects_path = out_dir + "/rows", out_dir + "/rejects"
    try:
        rows = materialize(
            classified.where(F.col("outcome") == "valid").select(
                *SCAN_COLUMNS, "max_index"
            ),
            rows_path,
            partition_by=["dataset"],
            overwrite=overwrite,
        )
        rejects = materialize(reject_rows(classified), rejects_path, overwrite=overwrite)
    finally:
        classified.unpersist()
    rows = rows.select(*SCAN_COLUMNS, "max_index")
    return ScanResult(rows, rejects, rows_path, rejects_path)


def feature_width(rows: DataFrame) -> int:
    """Largest index on any valid line of ``rows`` (explicit zeros count), or 0."""
    value = rows.agg(F.max("max_index")).first()[0]
    return int(value or 0)


@dataclass
class LoadedFiles:
    """A dataset loaded from LIBSVM files.

    ``rows``: ``label, indices, values, n_features, file``, a row per valid line.
    ``rejects``: ``file, reason, line``, the quarantine. ``n_features`` is the width of
    the dataset, the same on all rows.
    """

    rows: DataFrame
    rejects: DataFrame
    n_features: int


def load_libsvm_files(
    spark: SparkSession,
    path: str | list[str],
    out_dir: str,
    n_features: int | None = None,
    classes: tuple[float, ...] | None = None,
    overwrite: bool = False,
) -> LoadedFiles:
    """Load LIBSVM text files as other programs write them.

    ``path`` names a file, a folder of files or several of them, compressed or not, on any
    file system Spark reads. Lines are checked by the rules of this module; ``classes``
    lists the labels to accept, by default all finite numbers. The rows and the quarantine
    are written under ``out_dir``, which must not exist unless ``overwrite`` is set.

    The width is ``n_features``, so that files loaded separately can share one, and the
    load fails if a valid line has a larger index. Without it, the width is the largest
    index in the valid lines, explicit zeros included.
    """
    lines = spark.read.text(path).select(
        F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row")).alias("line_id"),
        F.lit("files/").alias("file_name"),
        F.col("value").alias("line"),
    )
    scan = scan_to_tables(lines, out_dir, {"files": classes} if classes else {}, overwrite)
    found = feature_width(scan.rows)
    if n_features is not None and found > n_features:
        raise ValueError(f"{path} has a feature with index {found}, but n_features is {n_features}")
    width = found if n_features is None else int(n_features)
    rows = scan.rows.select("label", "indices", "values", F.lit(width).alias("n_features"), F.col("line_id.file").alias("file"))
    return LoadedFiles(rows, scan.rejects.select(F.col("line_id.file").alias("file"), "reason", "line"), width)


def format_line(label: Column, indices: Column, values: Column) -> Column:
    """LIBSVM text for one row: label, then ``index:value`` tokens.

    Doubles are spelled by Spark's shortest round-trip form, so reading the
    text back gives the same values bit for bit.
    """
    tokens = F.zip_with(
        indices,
        values,
        lambda i, v: F.concat(i.cast("string"), F.lit(":"), v.cast("string")),
    )
    kept = F.filter(
        F.zip_with(tokens, values, lambda t, v: F.when(v != 0, t)),
        lambda t: t.isNotNull(),
    )
    return F.concat_ws(" ", label.cast("string"), kept)


def to_libsvm_lines(rows: DataFrame) -> DataFrame:
    """``line_id, dataset, line`` with each row written as LIBSVM text."""
    return rows.select(
        "line_id",
        "dataset",
        format_line(F.col("label"), F.col("indices"), F.col("values")).alias("line"),
    )


def write_libsvm(rows: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write rows as LIBSVM text, one folder per dataset (``dataset=<name>``).

    Refuses an existing ``path`` unless ``overwrite`` is set. Returns the
    written lines with their ``line_id``.
    """
    refuse_existing(rows.sparkSession, path, overwrite)
    out = to_libsvm_lines(rows)
    (
        out.select("dataset", "line")
        .write.mode("overwrite" if overwrite else "errorifexists")
        .partitionBy("dataset")
        .text(path)
    )
    return out


def read_libsvm_text(spark, path: str) -> DataFrame:
    """Read a folder written by :func:`write_libsvm` as a lines table.

    Each text line becomes a row with ``file_name = '<dataset>/<file>'`` and a
    ``line_id`` unique within the read, so it can be scanned again.
    """
    df = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("dataset"),
        F.input_file_name().alias("_file"),
    )
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.concat(F.col("dataset"), F.lit("/"), F.substring_index("_file", "/", -1)).alias(
            "file_name"
        ),
        "line",
    )
