"""Shared first steps of the LIBSVM jobs: scan, quarantine, split, vectorise."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.split import hash_split
from kestrel.functions.vectors import dense_array
from kestrel.operators.trees import checked_features, feature_metadata
from kestrel.session import materialize, new_run_dir
from kestrel.sources.libsvm import ScanResult, feature_width, scan_to_tables
from kestrel.sources.tables import read_table


@dataclass
class Prepared:
    """One dataset ready for learning.

    ``rows``: ``line_id, dataset, label, split, features`` (a dense vector of
    ``width``). ``run_dir`` is this run's private folder for models and
    working tables.
    """

    rows: DataFrame
    width: int
    run_dir: str
    scan: ScanResult

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def scan_lines(
    spark: SparkSession, tables_dir: str, run_dir: str, datasets: list[str] | None = None
) -> ScanResult:
    """Scan the ``svm_lines`` table of ``tables_dir`` into ``run_dir/scan``.

    With ``datasets``, only the lines of those datasets are parsed and
    quarantined.
    """
    lines = read_table(spark, tables_dir, "svm_lines")
    if datasets:
        lines = lines.where(F.substring_index(F.col("file_name"), "/", 1).isin(datasets))
    return scan_to_tables(lines, run_dir + "/scan")


def prepare_dataset(
    spark: SparkSession,
    tables_dir: str,
    dataset: str,
    job: str,
    width: int | None = None,
    categorical: dict[int, int] | None = None,
    run_dir: str | None = None,
    cut: bool = False,
) -> Prepared:
    """Scan LIBSVM lines, keep ``dataset`` and build split and feature columns.

    The width is the dataset's largest written index unless given; features above a given
    width fail the job, or are left out with ``cut``. The split
    is the key hash of ``line_id`` (70% train), so it does not depend on
    partitioning. ``categorical`` maps zero-based feature positions to their
    category counts; such values are checked and declared on the vector.
    """
    run_dir = run_dir or new_run_dir(spark, job)
    scan = scan_lines(spark, tables_dir, run_dir, [dataset])
    ds = scan.dataset(dataset)
    w = int(width) if width is not None else feature_width(ds)
    arr = checked_features(dense_array("indices", "values", w, cut), categorical)
    features = array_to_vector(arr).alias(
        "features", metadata=feature_metadata(w, categorical)
    )
    rows = ds.select(
        "line_id",
        "dataset",
        "label",
        hash_split("line_id").alias("split"),
        features,
    )
    # Learners pass over the rows several times (metadata, split candidates,
    # one pass per tree level); reading the written vectors is cheaper than
    # rebuilding them each time, and the written table survives lost executors.
    rows = materialize(rows, run_dir + "/vectors")
    return Prepared(rows, w, run_dir, scan)
