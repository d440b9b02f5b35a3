"""Session-level helpers: where jobs keep their working files, and file checks.

Jobs that persist models, quarantine tables or lineage cuts write under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage (HDFS, S3, ...), so every executor and a restarted driver see
the same files. Only a local-mode session without the setting gets a private
temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's working files.

    Reads ``spark.checkpoint.dir``. When it is unset and Spark runs in local
    mode, a temporary folder is created and registered as the checkpoint
    folder; on a cluster an unset value is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write working tables"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="kestrel-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    root = work_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused by another run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/kestrel/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, S3, ...)."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def refuse_existing(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Fail when ``path`` exists and the caller did not ask to overwrite it."""
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(
            f"{path} already exists; pass overwrite=True to replace it"
        )


def materialize(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of what was written.

    The scan cuts the lineage: later stages read the files instead of
    recomputing the plan, so a lost executor costs one re-read, not a replay
    of every upstream stage.
    """
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is given since a partitioned table without rows has no file to take it from.
    return df.sparkSession.read.schema(df.schema).parquet(path)
