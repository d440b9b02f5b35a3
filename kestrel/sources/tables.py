"""Parquet tables by name: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Timestamps stored without a zone are read as instants (``timestamp``), so
    they can carry a watermark and compare with zoned timestamps.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    casts = [
        F.col(f.name).cast("timestamp").alias(f.name)
        if f.dataType.typeName() == "timestamp_ntz"
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*casts)


def table_schema(spark: SparkSession, folder: str, name: str):
    """Schema of a table, for streaming readers that need it up front."""
    return read_table(spark, folder, name).schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of its Parquet files.

    A table stored as a folder streams its files as they appear; a table
    stored as one file is read through its parent folder with a file-name
    filter, since a file stream needs a folder to watch. Timestamps stored
    without a zone are read as instants, as in :func:`read_table`.
    """
    from kestrel.session import is_dir

    path = table_path(folder, name)
    schema = table_schema(spark, folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
