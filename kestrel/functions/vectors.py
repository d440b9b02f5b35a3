"""Feature vectors from sparse (indices, values) columns."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def dense_array(indices: Column | str, values: Column | str, width: int, cut: bool = False) -> Column:
    """A dense ``array<double>`` of ``width`` from one-based sparse entries.

    Omitted positions are 0.0; a non-zero entry above ``width`` fails the job, or is left out with ``cut``. Each position is found by a scan of the
    row's (short) index list; no per-element structure is built.
    """
    idx = F.col(indices) if isinstance(indices, str) else indices
    val = F.col(values) if isinstance(values, str) else values

    def at(i):
        pos = F.array_position(idx, i)
        return F.when(pos > 0, F.element_at(val, pos.cast("int"))).otherwise(F.lit(0.0))

    dense = F.transform(F.sequence(F.lit(1), F.lit(int(width))), at)
    if cut:
        return dense
    beyond = F.exists(F.zip_with(idx, val, lambda i, v: (i > width) & (v != 0)), lambda lost: lost)
    return F.when(
        (F.array_max(idx) > width) & beyond, F.raise_error(F.lit(f"a feature index exceeds the width of {int(width)}"))
    ).otherwise(dense)


def dense_vector(indices: Column | str, values: Column | str, width: int) -> Column:
    """A dense ML vector of ``width`` from one-based sparse entries."""
    return array_to_vector(dense_array(indices, values, width))


def write_sparse_vectors(rows: DataFrame, size: int, path: str, column: str = "features") -> DataFrame:
    """Write ``rows`` with sparse ML vectors of ``size`` in ``column``; return a scan of them.

    ``column`` comes as an array of ``struct(index, value)``, indices from 0. No row is
    widened to ``size`` entries, so the width may be in the millions.
    """
    sorted_entries = F.array_sort(column)
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),  # 0 marks a sparse vector
        F.lit(int(size)).alias("size"),
        F.transform(sorted_entries, lambda e: e["index"].cast("int")).alias("indices"),
        F.transform(sorted_entries, lambda e: e["value"].cast("double")).alias("values"),
    )
    stored = rows.withColumn(column, vector)
    stored.write.parquet(path)
    schema = StructType([StructField(f.name, VectorUDT() if f.name == column else f.dataType) for f in stored.schema])
    return rows.sparkSession.read.schema(schema).parquet(path)


def squared_distance(x: Column, c: Column) -> Column:
    """Squared Euclidean distance between two ``array<double>`` columns."""
    return F.aggregate(
        F.zip_with(x, c, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda s, d: s + d,
    )


def to_array(v: Column | str) -> Column:
    """An ML vector column as ``array<double>``."""
    return vector_to_array(F.col(v) if isinstance(v, str) else v)
