"""Jobs over the LIBSVM line table: scan, quarantine, profile, split, write.

Each job reads ``<tables_dir>/svm_lines.parquet`` and returns one table. The
scan is a per-line projection, the profile a single grouped aggregate with
partial aggregation per task, the split a hash of the line id; none of them
needs more than one shuffle, and the shuffled data is one small row per
(dataset, outcome) group per task.

The SQL constants state the same results for DuckDB over the raw tables and
serve as independent checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.split import hash_split
from kestrel.plans.prepare import scan_lines
from kestrel.session import new_run_dir
from kestrel.sources.libsvm import (
    SCAN_COLUMNS,
    classify_lines,
    write_libsvm,
)
from kestrel.sources.tables import read_table


def libsvm_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid LIBSVM lines as labelled sparse rows.

    Writes the rows (partitioned by dataset) and the quarantine of invalid
    lines under a fresh run folder and returns a scan of the rows.
    """
    scan = scan_lines(spark, tables_dir, new_run_dir(spark, "libsvm_scan"))
    return scan.rows.select(*SCAN_COLUMNS)


def libsvm_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid LIBSVM lines with the first rule each breaks, as quarantined."""
    scan = scan_lines(spark, tables_dir, new_run_dir(spark, "libsvm_rejects"))
    return scan.rejects


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: line counts by outcome, feature width and label range."""
    c = classify_lines(read_table(spark, tables_dir, "svm_lines"))
    valid = F.col("outcome") == "valid"
    return c.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("outcome") == "skipped").alias("n_skipped"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(F.col("outcome") == "invalid").alias("n_invalid"),
        F.coalesce(F.max("max_index"), F.lit(0)).cast("int").alias("n_features"),
        F.count_distinct("label").alias("n_labels"),
        F.min("label").alias("label_min"),
        F.max("label").alias("label_max"),
    ).select(
        "dataset",
        F.col("n_lines").cast("bigint"),
        F.col("n_skipped").cast("bigint"),
        F.col("n_valid").cast("bigint"),
        F.col("n_invalid").cast("bigint"),
        "n_features",
        F.col("n_labels").cast("bigint"),
        "label_min",
        "label_max",
    )


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test for every valid line, from the hash of its line id."""
    rows = classify_lines(read_table(spark, tables_dir, "svm_lines"))
    return rows.where(F.col("outcome") == "valid").select(
        "line_id", "dataset", hash_split("line_id").alias("split")
    )


def libsvm_write(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Write the valid rows back as LIBSVM text, one folder per dataset.

    Returns ``line_id, dataset, line``: the text written for each row.
    """
    rows = classify_lines(read_table(spark, tables_dir, "svm_lines"))
    rows = rows.where(F.col("outcome") == "valid").select(*SCAN_COLUMNS)
    out_dir = out_dir or new_run_dir(spark, "libsvm_write") + "/text"
    return write_libsvm(rows, out_dir, overwrite=overwrite)


# --------------------------------------------------------------- checks ----

# DuckDB: every svm_lines row with its outcome, reason and parsed fields.
CLASSIFIED_LINES_SQL = r"""
WITH l AS (
  SELECT line_id, split_part(file_name, '/', 1) AS dataset, line,
         regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS body
  FROM svm_lines
), t AS (
  SELECT *, (body = '' OR starts_with(body, '#')) AS skipped,
         string_split_regex(body, '[ \t]+') AS toks
  FROM l
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(toks[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(toks[1] AS DOUBLE) END AS lab,
    toks[2:] AS feat
  FROM t
), q AS (
  SELECT *,
    list_transform(feat, lambda x: CASE WHEN regexp_full_match(x, '[0-9]+:.+')
        THEN TRY_CAST(regexp_extract(x, '^([0-9]+):', 1) AS BIGINT) END) AS idx,
    list_transform(feat, lambda x: CASE WHEN regexp_full_match(regexp_extract(x, '^[0-9]+:(.*)$', 1),
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(regexp_extract(x, '^[0-9]+:(.*)$', 1) AS DOUBLE) END) AS val
  FROM p
), r AS (
  SELECT *,
    CASE WHEN skipped THEN NULL
         WHEN lab IS NULL OR isinf(lab)
           OR (dataset = 'quality' AND lab NOT IN (0, 1))
           OR (dataset = 'species' AND lab NOT IN (0, 1, 2)) THEN 'bad_label'
         ELSE list_filter(list_transform(feat, lambda x, i:
           CASE WHEN NOT regexp_full_match(x, '[0-9]+:.+') THEN 'bad_token'
                WHEN idx[i] IS NULL OR idx[i] < 1 OR idx[i] > 2147483647 THEN 'bad_index'
                WHEN i > 1 AND idx[i] <= idx[i - 1] THEN 'index_order'
                WHEN val[i] IS NULL OR isinf(val[i]) THEN 'bad_value' END),
           lambda z: z IS NOT NULL)[1]
    END AS reason
  FROM q
)
SELECT line_id, dataset, line,
  CASE WHEN skipped THEN 'skipped' WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS outcome,
  reason,
  CASE WHEN NOT skipped AND reason IS NULL THEN lab END AS label,
  CASE WHEN NOT skipped AND reason IS NULL THEN
    list_transform(list_filter(list_zip(idx, val), lambda e: e[2] <> 0), lambda e: e[1]::INTEGER) END AS indices,
  CASE WHEN NOT skipped AND reason IS NULL THEN
    list_transform(list_filter(list_zip(idx, val), lambda e: e[2] <> 0), lambda e: e[2]) END AS "values",
  CASE WHEN NOT skipped AND reason IS NULL THEN coalesce(list_max(idx), 0)::INTEGER END AS max_index
FROM r
"""

SCAN_ROWS_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL})
SELECT line_id, dataset, label, indices, "values" FROM c WHERE outcome = 'valid'
"""

REJECTED_LINES_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL})
SELECT line_id, dataset, reason, line FROM c WHERE outcome = 'invalid'
"""

DATASET_PROFILE_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL})
SELECT dataset,
  count(*)::BIGINT AS n_lines,
  count(*) FILTER (WHERE outcome = 'skipped')::BIGINT AS n_skipped,
  count(*) FILTER (WHERE outcome = 'valid')::BIGINT AS n_valid,
  count(*) FILTER (WHERE outcome = 'invalid')::BIGINT AS n_invalid,
  coalesce(max(max_index), 0)::INTEGER AS n_features,
  count(DISTINCT label)::BIGINT AS n_labels,
  min(label) AS label_min,
  max(label) AS label_max
FROM c GROUP BY dataset
"""

# The split rule in DuckDB: first 8 hex digits of md5('12345:' || line_id).
TRAIN_TEST_SPLIT_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL})
SELECT line_id, dataset,
  CASE WHEN ('0x' || substr(md5('12345:' || line_id::VARCHAR), 1, 8))::BIGINT % 10000 < 7000
       THEN 'train' ELSE 'test' END AS split
FROM c WHERE outcome = 'valid'
"""

# DuckDB: valid rows with their split, the input of the hold-out baselines.
SPLIT_ROWS_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL})
SELECT line_id, dataset, label,
  CASE WHEN ('0x' || substr(md5('12345:' || line_id::VARCHAR), 1, 8))::BIGINT % 10000 < 7000
       THEN 'train' ELSE 'test' END AS split
FROM c WHERE outcome = 'valid'
"""
