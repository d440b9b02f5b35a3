"""Point lines: ``[x1, x2, x3]`` training points and ``(y), [x1, x2, x3]`` test points.

Parsing is a per-row projection with two anchored regular expressions. Lines
that match neither are malformed and go to a quarantine. A resent line repeats
its ``line_id`` with identical content, so one row per ``line_id`` is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import DECIMAL, is_finite

_S = r"[ \t]*"
_N = f"({DECIMAL})"
_BRACKET = rf"\[{_S}{_N}{_S},{_S}{_N}{_S},{_S}{_N}{_S}\]"
TRAIN_LINE = rf"^{_BRACKET}\z"
TEST_LINE = rf"^\({_S}{_N}{_S}\){_S},{_S}{_BRACKET}\z"

POINT_COLUMNS = ["line_id", "arrived_at", "kind", "label", "x"]


def classify_points(lines: DataFrame) -> DataFrame:
    """Every point line with ``kind`` ('train', 'test' or NULL when malformed).

    Returns ``line_id, arrived_at, line, kind, label, x``.
    """
    body = F.regexp_replace(F.col("line"), r"^[ \t]+|[ \t]+\z", "")
    df = lines.select("line_id", "arrived_at", "line", body.alias("_b"))

    def num(pattern: str, group: int):
        return F.regexp_extract(F.col("_b"), pattern, group).cast("double")

    is_train = F.col("_b").rlike(TRAIN_LINE)
    is_test = F.col("_b").rlike(TEST_LINE)
    x_train = F.array(num(TRAIN_LINE, 1), num(TRAIN_LINE, 2), num(TRAIN_LINE, 3))
    x_test = F.array(num(TEST_LINE, 2), num(TEST_LINE, 3), num(TEST_LINE, 4))
    df = df.select(
        "line_id",
        "arrived_at",
        "line",
        F.when(is_train, F.lit("train")).when(is_test, F.lit("test")).alias("_kind"),
        F.when(is_test, num(TEST_LINE, 1)).alias("_label"),
        F.when(is_train, x_train).when(is_test, x_test).alias("_x"),
    )
    finite = F.forall(F.col("_x"), lambda v: is_finite(v)) & (
        F.col("_label").isNull() | is_finite(F.col("_label"))
    )
    ok = F.col("_kind").isNotNull() & finite
    return df.select(
        "line_id",
        "arrived_at",
        "line",
        F.when(ok, F.col("_kind")).alias("kind"),
        F.when(ok, F.col("_label")).alias("label"),
        F.when(ok, F.col("_x")).alias("x"),
    )


def parse_points(lines: DataFrame) -> DataFrame:
    """Valid points, one row per ``line_id``: ``line_id, arrived_at, kind, label, x``."""
    c = classify_points(lines)
    return c.where(F.col("kind").isNotNull()).select(*POINT_COLUMNS).dropDuplicates(["line_id"])


def malformed_points(lines: DataFrame) -> DataFrame:
    """Malformed lines, one row per ``line_id``: ``line_id, arrived_at, line``."""
    c = classify_points(lines)
    return (
        c.where(F.col("kind").isNull())
        .select("line_id", "arrived_at", "line")
        .dropDuplicates(["line_id"])
    )
