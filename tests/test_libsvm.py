"""LIBSVM scan: valid, skipped and rejected lines; write and read back."""

import duckdb
from pyspark.sql import functions as F

from kestrel.plans.libsvm_jobs import CLASSIFIED_LINES_SQL
from kestrel.sources.libsvm import (
    classify_lines,
    read_libsvm_text,
    scan_rows,
    write_libsvm,
)

# Made-up LIBSVM lines covering every rule, one per case.
LINES = [
    (1, "quality/a.txt", "1 1:0.5 3:2"),
    (2, "quality/a.txt", "# a comment"),
    (3, "quality/a.txt", ""),
    (4, "quality/a.txt", "   \t "),
    (5, "quality/a.txt", "0 2:1.5e-01 4:0 7:3  "),
    (6, "quality/a.txt", "1"),
    (7, "quality/a.txt", "0 0:1.0 2:3"),
    (8, "quality/a.txt", "1 5:1 3:2"),
    (9, "quality/a.txt", "1 2:NaN"),
    (10, "quality/a.txt", "1 2:n/a"),
    (11, "quality/a.txt", "-1 2:1"),
    (12, "quality/a.txt", "2 2:1"),
    (13, "species/a.txt", "2 1:1 2:2 3:3 4:4"),
    (14, "shipping/a.txt", "42.5 1:1 9:0"),
    (15, "quality/a.txt", "1 2:1 2:5"),
    (16, "quality/a.txt", "1 x:1"),
    (17, "quality/a.txt", "1 3:"),
    (18, "quality/a.txt", "nan 1:1"),
    (19, "quality/a.txt", "1 2:1 3:Infinity"),
    (20, "dose/a.txt", "\t0.25 1:0.5\t"),
    (21, "quality/a.txt", "1 2:1e400"),
    (22, "quality/a.txt", "0 1:-0 2:-0.0"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "line_id bigint, file_name string, line string")


def test_outcomes_and_reasons(spark):
    got = {r["line_id"]: r for r in classify_lines(lines_df(spark)).collect()}
    assert {i for i, r in got.items() if r["outcome"] == "skipped"} == {2, 3, 4}
    reasons = {i: r["reason"] for i, r in got.items() if r["outcome"] == "invalid"}
    assert reasons == {
        7: "bad_index",
        8: "index_order",
        9: "bad_value",
        10: "bad_value",
        11: "bad_label",
        12: "bad_label",
        15: "index_order",
        16: "bad_token",
        17: "bad_token",
        18: "bad_label",
        19: "bad_value",
        21: "bad_value",
    }
    assert got[5]["indices"] == [2, 7] and got[5]["values"] == [0.15, 3.0]
    assert got[5]["max_index"] == 7
    assert got[6]["indices"] == [] and got[6]["label"] == 1.0
    assert got[14]["max_index"] == 9 and got[14]["indices"] == [1]
    assert got[20]["dataset"] == "dose" and got[20]["label"] == 0.25
    assert got[22]["indices"] == [] and got[22]["max_index"] == 2


def test_matches_reference_sql(spark):
    rows = classify_lines(lines_df(spark)).select(
        "line_id", "outcome", "reason", "label", "indices", "values", "max_index"
    )
    got = sorted(tuple(r) for r in rows.collect())
    con = duckdb.connect()
    con.register("svm_lines_src", lines_df(spark).toPandas())
    con.execute("CREATE VIEW svm_lines AS SELECT * FROM svm_lines_src")
    want = con.execute(
        f"SELECT line_id, outcome, reason, label, indices, \"values\", max_index FROM ({CLASSIFIED_LINES_SQL})"
    ).fetchall()
    want = sorted(tuple(list(x) if isinstance(x, list) else x for x in r) for r in want)
    assert got == want


def test_write_then_read_gives_same_rows(spark, scratch):
    rows = scan_rows(classify_lines(lines_df(spark)))
    write_libsvm(rows, scratch + "/out")
    again = scan_rows(classify_lines(read_libsvm_text(spark, scratch + "/out")))
    key = ["dataset", "label", "indices", "values"]
    a = sorted(tuple(r) for r in rows.select(*key).collect())
    b = sorted(tuple(r) for r in again.select(*key).collect())
    assert a == b


def test_write_refuses_existing_folder(spark, scratch):
    rows = scan_rows(classify_lines(lines_df(spark)))
    write_libsvm(rows, scratch + "/out")
    try:
        write_libsvm(rows, scratch + "/out")
    except FileExistsError:
        pass
    else:
        raise AssertionError("an existing folder must be refused")
    write_libsvm(rows, scratch + "/out", overwrite=True)


def test_scan_of_table_matches_sql(spark, data_dir):
    from kestrel.plans.libsvm_jobs import SCAN_ROWS_SQL
    from kestrel.sources.tables import read_table

    folder = f"{data_dir}/sf0.001"
    got = scan_rows(classify_lines(read_table(spark, folder, "svm_lines")))
    got = sorted((r["line_id"], r["label"], tuple(r["indices"]), tuple(r["values"])) for r in got.collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW svm_lines AS SELECT * FROM read_parquet('{folder}/svm_lines.parquet')")
    want = sorted(
        (r[0], r[2], tuple(r[3]), tuple(r[4])) for r in con.execute(SCAN_ROWS_SQL).fetchall()
    )
    assert got == want
