"""Loading LIBSVM text files from a path. The lines are made up for the test."""

import gzip
import os

import pytest

from kestrel.sources.libsvm import load_libsvm_files


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    opener = gzip.open if name.endswith(".gz") else open
    with opener(f"{folder}/{name}", "wb") as out:
        out.write(text.encode())
    return f"{folder}/{name}"


def plain(rows):
    return sorted((r["label"], r["indices"], r["values"]) for r in rows.collect())


def test_file_folder_and_list_of_files(spark, scratch):
    one = write(scratch + "/in", "a.txt", "1 1:0.5 7:0\r\n# note\n\n-1 2:3 \n1 2:3 2:4\n")
    two = write(scratch + "/in", "b.txt.gz", "1 1:0.5\n0 x\n2.5")
    rows = [(-1.0, [2], [3.0]), (1.0, [1], [0.5])]
    loaded = load_libsvm_files(spark, one, scratch + "/one")
    assert plain(loaded.rows) == rows
    assert loaded.n_features == 7 and {r["n_features"] for r in loaded.rows.collect()} == {7}
    assert [(r["reason"], r["line"], os.path.basename(r["file"])) for r in loaded.rejects.collect()] == [
        ("index_order", "1 2:3 2:4", "a.txt")
    ]
    for i, path in enumerate([scratch + "/in", [one, two]]):
        both = load_libsvm_files(spark, path, f"{scratch}/both-{i}")
        assert plain(both.rows) == sorted([*rows, (1.0, [1], [0.5]), (2.5, [], [])])
        assert both.rejects.count() == 2


def test_given_width_and_classes(spark, scratch):
    path = write(scratch, "a.txt", "1 3:1\n0 1:1\n5 1:1\n")
    loaded = load_libsvm_files(spark, path, scratch + "/wide", n_features=10, classes=(0.0, 1.0))
    assert loaded.n_features == 10 and loaded.rows.count() == 2
    assert [r["reason"] for r in loaded.rejects.collect()] == ["bad_label"]
    with pytest.raises(ValueError, match="index 3"):
        load_libsvm_files(spark, path, scratch + "/narrow", n_features=2)
    with pytest.raises(FileExistsError):
        load_libsvm_files(spark, path, scratch + "/wide")


def test_no_valid_line(spark, scratch):
    loaded = load_libsvm_files(spark, write(scratch, "a.txt", "# nothing\n"), scratch + "/none")
    assert loaded.n_features == 0 and loaded.rows.count() == 0
