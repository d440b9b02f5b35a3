"""Documents that were loaded more than once. All texts here are made up for the tests."""

from collections import Counter

from kestrel.llm import mixing, near_duplicates

SCHEMA = "doc_id long, text string, source string"


def text(word, n=40):
    return " ".join(f"{word}{i}" for i in range(n))


def test_one_row_of_each_class_stays(spark):
    rows = [(1, text("a"), "x")] * 4 + [(2, text("b"), "x"), (3, text("a"), None), (5, text("c"), None)] + [(5, text("c"), "x")] * 2
    # One document of two texts, of which the first is a copy of document 1.
    rows += [(7, text("a"), "x"), (7, text("d"), "x")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((row.doc_id, row.text) for row in kept) == [(1, text("a")), (2, text("b")), (5, text("c"))]


def test_repeated_rows_are_taken_as_planned(spark):
    rows = [(i // 3, text("w", 10 + i // 3), "abc"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    planned = Counter()
    for row in mixing.mix_sources(docs).collect():
        planned[row.doc_id, row.source] += row.repeats
    taken = Counter((row.doc_id, row.source) for row in mixing.repeat_documents(docs).collect())
    assert taken == +planned
    sizes = {(row.doc_id, row.source): row for row in mixing.mix_sources(docs).collect()}
    assert all(row.repeats <= mixing.MAX_EPOCHS for row in sizes.values())
