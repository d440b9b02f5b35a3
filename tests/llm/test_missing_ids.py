"""Documents without an id. All texts here are made up for the tests."""

from kestrel.llm import mixing, near_duplicates

SCHEMA = "doc_id long, text string, source string"


def text(word, n=40):
    return " ".join(f"{word}{i}" for i in range(n))


def test_documents_without_an_id_are_kept_and_deduplicated(spark):
    texts = [text("a"), text("b"), text("b"), text("b") + " more", text("c"), None]
    docs = spark.createDataFrame([(1, text("a"), "x")] + [(None, t, "x") for t in texts], SCHEMA).repartition(3)
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(classes) == 7 and sum(row.doc_id is None for row in classes) == 6
    assert len({row.class_id for row in classes}) == 4
    kept = [(row.doc_id, (row.text or "")[:2]) for row in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a0"), (None, "b0"), (None, "c0"), (None, "")], key=str)


def test_documents_without_an_id_are_mixed(spark):
    docs = spark.createDataFrame([(None, text("w", 10 + i), "abc"[i % 3]) for i in range(90)], SCHEMA)
    planned = sum(row.repeats for row in mixing.mix_sources(docs).collect())
    mixed = mixing.repeat_documents(docs)
    assert mixed.count() == planned > 0 and mixed.distinct().count() > 45
