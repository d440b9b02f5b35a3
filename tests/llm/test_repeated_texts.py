"""Exact deduplication against a dictionary of texts. All texts are made up."""

import hashlib
import re

import numpy as np

from kestrel.llm import repeated_texts as R

SCHEMA = "doc_id long, text string, digest string, row long"


def bare(text):
    return re.sub(r"[ \t-\r]", "", text or "")


def brute_force(rows):
    """Per row: id of the row that stays, number of rows with the text, digest."""
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    return sorted(
        (str(doc_id), str(None if min(groups[bare(text)])[1] else min(groups[bare(text)])[2]), len(groups[bare(text)]),
         hashlib.sha256(bare(text).encode()).hexdigest())
        for doc_id, text, *_ in rows
    )


def test_perfect_hash_fills_every_slot():
    for n in (1, 2, 3, 10, 1000, 5000):
        digests = np.frombuffer(b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(n)), np.uint8).reshape(-1, 32)
        slots = R._slots(R._words(digests), R.perfect_hash(digests), n)
        assert sorted(slots.tolist()) == list(range(n))


def test_repeats_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(R, "TEXTS_PER_SHARD", 40)
    rows = [(i, f"text number {i % 70}" + " " * (i % 3), "x", 5) for i in range(300)]
    rows += [(1000 + i, "copied  by a third", None, 5) for i in range(200)]  # a no-break space is no white space here
    rows += [(2000, None, None, None), (2001, "", None, None), (2002, " \n\t\x0b\f\r", None, None), (2003, "\x1c", None, None)]
    rows += [(None, "without an id", None, None), (None, "without an id", None, None), (2004, "漢 字" * 9000, None, None), (2004, "漢 字" * 9000, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = R.find_repeats(docs).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in found) == brute_force(rows)
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len({bare(text) for _, text, *_ in rows}) == len({r["text_sha256"] for r in kept})
    assert all(r["doc_id"] == r["keep_id"] for r in kept)

    left = R.drop_repeats(docs)
    assert left.columns == docs.columns
    assert sorted(bare(r["text"]) for r in left.collect()) == sorted({bare(text) for _, text, *_ in rows})


def test_texts_of_earlier_loads_are_repeats(spark):
    earlier = spark.createDataFrame([(1, "a b", None, None), (2, "ab", None, None), (3, "only then", None, None)], SCHEMA)
    new = spark.createDataFrame([(7, "ab", None, None), (8, "new", None, None), (9, "n ew", None, None), (10, None, None, None)], SCHEMA)
    rows = {r["doc_id"]: r for r in R.find_repeats(new, earlier).collect()}
    assert [(rows[i]["keep_id"], rows[i]["kept"], rows[i]["group_size"]) for i in (7, 8, 9, 10)] == [
        (1, False, 2), (9, False, 2), (9, True, 2), (10, True, 1)
    ]
    assert sorted(str(r["text"]) for r in R.drop_repeats(new, earlier).collect()) == ["None", "n ew"]


def test_empty_table(spark):
    assert R.find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
