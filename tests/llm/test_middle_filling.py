"""Fill-in-the-middle against a plain regular expression. All texts are made up."""

import hashlib
import random
import re

import numpy as np

from kestrel.llm import middle_filling as M

SCHEMA = "doc_id long, text string, n string, output string"


def by_hand(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    text, n = text or "", len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    lo, hi = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:lo], units[lo:hi], units[hi:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_the_regular_expression(spark):
    rng = random.Random(3)
    alphabet = ["word", "A", " ", "\n", "é", "漢", "😀", "7", "<", "S", ">", "x" * 700, "\x00"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "a", "<P>", "see <M> here", "<S", "z" * 5000, "漢" * 5000, "a1" * 40_000]
    rows = [(i, t, "n", None) for i, t in enumerate(texts)] + [(None, "no id", None, None), (5, texts[5], None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = M.fill_in_middle(docs).withColumn("back", M.restored()).collect()
    columns = ("n", "form", "prefix_chars", "middle_chars", "output")
    assert sorted(map(repr, ((r["doc_id"], *(r[c] for c in columns)) for r in out))) == sorted(
        repr((i, *by_hand(i, t))) for i, t, *_ in rows
    )
    assert {r["form"] for r in out} == {"plain", "psm", "spm"}
    assert sorted(r["back"] for r in out) == sorted(t or "" for _, t, *_ in rows)


def test_tree_finds_items_after_changes():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 33):
        counts = rng.integers(0, 4, (size, 2))
        tree = M.FenwickTree(counts.copy())
        for _ in range(5):
            block, change = rng.integers(size), rng.integers(0, 3, 2)
            counts[block] += change
            tree.add(block, change)
            owners = np.repeat(np.arange(size), counts[:, 0])
            for rank, owner in enumerate(owners):
                found, before = tree.find(rank)
                assert found == owner and before.tolist() == counts[:owner].sum(axis=0).tolist()
            assert tree.find(len(owners))[0] == size


def test_empty_table(spark):
    assert M.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
