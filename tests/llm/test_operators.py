"""Training-data operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import io
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from kestrel.llm import (
    byte_bpe,
    fingerprints,
    html_text,
    licenses,
    mixing,
    near_duplicates,
    quality_model,
    quality_rules,
    token_files,
    toxicity,
)
from kestrel.llm.bytewords import find_words

SCHEMA = "doc_id long, text string, source string, n_chars long, score double, id long"
SYLLABLES = "an be cor du el fin gra hol is jun kel mor né ôt pra".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    plain = [prose(rng, rng.randint(5, 120)) for _ in range(60)]
    copies = [plain[0], plain[0], plain[1] + " tail", "start " + plain[1]]
    odd = [None, "", " \n\t ", "one", "a\n\nb  c d \x1c e", "漢字 😀 " * 30, "w " * 3000, "x" * 20000, "a\na\n a\na"]
    return plain + copies + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns ``score`` and ``id`` clash with names that operators use."""
    rows = [(i * 7, t, [None, "a", "b", "c"][i % 4], len(t or "") or None, 0.5, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_rule_statistics(docs, texts):
    got = by_id(quality_rules.apply_rules(docs))
    for i, text in enumerate(texts):
        words, seen, repeats = words_of(text), set(), 0
        for line in (text or "").split("\n"):
            if words_of(line):
                repeats += line in seen
                seen.add(line)
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        row = got[i * 7]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), repeats, len(covered),
        )
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def shingle_bag(text):
    words = words_of(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicate_classes_match_all_pairs(docs, texts):
    bags = [shingle_bag(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            shared = (bags[i] & bags[j]).total()
            if shared >= 0.8 * (bags[i] | bags[j]).total():
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = by_id(near_duplicates.near_duplicate_classes(docs))
    assert {i: got[i * 7].class_id for i in range(len(texts))} == {i: root(i) * 7 for i in range(len(texts))}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {root(i) * 7 for i in range(len(texts))}


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(3)
    bags, truth = [], []
    for _ in range(80):
        keys = np.sort(rng.integers(0, 2**62, 40).astype(np.uint64))
        a = rng.integers(1, 12, 40)
        b = np.where(rng.random(40) < 0.3, rng.integers(1, 20, 40), a)
        bags += [(keys, a), (keys, b)]
        truth.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    found = near_duplicates.signatures(bags)
    assert abs((found[::2] == found[1::2]).mean() - np.mean(truth)) < 0.015


@pytest.fixture(scope="module")
def bpe():
    with open(byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return byte_bpe._Encoder(file.read()).bpe


def test_bpe_matches_tiktoken_and_decodes(spark, docs, texts, bpe):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    theirs = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    path = byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    got = by_id(byte_bpe.decode(byte_bpe.encode(docs, path), path))
    for i, text in enumerate(texts):
        assert got[i * 7].token_ids == theirs.encode_ordinary(text or "")
        assert bytes(got[i * 7].decoded) == (text or "").encode()


def test_bpe_append_and_edit(bpe):
    rng = random.Random(5)
    for _ in range(200):
        piece = "".join(rng.choices("abcdefé'. 漢", k=rng.randint(1, 60))).encode()
        last = bpe.prefixes(piece)
        assert bpe.prefixes(piece + b"more", last) == bpe.prefixes(piece + b"more")
        start = rng.randint(0, len(piece))
        end = rng.randint(start, len(piece))
        edited, changed = bpe.edit(piece, last, start, end, b"new")
        assert edited == piece[:start] + b"new" + piece[end:]
        assert changed == bpe.prefixes(edited)


def test_token_files_hold_every_document(docs, texts, scratch):
    path = token_files.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(docs, scratch + "/tokens", path, end_id=2)
    got, start = by_id(token_files.read_token_files(manifest, scratch + "/tokens")), 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        row = got[i * 7]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(bytes(row.tokens)) == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_damaged_frame_is_noticed():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    writer.add(5, b"\1\0\0\0" * 9)
    writer.add(8, b"\2\0\0\0")
    writer.finish()
    file = token_files.TokenFile(io.BytesIO(out.getvalue()))
    assert file.ids.tolist() == [5, 8] and file.tokens(1) == b"\2\0\0\0"
    file.entries = file.entries.copy()
    file.entries["checksum"][0] ^= 1
    with pytest.raises(ValueError):
        file.tokens(0)


def test_license_places(docs, spark):
    rows = [
        (1, "Released under the MIT License. Then, Apache License, Version 2.0; under-the MIT license"),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "mit license apache cc by"),
        (4, None),
        (5, "CC BY-NC"),
    ]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 1, 11, "apache-2,mit")
    assert (got[2].n_base, got[2].labels, got[2].first_word) == (0, "gpl-3", None)
    assert (got[3].labels, got[4].n_words, got[4].labels) == ("", 0, "")
    assert (got[5].base_labels, got[5].first_word, got[5].score) == ("cc-by-nc", 0, 1.0)
    assert licenses.scan_licenses(docs).count() == docs.count()


def test_source_mix_follows_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice(["a"] * 8 + ["b", "c", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = by_id(mixing.mix_sources(docs))
    size, taken, target = Counter(), Counter(), {}
    for i, _, source in rows:
        size[source] += got[i].size
        taken[source] += got[i].size * got[i].repeats
        target[source] = got[i].target
        assert got[i].repeats <= 3
    # Water-filling by hand: raise the level until the total is placed.
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    low, high = 0.0, float(sum(size.values()))
    for _ in range(200):
        level = (low + high) / 2
        placed = sum(min(3 * size[s], level * w) for s, w in weights.items())
        low, high = (level, high) if placed < sum(size.values()) else (low, level)
    for source, weight in weights.items():
        assert target[source] == pytest.approx(min(3 * size[source], high * weight))
        assert abs(taken[source] - target[source]) <= 30
    assert by_id(mixing.mix_sources(docs.repartition(7))) == got
    assert mixing.repeat_documents(docs).count() == sum(r.repeats for r in got.values())


def test_fingerprints_and_edits(docs, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 10)  # several ranges of ids
    got = by_id(fingerprints.compare_with_edits(docs))
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert got[i * 7].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i * 7].n_chars == len(text)
        if len(text.split()) > 60 and i < 60:
            assert 0.35 < got[i * 7].near_edited < 1 and got[i * 7].near_next < 0.2
    assert got[0].fingerprint == got[60 * 7].fingerprint


def test_visible_text():
    page = """<title>no</title><h1>A &amp; b</h1><p>One<p>two <b>bold</b><ul><li>x<li>y<ol><li>z</ol></ul>
    <table><tr><th>Name<th>N<tr><td>Fig tree<td>23</table><div style="display: none">no</div><p hidden>no"""
    assert html_text.visible_text(page) == "A & b\n\nOne\n\ntwo bold\n\n- x\n- y\n  1. z\n\nName      N\nFig tree  23"
    assert html_text.visible_text(None) == html_text.visible_text("") == ""
    assert html_text.visible_text("<div>" * 20000 + "deep") == "deep"
    assert html_text.visible_text("<table><tr><td>" * 500 + "deep").strip() == "deep"
    assert html_text.visible_text("a < b <3 <!-- no") == "a < b <3"


def labelled(spark):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(900):
        toxic, bad = i % 5 == 0, i % 4 == 0
        words = prose(rng, rng.randint(20, 60)).split()
        if bad:
            words = [w + rng.choice(["***", "$$$"]) for w in words]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["vilewretch", "dumbclod"]))
        rows.append((i, " ".join(words), len(words) * 5))
        labels.append((i, int(not bad), int(toxic)))
    labels += [(9000, None, None), (9001, 1, 1)]
    return (
        spark.createDataFrame(rows + [(9000, None, None), (9002, "", 0)], "doc_id long, text string, n_chars long"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_toxicity_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    model = toxicity.fit_toxicity(docs, labels, ~toxicity.is_held_out())
    got = by_id(toxicity.score_toxicity(docs.withColumn("score", docs.doc_id), model))
    held = {r.doc_id for r in docs.where(toxicity.is_held_out()).collect()} - {9000, 9002}
    assert sum(got[i].predicted == (i % 5 == 0) for i in held) > 0.95 * len(held)
    assert got[9000].predicted == got[9002].predicted == 0
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(not r.predicted for r in got.values())


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    model = quality_model.fit_quality(docs, labels, ~quality_model.is_held_out())
    got = by_id(quality_model.score_quality(docs, model))
    held = {r.doc_id for r in docs.where(quality_model.is_held_out()).collect()} - {9000, 9002}
    assert sum(got[i].predicted == (i % 4 != 0) for i in held) > 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    path = byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    assert quality_rules.apply_rules(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert fingerprints.compare_with_edits(none).count() == 0
    assert byte_bpe.encode(none, path).count() == 0
    manifest = token_files.write_token_files(none, scratch + "/none", token_files.tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_files.read_token_files(manifest, scratch + "/none").count() == 0


def test_words_of_adjacent_texts_stay_apart():
    data = np.frombuffer(b"ab cd", dtype=np.uint8)
    assert find_words(data, np.array([0, 1, 1, 4, 5])).counts.tolist() == [1, 0, 2, 1]
