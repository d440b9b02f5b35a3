"""Licence scan with a positional index of rare words.

Licence notices are kept as word sequences. Of every notice's key phrase, the words that
are rarest in the scanned corpus (highest inverse document frequency) form the index: each
word points to the notices that hold it and its position there. A file's indexed words vote
for (notice, start) pairs, where start is the word's position in the file less its
position in the notice; it is negative if the file begins in the middle of a notice. Starts
with enough votes are checked: the notice's key phrase must stand exactly at its place and,
unless it names the licence, most other words at theirs.

Everything is a column expression over one row, so a scan needs no shuffle and files
without an indexed word cost little more than splitting them into words.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_VOTES = 2  # also the indexed words per notice: a match has the whole key phrase, so all of them vote
MIN_SHARE = 0.6

# Phrases that settle a licence by themselves, and the label each gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Notice(NamedTuple):
    """A notice to look for: lower-case words joined by one space."""

    label: str
    words: str
    key: str  # phrase of the notice that must be present in full
    named: bool = False  # the key phrase names the licence, whatever stands around it


def _named(label: str, words: str) -> Notice:
    return Notice(label, words, words, True)


# SPDX identifiers, in words, and the label of each licence.
SPDX = {
    "agpl 3 0": "agpl-3",
    "apache 2 0": "apache-2",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by 4 0": "cc-by",
    "cc by nc 4 0": "cc-by-nc",
    "cc by sa 4 0": "cc-by-sa",
    "cc0 1 0": "cc0",
    "gpl 2 0": "gpl-2",
    "gpl 3 0": "gpl-3",
    "isc": "isc",
    "lgpl 2 1": "lgpl",
    "lgpl 3 0": "lgpl",
    "mit": "mit",
    "mpl 2 0": "mpl-2",
    "unlicense": "unlicense",
    "zlib": "zlib",
}

# Notices of well-known licences: short ones, and passages of the licences' whole texts.
NOTICES = [
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person obtaining"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    _named("agpl-3", "gnu affero general public license version 3"),
    _named("gpl-3", "gnu general public license version 3"),
    _named("gpl-2", "gnu general public license version 2"),
    _named("lgpl", "gnu lesser general public license"),
    Notice("agpl-3", "under the terms of the gnu affero general public license as published by the free software foundation either version 3", "gnu affero general public license"),
    Notice("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3", "either version 3"),
    Notice("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2", "either version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications", "including commercial applications"),
    _named("mpl-2", "mozilla public license v 2"),
    _named("mpl-2", "mozilla public license version 2"),
    _named("cc-by-nc", "cc by nc"),
    _named("cc-by-sa", "cc by sa"),
    _named("cc-by", "creative commons attribution 4"),
    *(_named(label, f"spdx license identifier {name}") for name, label in SPDX.items()),
]
MOST_NOTICES = 2_000  # notices travel to every task


def license_words(text: Column) -> Column:
    """Words of ``text`` with A to Z in lower case; NULL and empty texts have none."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.filter(F.split(lower, BETWEEN_WORDS), lambda word: word != "")


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def read_notices(table: DataFrame) -> list[Notice]:
    """Notices from a table ``label, notice, key_phrase, named``, for ``scan_licenses``.

    Notices and key phrases are texts as they stand in files. Rows without a label, notice
    or key phrase are left out; ``named`` is false if NULL. Fails above ``MOST_NOTICES`` rows.
    """
    as_words = lambda column: F.array_join(license_words(F.col(column)), " ").alias(column)
    rows = table.select("label", as_words("notice"), as_words("key_phrase"), F.coalesce("named", F.lit(False)).alias("named"))
    rows = rows.where("label != '' and notice != '' and key_phrase != ''").distinct().limit(MOST_NOTICES + 1).collect()
    if len(rows) > MOST_NOTICES:
        raise ValueError(f"more than {MOST_NOTICES} licence notices")
    return sorted(Notice(*row) for row in rows)


def _key_start(notice: Notice) -> int:
    """Position of the key phrase among the notice's words."""
    before, found, _ = f" {notice.words} ".partition(f" {notice.key} ")
    if not found or len(set(notice.key.split())) < MIN_VOTES:
        raise ValueError(f"the key phrase must stand in its notice and have {MIN_VOTES} different words: {notice}")
    return len(before.split())


def rare_words(docs: DataFrame, text_col: str = "text", notices: list[Notice] = NOTICES) -> list[list[str]]:
    """For each notice, the words of its key phrase that the fewest documents of ``docs`` contain.

    Counts all documents; only the phrases' own vocabulary reaches Spark's driver.
    """
    vocabulary = sorted({word for notice in notices for word in notice.key.split()})
    present = docs.select(F.explode(F.array_intersect(license_words(F.col(text_col)), _literals(vocabulary))).alias("word"))
    found = {row["word"]: row["count"] for row in present.groupBy("word").count().collect()}
    return [sorted(set(notice.key.split()), key=lambda word: (found.get(word, 0), word))[:MIN_VOTES] for notice in notices]


def _stands_at(words: Column, start: Column, phrase: Column) -> Column:
    """True if ``phrase`` stands in ``words`` from position ``start`` on (the first word is 0)."""
    return F.when(start >= 0, F.slice(words, start + 1, F.size(phrase)) == phrase).otherwise(False)


def _base_places(words: Column, hits: Column) -> Column:
    """Every place of a settling phrase, as (start, label)."""
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        rare = {"mit", "apache", "nc"}.intersection(parts).pop()
        back = parts.index(rare)
        here = F.filter(
            hits, lambda hit: (hit["word"] == rare) & _stands_at(words, hit["at"] - back, _literals(parts))
        )
        found.append(F.transform(here, lambda hit: F.struct((hit["at"] - back).alias("start"), F.lit(label).alias("label"))))
    return F.concat(*found)


def _notice_matches(words: Column, starts: Column, notices: list[Notice], longest: int) -> Column:
    """Verified notices among voted starts, as (label, share of the notice's words in place).

    A start is one number: the notice's number times 2**40, plus the start, plus ``longest``
    to keep it from being negative.
    """
    known = F.array(*[
        F.struct(
            F.lit(notice.label).alias("label"),
            _literals(notice.words.split()).alias("words"),
            _literals(notice.key.split()).alias("key"),
            F.lit(_key_start(notice)).alias("key_at"),
            F.lit(notice.named).alias("named"),
        )
        for notice in notices
    ]).cast("array<struct<label:string,words:array<string>,key:array<string>,key_at:int,named:boolean>>")
    places = F.transform(starts, lambda s: F.struct(
        F.get(known, F.shiftright(s, 40).cast("int")).alias("notice"),
        (s.bitwiseAND((1 << 40) - 1) - longest).cast("int").alias("start"),
    ))
    keyed = F.filter(places, lambda p: _stands_at(words, p["start"] + p["notice"]["key_at"], p["notice"]["key"]))

    def share(p):
        in_place = F.filter(p["notice"]["words"], lambda word, k: F.get(words, p["start"] + k) == word)
        return F.size(in_place) / F.size(p["notice"]["words"])

    matches = F.transform(keyed, lambda p: F.struct(p["notice"]["label"].alias("label"), p["notice"]["named"].alias("named"), share(p).alias("share")))
    return F.filter(matches, lambda match: match["named"] | (match["share"] >= MIN_SHARE))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: list[Notice] = NOTICES) -> DataFrame:
    """Licences of every document, by settling phrases and by ``notices``.

    Columns: the id, ``n_words``, ``n_base`` (places of settling phrases), ``first_word``
    and ``last_word`` (their smallest and largest start, NULL without one),
    ``base_labels`` and ``labels`` (sorted, joined by commas, empty without any) and
    ``score``: 1 with a settling phrase, else the best share of a notice's words found in
    place. Every row is judged by itself, repeated rows and ids included; NULL and empty
    texts have no words.
    """
    longest = max((len(notice.words.split()) for notice in notices), default=0)
    postings = {word: [] for word in ("apache", "mit", "nc")}
    for i, (notice, rare) in enumerate(zip(notices, rare_words(docs, text_col, notices))):
        for at, word in enumerate(notice.words.split()):
            if word in rare:
                postings.setdefault(word, []).append((i << 40) + longest - at)
    indexed = sorted(postings)
    entries = F.create_map(*[x for word, places in postings.items() for x in (F.lit(word), F.array(*map(F.lit, places)).cast("array<bigint>"))])

    words = docs.select(F.col(id_col), license_words(F.col(text_col)).alias("_words"))
    located = F.transform("_words", lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    nothing = F.array().cast("array<struct<at:int,word:string>>")
    hits = F.when(
        F.arrays_overlap("_words", _literals(indexed)),
        F.filter(located, lambda hit: F.array_contains(_literals(indexed), hit["word"])),
    ).otherwise(nothing)
    votes = F.flatten(F.transform("_hits", lambda hit: F.transform(F.element_at(entries, hit["word"]), lambda place: place + hit["at"])))
    enough = F.filter(
        "_votes", lambda vote, i: (i >= MIN_VOTES - 1) & (F.get("_votes", i - (MIN_VOTES - 1)) == vote)
    )
    found = (
        words.withColumn("_hits", hits)
        .withColumn("_votes", F.array_sort(votes))
        .withColumn("_base", _base_places(F.col("_words"), F.col("_hits")))
        .withColumn("_starts", F.array_distinct(enough))
        .withColumn("_notices", _notice_matches(F.col("_words"), F.col("_starts"), notices, longest))
    )
    base_labels = F.transform("_base", lambda place: place["label"])
    labels = F.concat(base_labels, F.transform("_notices", lambda match: match["label"]))
    best = F.coalesce(F.array_max(F.transform("_notices", lambda match: match["share"])), F.lit(0.0))
    starts = F.transform("_base", lambda place: place["start"].cast("long"))
    joined = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    return found.select(
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        F.size("_base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base_labels).alias("base_labels"),
        joined(labels).alias("labels"),
        F.when(F.size("_base") > 0, 1.0).otherwise(best).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence scan of every row of ``documents``."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
