"""Notices of whole licence texts, SPDX lines and notices of the caller's own. Texts are made up for the tests."""

import pytest

from kestrel.llm import licenses

CASES = [
    ("// SPDX-License-Identifier: GPL-3.0-or-later\nint main() {}", "gpl-3"),
    ("# SPDX-License-Identifier: ISC", "isc"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007", "agpl-3"),
    ("Copyright (c) A. Nyone\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that", "isc"),
    ("Copyright (c) A. Nyone\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated", "mit"),
    ("Mozilla Public License Version 2.0\n====", "mpl-2"),
    ("SPDX identifiers name a license", ""),
    (None, ""),
]


def labels(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.labels for row in licenses.scan_licenses(docs, **options).orderBy("doc_id").collect()]


def test_whole_texts_and_spdx_lines(spark):
    assert labels(spark, [text for text, _ in CASES]) == [label for _, label in CASES]


def test_notices_from_a_table(spark):
    rows = [
        ("house", "For use inside Example House only; do not pass on.", "inside Example House", None),
        ("open-data", "Open Data Terms 7", "Open Data Terms", True),
        (None, "no label", "no label", True),
    ]
    notices = licenses.read_notices(spark.createDataFrame(rows, "label string, notice string, key_phrase string, named boolean"))
    texts = ["Note: for use inside Example House only, do not pass on", "inside example house", "see the open data terms", "under the MIT license"]
    assert labels(spark, texts, notices=notices) == ["house", "", "open-data", "mit"]
    assert labels(spark, texts, notices=[]) == ["", "", "", "mit"]


def test_a_key_phrase_outside_its_notice_is_refused(spark):
    with pytest.raises(ValueError):
        labels(spark, ["text"], notices=[licenses.Notice("x", "some words", "other words")])
