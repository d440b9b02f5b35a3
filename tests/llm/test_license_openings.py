"""Licence notices without their opening words. All texts here are made up for the tests."""

from kestrel.llm import licenses


def test_a_named_licence_needs_no_opening_words(spark):
    cases = [
        ("Licensed under the GNU General Public License version 3", "gpl-3"),
        ("GNU General Public License, version 3", "gpl-3"),
        ("Some words first. GNU General Public License version 2.", "gpl-2"),
        ("See the GNU Lesser General Public License", "lgpl"),
        ("Mozilla Public License, v. 2.0", "mpl-2"),
        ("(CC BY-SA)", "cc-by-sa"),
        ("Creative Commons Attribution 4.0", "cc-by"),
        ("use in source and binary forms, with or without modification, are permitted", "bsd"),
        ("in source and binary forms", ""),
        ("either version 3", ""),
        ("GNU General Public License", ""),
        ("the MIT license", "mit"),
        ("MIT license", ""),
    ]
    # Common words of the notices must not decide whether a short notice is found.
    common = ["gnu general public license version and 3 forms sa source"] * 20
    rows = list(enumerate([text for text, _ in cases] + common))
    got = {row.doc_id: row for row in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].labels for i in range(len(cases))] == [label for _, label in cases]
    assert all((got[i].score > 0) == bool(label) for i, (_, label) in enumerate(cases))
