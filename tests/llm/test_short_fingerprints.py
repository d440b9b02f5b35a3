"""Fingerprints of short texts. All texts here are made up for the tests."""

from kestrel.llm import fingerprints


def test_short_texts_with_equal_openings_differ(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(8)) + end) for i in range(60) for end in (" one", " two")]
    anchors = {}
    for row in fingerprints.add_anchors(spark.createDataFrame(rows, "id long, text string"), "text").collect():
        assert len(row.anchors) == len(row.positions) > 0
        anchors.setdefault(row.id, set()).add(tuple(row.anchors))
    # In two of seven texts the first run is chosen by its own words; only then may it stand alone.
    assert sum(len(different) == 1 for different in anchors.values()) < 60 * 0.4
