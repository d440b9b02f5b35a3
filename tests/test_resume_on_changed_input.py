"""A state folder of an earlier run is refused once its input has changed (made-up links)."""

import pytest

from kestrel.operators import graph


def table(spark, pairs):
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    return graph.graph_vertices(spark.createDataFrame([(1,)], "account_id bigint"), edges), edges


@pytest.mark.parametrize("job", [graph.connected_components, graph.pagerank])
def test_changed_links_are_refused(spark, scratch, job):
    pairs = [(1, 2), (2, 3), (3, 1), (5, 4)]
    first = {tuple(r) for r in job(*table(spark, pairs), scratch).collect()}
    assert {tuple(r) for r in job(*table(spark, pairs[::-1]), scratch).collect()} == first
    with pytest.raises(ValueError, match="new folder"):
        job(*table(spark, [(1, 2), (2, 3), (3, 4), (5, 1)]), scratch)
