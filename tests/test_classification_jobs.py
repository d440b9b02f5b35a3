"""Classification jobs against counts by hand over their saved models."""

from collections import Counter

import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel

from kestrel.operators.trees import VotingForestModel, with_tree_predictions
from kestrel.plans import supervised
from kestrel.plans.prepare import prepare_dataset


@pytest.fixture(scope="module")
def held_out(spark, data_dir):
    return prepare_dataset(spark, data_dir + "/sf0.001", "quality", "held_out_rows").test


def test_forest_errors_are_counted_by_votes(spark, data_dir, scratch, held_out):
    path = scratch + "/forest"
    got = supervised.forest_classification(spark, data_dir + "/sf0.001", path).first()
    votes, columns = with_tree_predictions(held_out, VotingForestModel.load(spark, path).trees)
    rows = votes.collect()
    wrong = sum(Counter(r[c] for c in columns).most_common(1)[0][0] != r["label"] for r in rows)
    assert len(columns) == 3 and (got["n_test"], got["n_wrong"]) == (len(rows), wrong)


def test_tree_is_saved_where_asked(spark, data_dir, scratch, held_out):
    path = scratch + "/tree"
    got = supervised.tree_classification(spark, data_dir + "/sf0.001", path).first()
    scored = DecisionTreeClassificationModel.load(path).transform(held_out)
    assert got["n_wrong"] == scored.where("prediction != label").count()
    with pytest.raises(FileExistsError):
        supervised.tree_classification(spark, data_dir + "/sf0.001", path)
