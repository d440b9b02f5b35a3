"""How many Python workers a task of the corpus pipeline needs at once."""

import corpus_pipeline


def test_a_task_does_not_encode_and_decode_at_once(spark):
    texts = ["some words", "", None, "more words"]  # made up for this test
    docs = spark.createDataFrame([(i, "web", text) for i, text in enumerate(texts)], "doc_id long, source string, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    rows = {row["doc_id"]: row for row in encoded.collect()}
    assert [rows[i]["n_tokens"] > 0 for i in range(4)] == [True, False, False, True]
