"""Memory that scoring takes beside the texts themselves."""

import tracemalloc

import numpy as np
import pyarrow as pa

from kestrel.llm import toxicity


def test_scoring_many_texts_takes_little_memory():
    weights = np.random.default_rng(1).normal(size=toxicity.N_SEQUENCES).astype(np.float32)
    model = toxicity.ToxicityModel(weights, 0.01, 0.0)
    texts = pa.array([f"the {i} quick brown foxes jump over lazy dogs " * 20 for i in range(4000)])
    tracemalloc.start()
    scores = model.score(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
    assert scores[::1000].tolist() == [model.score(texts[i : i + 1])[0] for i in range(0, 4000, 1000)]
