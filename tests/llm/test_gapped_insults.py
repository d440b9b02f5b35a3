"""Insults spelt with signs between their letters. All texts and insults here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import toxicity

INSULTS = ["vilewretch", "dumbclod", "mudöaf"]
SYLLABLES = "an be cor du el fin gra hol is jun kel mor né ôt pra".split()


def prose(rng):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 60))]


def with_insult(rng, sign=""):
    words = prose(rng)
    words.insert(rng.randrange(len(words)), sign.join(rng.choice(INSULTS)))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(3)
    toxic = np.arange(900) % 5 == 0
    return toxicity.train(pa.array([with_insult(rng) if t else " ".join(prose(rng)) for t in toxic]), toxic)


@pytest.mark.parametrize("sign", [".", "-", " ", "*", "·"])
def test_a_sign_between_all_letters_hides_no_insult(model, sign):
    rng = random.Random(4)
    insults = model.score(pa.array([with_insult(rng, sign) for _ in range(200)])) >= toxicity.THRESHOLD
    spelt_out = [" ".join([*prose(rng), sign.join(rng.choice(prose(rng))), *prose(rng)]) for _ in range(200)]
    clean = model.score(pa.array(spelt_out)) >= toxicity.THRESHOLD
    assert insults.mean() > 0.95 and clean.mean() < 0.05


def test_only_signs_between_single_letters_are_left_out():
    texts = ["is a dog", "i.d.i.o.t", "", "x", ".y", "an i d i ö t, and", "a", "-", "b", "U.S.A. 1.2"]
    data, offsets = next(toxicity._text_blocks(pa.array(texts)))
    closed = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
    assert closed == ["is a dog", "idiot", "", "x", ".y", "an idiöt, and", "a", "-", "b", "USA. 1.2"]
    for text in ["", None, "é", "a.b"]:
        assert len(next(toxicity._text_blocks(pa.array([text], pa.string())))[1]) == 2
