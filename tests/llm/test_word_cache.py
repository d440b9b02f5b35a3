"""Remembered words never change the ids of a text. The texts are made up."""

import random
from array import array

from tokenizers import Tokenizer

from kestrel.llm import token_files
from kestrel.llm.tokenizer_files import tokenizer_file


def test_ids_are_those_of_the_whole_text():
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(9)
    words = ["red", "Ġ", "it's", "é́", "漢字", "\n", "\t x", "", "", "a,b", "<|endoftext|>", "7", "\x1c", " z", "🙂"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(600)] + [None, " ", "   "]
    texts += [" ".join(f"w{rng.randrange(900)}" for _ in range(40)) for _ in range(100)]
    cache = token_files._words(vocabulary)
    cache.max_words = 200  # so that words are forgotten and seen again
    for lo in range(0, len(texts), 50):
        part = texts[lo : lo + 50]
        want = [array("I", e.ids).tobytes() for e in tokenizer.encode_batch([t or "" for t in part], add_special_tokens=False)]
        assert cache.encode(part) == want
    cache.max_words = token_files.WORDS_KEPT
