"""Token ids of whole texts from a cache of the words seen so far.

Byte-level tokenizers split a text before every single space that a visible
character follows. The parts between these spaces are encoded independently, so
the ids of a text are those of its parts in a row, and a part that occurs again
costs one dictionary look-up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from operator import itemgetter

_BOUNDARY = re.compile(r" (?=\S)")
_FIRST = itemgetter(0)


class WordCache:
    """Encodes texts, remembering about ``max_words`` of their words.

    ``encode_each`` maps strings to ids as little-endian uint32 bytes; ``encode_words`` does
    so for words that each follow a space, and includes it. Words live in two generations.
    When the younger one holds half of ``max_words``, the older one is dropped; a word that
    is used again moves up. So common words stay, however many rare ones pass, and results
    never depend on what is remembered.
    """

    def __init__(
        self,
        encode_each: Callable[[list[str]], Iterable[bytes]],
        encode_words: Callable[[list[str]], Iterable[bytes]] | None = None,
        max_words: int = 300_000,
    ):
        self.encode_each = encode_each
        self.encode_words = encode_words or (lambda words: encode_each([" " + word for word in words]))
        self.max_words = max_words
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL and empty texts have none."""
        if len(self.young) > self.max_words // 2:
            self.young, self.old = {}, self.young
        known, tails, heads, new = self.young, [], [], set()
        for text in texts:
            head, *words = (text or "").split(" ")
            missing = set(words).difference(known)
            if "" in missing or any(map(str.isspace, map(_FIRST, missing))):
                head, *words = _BOUNDARY.split(text)
                missing = set(words).difference(known)
            new |= missing
            heads.append(head)
            tails.append(words)
        again = new.intersection(self.old)
        known.update(zip(again, map(self.old.__getitem__, again)))
        order = list(new.difference(again))
        known.update(zip(order, self.encode_words(order)))
        get = known.__getitem__
        return [head + b"".join(map(get, words)) for head, words in zip(self.encode_each(heads), tails)]
