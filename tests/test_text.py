"""Sentiment, hashtags and first copies of posts."""

import datetime as dt
import re
from kestrel.operators.sentiment import post_scores

# Made-up word list and posts.
LEXICON = [("good", 3), ("bad", -3), ("not good", -2), ("very", 1), ("ça", 2), ("happy", 2)]
BODIES = [
    "Good day, not good at all!",
    "not good good",
    "very very bad",
    "#good @bad http://good GOOD",
    "  tabs\tand   spaces: happy!!  ",
    None,
    "",
    "ÇA va, ça!",
    "not not good",
    "good. bad? (very)",
]


def brute(body, lex):
    if not body:
        return 0, 0
    toks = [t for t in re.split(r"\s+", body) if t]
    words = []
    for t in toks:
        low = t.lower()
        if low.startswith(("#", "@", "http")):
            words.append(None)
        else:
            words.append(re.sub(r"^[^\w]+|[^\w]+$", "", low).replace("_", ""))
    i, n, s = 0, 0, 0
    while i < len(words):
        a = words[i]
        b = words[i + 1] if i + 1 < len(words) else None
        if a is not None and b is not None and f"{a} {b}" in lex:
            n, s, i = n + 1, s + lex[f"{a} {b}"], i + 2
        elif a is not None and a in lex:
            n, s, i = n + 1, s + lex[a], i + 1
        else:
            i += 1
    return n, s


def test_sentiment_matches_left_to_right_rule(spark):
    lex = dict(LEXICON)
    t0 = dt.datetime(2026, 3, 1)
    posts = spark.createDataFrame(
        [(i, 7, t0, b) for i, b in enumerate(BODIES)],
        "post_id bigint, account_id bigint, created_at timestamp, body string",
    )
    lexicon = spark.createDataFrame(LEXICON, "term string, score int")
    got = {r["post_id"]: (r["n_matched"], r["score"]) for r in post_scores(posts, lexicon).collect()}
    assert got == {i: brute(b, lex) for i, b in enumerate(BODIES)}
