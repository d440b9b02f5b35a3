"""Friend and basket suggestions against brute force on small made-up tables."""

import itertools
import random
from collections import Counter

from kestrel.operators.friends import suggest_friends
from kestrel.operators.graph import simple_edges
from kestrel.plans.baskets import apply_rules, clean_baskets


def test_friends_of_a_hub_match_brute_force(spark, scratch):
    rng = random.Random(8)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(900)]
    links += [(a, b) for i in range(1, 60) for a, b in ((0, i), (i, 0))] + [(5, 999), (999, 5), (None, 3), (7, 7)]
    accounts = [i for i in range(60) if i % 7] + [1, None]  # some without a row, one with two
    edges = simple_edges(spark.createDataFrame(links, "src long, dst long"))
    found = suggest_friends(edges, spark.createDataFrame([(a,) for a in accounts], "account_id long"), scratch, friends_per_piece=9)

    follows = {(a, b) for a, b in links if a is not None and a != b}
    friends = {}
    for a, b in follows:
        if (b, a) in follows:
            friends.setdefault(a, set()).add(b)
    want = set()
    for u in friends:
        shared = Counter({v: len(friends[u] & friends.get(v, set())) for v in set(accounts) - {u, None} if (u, v) not in follows})
        best = sorted((-n, v) for v, n in shared.items() if n)[:10]
        want |= {(u, rank, v, -n) for rank, (n, v) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_rules_match_brute_force(spark):
    rng = random.Random(2)
    products = "tea milk bread jam salt rice".split()
    baskets = [(i, rng.choices([*products, " Tea", "JAM "], k=rng.randint(0, 6))) for i in range(150)] + [(500, None), (3, None)]
    rules = [(list(a), c, rng.randint(50, 100) / 100) for n in (1, 2, 3) for a in itertools.combinations(products[:5], n)
             for c in products if c not in a and rng.random() < 0.5]
    clean = {i: {p.strip().lower() for p in items} for i, items in baskets if items is not None}
    counts = [(p, sum(p in items for items in clean.values())) for p in products]
    want = {}
    for (i, items), (antecedent, consequent, confidence) in itertools.product(clean.items(), rules):
        if items.issuperset(antecedent) and consequent not in items:
            want[i, consequent] = max(want.get((i, consequent), 0), confidence)
    found = apply_rules(
        clean_baskets(spark.createDataFrame(baskets, "basket_id long, products array<string>")),
        spark.createDataFrame(rules, "antecedent array<string>, consequent string, confidence double"),
        spark.createDataFrame(counts, "item string, n long"),
    )
    assert {(r["basket_id"], r["product"]): r["confidence"] for r in found.collect()} == want
