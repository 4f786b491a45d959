"""Ranked search against scores of every document for every query."""

import math
import random
import re

import pytest

from gamepulse.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def all_scores(docs, items, limit):
    bags = {i: terms(t) for i, t in docs if i is not None and terms(t)}
    n, length = len(bags), sum(map(len, bags.values()))
    df = {}
    for bag in bags.values():
        for t in set(bag):
            df[t] = df.get(t, 0) + 1
    found = set()
    for item, text in items:
        scores = []
        for i, bag in bags.items():
            m = 50 + (50 * len(bag) * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag.count(t) // (1000 * bag.count(t) + 20 * m))
                        for t in set(terms(text)) & set(bag))
            if score:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:limit], 1)}
    return found


@pytest.mark.parametrize("seed, size", [(1, 4), (2, 16), (3, 1000)])
def test_search_equals_scores_of_all_documents(spark, documents, seed, size):
    rng = random.Random(seed)
    subjects = [[rng.choice("bcdfgÉé") + rng.choice("aeiou") + rng.choice("lmnr") for _ in range(25)] for _ in range(5)]
    line = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(words) for _ in range(n))
    docs, items = [], []
    for i in range(220):
        words = rng.choice(subjects) + ["the", "The"]
        docs.append((i * 3, line(rng.choice([1, 8, 30, 90]))))
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(5000, None), (5001, ""), (5002, "?!"), (5003, "the " * 3000), (None, docs[1][1])]
    for i in range(12):
        words = rng.choice(subjects) + ["the"]
        items.append((i, line(9)))
    items += [(50, None), (51, "-"), (52, "unseen"), (53, docs[7][1])]
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in search(documents(docs).repartition(5), queries, limit=10, size=size).collect()]
    assert len(found) == len(set(found)) and set(found) == all_scores(docs, items, 10)


def test_search_of_empty_tables(spark, documents):
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(documents([]), queries).count() == 0
    assert search(documents([(1, "a b")]), queries.where("item_id = 2")).count() == 0
