"""Ranked search against brute force on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from apledger.llm import search as search_module
from apledger.llm.search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def brute_force(documents, queries, most):
    counted = [(key, Counter(terms(text))) for key, text in documents]
    counted = [(key, c, sum(c.values())) for key, c in counted if c]
    df, total, words = Counter(t for _, c, _ in counted for t in c), len(counted), sum(n for *_, n in counted)
    result = []
    for name, text in queries:
        scored = []
        for key, c, n in counted:
            norm = 10 + 90 * n * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * norm))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, key is not None, key or 0))
        result += [(name, rank, key if named else None, -score) for rank, (score, named, key) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def tables():
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcdEé", k=rnd.randint(1, 4))) for _ in range(120)]
    text = lambda n: "".join(vocabulary[min(int(rnd.expovariate(0.05)), 119)] + rnd.choice([" ", ", ", "\n", "_", "\x1c"]) for _ in range(n))
    documents = [(i, text(rnd.choice([1, 5, 20, 20, 300]))) for i in range(400)]
    documents += [(1000 + i, documents[5][1]) for i in range(40)] + [(None, documents[5][1]), (7, documents[7][1]), (2000, None), (2001, " ,"), (2002, text(9000))]
    rnd.shuffle(documents)
    queries = [(i, text(rnd.randint(1, 40))) for i in range(20)] + [(50, documents[0][1]), (51, None), (52, "unheard-of"), (53, documents[5][1]), (None, vocabulary[0])]
    return documents, queries


@pytest.mark.parametrize("segment, block, first", [(8 << 20, 1 << 20, 8), (5000, 200, 1)])
def test_same_as_brute_force(spark, monkeypatch, tables, segment, block, first):
    monkeypatch.setattr(search_module, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(search_module, "BLOCK_BYTES", block)
    documents, queries = tables
    rows = spark.createDataFrame([(k, t, 1, "x") for k, t in documents], "doc_id long, text string, norm int, term string").repartition(3)
    asked = spark.createDataFrame([(k, t, 1) for k, t in queries], "item_id long, text string, rank int")
    found = search(build_index(rows, "doc_id", "text"), asked, "item_id", "text")
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(documents, queries, 10)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    asked = spark.createDataFrame([("a", "text")], "item_id string, text string")
    assert [tuple(r)[:3] for r in search(build_index(rows, "doc_id", "text"), asked, "item_id", "text").collect()] == [("a", 1, 1)]
    assert search(build_index(rows, "doc_id", "text"), asked.limit(0), "item_id", "text").count() == 0
    assert search(build_index(rows.limit(0), "doc_id", "text"), asked, "item_id", "text").count() == 0
    assert search(build_index(rows.where("doc_id = 2"), "doc_id", "text"), asked, "item_id", "text").count() == 0
