"""Runs of repeated words against brute force on made-up texts."""

import random

import numpy as np
import pytest

from apledger.llm.periodic import collapse_runs, find_runs


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rnd):
    """Made-up word numbers with repetitions inside repetitions, some of them broken."""
    words, letters = [], rnd.choice([1, 2, 3, 50])
    for _ in range(rnd.randint(0, 5)):
        root = [rnd.randrange(letters) for _ in range(rnd.choice([1, 2, 3, 5, 8, 9, 13, 16, 17, 31, 40]))]
        root = root * rnd.randint(1, 4) + [7] if rnd.random() < 0.3 else root
        words += root * rnd.choice([1, 3, 4, 5, 9]) + root[:rnd.randrange(len(root) + 1)]
        if words and rnd.random() < 0.3:
            words[rnd.randrange(len(words))] = 99
    return words


@pytest.mark.parametrize("seed", range(5))
def test_runs_match_brute_force(seed):
    rnd = random.Random(seed)
    for _ in range(150):
        words = repetitive(rnd)
        assert [(s, e - s, p) for s, e, p in find_runs(np.array(words, np.int64)).tolist()] == brute_force(words)


def test_long_periods_of_a_long_text():
    words = np.concatenate((np.arange(500), np.tile(np.arange(3001) % 2999, 4), [-5]))
    assert find_runs(words).tolist() == [[500, 500 + 4 * 3001, 3001]]


def test_documents(spark):
    rnd = random.Random(9)
    texts = [" ".join(f"w{w}é" for w in repetitive(rnd)) for _ in range(60)]
    texts += [None, "", " \n ", "a\x1ca a\x1ca", "a " * 6, "a " * 5, "\ta b\na b a b\x0ba b ", "x y " * 20_000, texts[0], texts[0]]
    data = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "b " * 7, 1)], "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(data, "doc_id", "text").collect()}
    for i, text in [*enumerate(texts), (None, "b " * 7)]:
        words = (text or "").encode().split()
        runs = brute_force(words) if len(words) < 9000 else [(0, len(words), 2)]
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert got[i] == (runs, b" ".join(w for n, w in enumerate(words) if n not in gone).decode()), i
    assert collapse_runs(data.limit(0), "doc_id", "text").count() == 0
