"""Removal of repeated strings against brute force on made-up texts."""

import random
from collections import Counter

import pytest

from apledger.llm import passages
from apledger.llm.passages import remove_repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = [i for i in range(len(d) + 1) if (i < len(d) and gone[i]) != (i > 0 and gone[i - 1])]
        result.append((list(zip(spans[::2], spans[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return result


def texts_with_repeats(rnd, length):
    word = lambda: "".join(rnd.choices("abcdeé ", k=rnd.randint(2, 9)))
    shared = ["".join(word() for _ in range(length // 3)) for _ in range(4)]
    texts = []
    for _ in range(40):
        parts = ["".join(word() for _ in range(rnd.randint(0, length // 2)))]
        for _ in range(rnd.randint(0, 3)):
            passage = rnd.choice(shared)
            start = rnd.randrange(len(passage) // 2)
            parts += [passage[start:start + rnd.randint(length // 2, 2 * length)], word() * rnd.randint(0, 4)]
        texts.append("".join(parts))
    return texts + [None, "", "short", "x" * (3 * length), "x" * length, "ab" * length, texts[0], texts[1] + "!", texts[2][1:], "y" * length]


@pytest.mark.parametrize("length, chunk", [(16, 1 << 20), (40, 1 << 20), (40, 50), (400, 1 << 20)])
def test_same_as_brute_force(spark, monkeypatch, length, chunk):
    monkeypatch.setattr(passages, "CHUNK", chunk)
    texts = texts_with_repeats(random.Random(length + chunk), length)
    data = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, key int, ref string").repartition(3)
    got = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in remove_repeats(data, "doc_id", "text", length).collect()}
    assert got == dict(enumerate(brute_force(texts, length)))


def test_repeated_rows_and_empty_table(spark):
    data = spark.createDataFrame([(1, "z" * 10 + "abc" * 10), (1, "z" * 10 + "abc" * 10), (None, None)], "doc_id long, text string")
    got = remove_repeats(data, "doc_id", "text", 20).collect()
    assert sorted((str(r.doc_id), len(r.kept)) for r in got) == [("1", 0), ("1", 0), ("None", 0)]
    assert remove_repeats(data.limit(0), "doc_id", "text", 20).count() == 0
