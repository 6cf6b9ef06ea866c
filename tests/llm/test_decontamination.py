"""Benchmark passages against brute force on made-up texts."""

import random
import re

import pytest

from apledger.llm import decontamination
from apledger.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(texts, items, window):
    windows = {}
    for name, text in items:
        words = WORD.findall(lower(text))
        for at in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[at:at + window]), set()).add(name)
    for text in texts:
        places = [(m.start(), m.end()) for m in WORD.finditer(lower(text))]
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for at in range(len(words)):
            for size in range(1, window + 1):
                owners = windows.get(tuple(words[at:at + size])) if at + size <= len(words) else None
                if owners:
                    hit |= set(range(at, at + size))
                    found |= owners
        first = [i for i in sorted(hit) if i - 1 not in hit]
        last = [i for i in sorted(hit) if i + 1 not in hit]
        yield (len(words), [(a, b - a + 1, places[a][0], places[b][1]) for a, b in zip(first, last)], sorted(x for x in found if x is not None))


@pytest.fixture(scope="module")
def tables():
    rnd = random.Random(5)
    word = lambda: rnd.choice(["Ab", "é", "ß9", "AB", "ab", "𝄞x", "Éa", "c"])
    gap = lambda: rnd.choice([" ", ", ", "\n", "-", "\x1c", "\x00", "[x]", "\x7f"])
    text = lambda n: "".join(word() + gap() for _ in range(n))
    items = [(i, text(rnd.randint(3, 14))) for i in range(12)] + [(3, "odd one"), (None, "nameless item"), (20, None), (21, " ,;"), (22, "short")]
    texts = [text(rnd.randint(0, 30)) + str(rnd.choice(items)[1]) + gap() + text(4) for i in range(60)]
    texts += [None, "", "SHORT!", "odd\tOne nameless ITEM", "x " * 4000 + items[0][1] * 3, texts[0], texts[0]]
    return items, texts


@pytest.mark.parametrize("window, block", [(10, 1 << 20), (4, 1 << 20), (4, 100)])
def test_same_as_brute_force(spark, monkeypatch, tables, window, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    items, texts = tables
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, key string").repartition(3)
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = {r.doc_id: (r.n_words, [tuple(h) for h in r.hits], r["items"]) for r in
           find_passages(documents, benchmark, "doc_id", "text", "item_id", "text", window).collect()}
    assert got == dict(enumerate(brute_force(texts, items, window)))
    assert any(hits for _, hits, _ in got.values())


def test_empty_tables(spark, tables):
    documents = spark.createDataFrame([(None, "some text"), (1, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    got = find_passages(documents, none, "doc_id", "text", "item_id", "text").collect()
    assert sorted((r.n_words, r.hits, r["items"]) for r in got) == [(0, [], []), (2, [], [])]
    assert find_passages(documents.limit(0), none, "doc_id", "text", "item_id", "text").count() == 0
