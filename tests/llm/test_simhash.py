"""SimHash fingerprints, ball hashing and components against brute force on made-up rows."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from apledger.llm.components import connected_components
from apledger.llm.simhash import ball, fingerprint_links, simhash_groups


def groups_of(nodes, links):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    rnd = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(7, 7), (300, 301), (301, 302), (302, 300), (301, 300)]
    links += [(rnd.randrange(1000, 1200), rnd.randrange(1000, 1200)) for _ in range(90)]
    links = [(b, a) if rnd.random() < 0.5 else (a, b) for a, b in links]
    links_between = [pair for pair in links if pair[0] != pair[1]]
    want = groups_of({n for pair in links_between for n in pair}, links_between)
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_links_connect_what_brute_force_connects(spark, distance):
    rnd = random.Random(distance)
    values = {0, (1 << 64) - 1}
    while len(values) < 300:
        value = rnd.choice(sorted(values)) if rnd.random() < 0.8 else rnd.getrandbits(64)
        for _ in range(rnd.randint(0, 5)):
            value ^= 1 << rnd.randrange(64)
        values.add(value)
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    near = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance
    got = [tuple(r) for r in fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance).collect()]
    assert all(near(a, b) for a, b in got)
    assert groups_of(signed, got) == groups_of(signed, [(a, b) for a in signed for b in signed if a < b and near(a, b)])
    assert len(ball(distance)) == {0: 1, 1: 3, 2: 65, 3: 131, 4: 2081}[distance]


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x1c", "#")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.replace("#", "\x1c").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents(spark):
    rnd = random.Random(1)
    base = [rnd.choice(["alpha", "beta", "Gamma", "delta", "ÉTÉ", "x\x1cy"]) + str(rnd.randrange(99)) for _ in range(900)]
    texts = [None, "", " \t ", "one", "one two", "One\x0bTWO", " ".join(base), "\n".join(base), " ".join(base[:-1]), " ".join(base) + " end",
             " ".join(base[:300]), "a b c " * 20_000]
    data = spark.createDataFrame([(i + 10, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, key int, fingerprint string")
    got = {r.doc_id: r for r in simhash_groups(data, "doc_id", "text").collect()}
    prints = {i + 10: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    want = groups_of(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3])
    assert {i: r.component_id for i, r in got.items()} == want and want[12] == 10 and want[17] == want[16]
    assert simhash_groups(data.limit(0), "doc_id", "text").count() == 0
    assert simhash_groups(data.where(F.col("doc_id") < 12).union(data.limit(1)), "doc_id", "text").count() == 3
