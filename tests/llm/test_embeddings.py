"""NN-descent against all pairs on made-up vectors with clusters, chains, copies and unusable rows."""

import math

import numpy as np
import pytest

from apledger.llm import embeddings
from apledger.llm.embeddings import near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, node string, unit int"


def brute_force(rows, threshold):
    width = max(len(v) for _, v in rows if v is not None)
    usable = {}
    for i, v in rows:
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            usable[i] = np.array([*v, *[0.0] * (width - len(v))], np.float32).astype(float)
    ids = sorted(usable)
    unit = np.stack([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    linked = unit @ unit.T >= threshold
    group = np.array(ids)
    for _ in ids:
        group = np.where(linked, group, group.max()).min(1)
    want = {i: (0, i) for i, _ in rows}
    return want | {i: (int(linked[n].sum()) - 1, int(group[n])) for n, i in enumerate(ids)}


@pytest.mark.parametrize("block", [1000, 20])
def test_same_links_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)  # 20: groups are compared in several pieces
    rng = np.random.default_rng(8)
    vectors = list(rng.standard_normal((250, 24)))
    vectors += [vectors[0] + 0.05 * rng.standard_normal(24) for _ in range(70)]  # more links than a list holds
    for _ in range(12):
        vectors.append(vectors[-1] + 0.2 * rng.standard_normal(24))  # a chain
    vectors += [vectors[3], 2 * vectors[3], vectors[4] + 0.01]
    rows = [(i + 5, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 24), (1002, []), (1003, [float("nan")] + [1.0] * 23), (1004, [None] + [1.0] * 23), (1005, [1.0, 2.0]), (1006, [1.0, 2.0]),
             (1007, [float("inf")] * 24)]
    got = near_duplicate_embeddings(spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA), "vec_id", "embedding").collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force(rows, 0.95)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_tables_without_usable_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_embeddings(nothing, "vec_id", "embedding").count() == 0
    unusable = spark.createDataFrame([(1, None, 1, "x", 2), (2, [0.0], 1, "x", 2)], SCHEMA)
    assert [tuple(r) for r in near_duplicate_embeddings(unusable, "vec_id", "embedding").orderBy("vec_id").collect()] == [(1, 0, 1, True), (2, 0, 2, True)]


def near(rng, centre, cosine, count):
    """Made-up vectors of length 1 at this cosine from ``centre``."""
    away = rng.standard_normal((count, len(centre)))
    away -= (away @ centre)[:, None] * centre
    return cosine * centre + math.sqrt(1 - cosine ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)


def compare(spark, vectors):
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    got = near_duplicate_embeddings(spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA), "vec_id", "embedding").collect()
    want = brute_force(rows, 0.95)
    return sum((r.n_links, r.component_id) != want[r.vec_id] for r in got)


def test_tight_groups_that_are_linked_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "ORDERS", 1)  # the groups seldom stand side by side
    rng = np.random.default_rng(5)
    vectors = []
    for _ in range(6):
        centre = near(rng, np.eye(64)[0], 0.0, 1)[0]
        for middle in (centre, near(rng, centre, 0.958, 1)[0]):
            vectors += list(near(rng, middle, 0.99999, 40))
    assert compare(spark, vectors) == 0


def test_pairs_beside_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "ORDERS", 1)  # a single search misses many pairs
    monkeypatch.setattr(embeddings, "ROUNDS", 0)
    rng = np.random.default_rng(6)
    vectors = list(near(rng, np.eye(64)[0], 0.99, 400))
    for _ in range(150):
        one = near(rng, np.eye(64)[0], 0.0, 1)[0]
        vectors += [one, near(rng, one, 0.955, 1)[0]]
    assert compare(spark, vectors) == 0
