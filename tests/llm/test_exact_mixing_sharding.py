"""Exact duplicates, sharding and mixing, each against a plain Python version on small made-up rows."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from apledger.llm import exact, sharding
from apledger.llm.exact import exact_groups, fold_case
from apledger.llm.mixing import COPY, mix, source_targets, take_copies, word_count
from apledger.llm.sharding import assign_shards, rendezvous_shard, write_shards

TEXTS = ["Same Text", "same text", "SAME TEXT", "ÄPFEL", "äpfel", None, "", " ", "a" * 50_000, "A" * 50_000, "a" * 49_999,
         "tie", "tie", "tie"]
SCHEMA = "doc_id long, text string, source string, content string, n long, id long, run int"


def rows(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, None, "x", 1, 2, 3) for i, t in enumerate(texts)], SCHEMA)


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("largest", [True, False])
@pytest.mark.parametrize("run_bytes", [16 << 20, 20])
def test_exact_groups_match_brute_force(spark, monkeypatch, largest, run_bytes):
    monkeypatch.setattr(exact, "RUN_BYTES", run_bytes)  # 20: nearly every repeated text is split into runs
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[ascii_lower(t)].append(i)
    want = {}
    for text, ids in groups.items():
        keep = max(ids) if largest else min(ids)
        for i in ids:
            want[i] = (keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())
    got = exact_groups(rows(spark), "doc_id", fold_case(F.col("text")), largest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    assert len(got) == len(TEXTS)


def test_exact_groups_empty_table_and_null_keys(spark):
    assert exact_groups(rows(spark).limit(0), "doc_id", F.col("text")).count() == 0
    nulls = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b"), (3, "a")], "doc_id long, text string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_groups(nulls, "doc_id", F.col("text")).collect())
    assert got == Counter({(3, 3, 3, True): 2, (None, 3, 3, False): 1, (None, None, 1, True): 1})


def test_content_is_sorted_in_one_exchange(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(exact, "stored", lambda df, name: plans.append((name, df._jdf.queryExecution().executedPlan().toString())) or df)
    exact_groups(rows(spark), "doc_id", F.col("text"))
    plan = dict(plans)["exact-runs"]
    sorted_part = plan[:plan.index("rangepartitioning")]
    assert "hashpartitioning" not in sorted_part and "Sort" in sorted_part and "Window" in sorted_part


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    data = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("old").alias("shard"), F.lit("x").alias("_x"))
    weights = [1.0, 2.0, 1.0, 0.0]
    got = assign_shards(data, "doc_id", weights).withColumn("grown", rendezvous_shard(F.col("doc_id"), weights + [1.0])).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown in (r.shard, 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = {k: len(v) / 6000 for k, v in slots.items()}
    assert set(sizes) == {0, 1, 2} and abs(sizes[1] - 0.5) < 0.05 and abs(sizes[0] - 0.25) < 0.05
    assert abs(sum(r.grown == 4 for r in got) / 6000 - 0.2) < 0.05


def test_shards_of_repeated_and_null_keys(spark, tmp_path):
    data = spark.createDataFrame([(None, "a"), (7, None), (7, None), (7, "b"), (None, "a")], "doc_id long, text string")
    got = assign_shards(data, "doc_id", [1.0])
    assert sorted(r.slot for r in got.collect()) == [0, 1, 2, 3, 4]
    write_shards(got, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
    assert assign_shards(data.limit(0), "doc_id", [1.0, 1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("doc_id"), [0.0])


def water_fill(sizes, weights, volume, most):
    """Share the volume by weight, again and again, with full sources left out."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    w = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, left = {}, set(), volume * sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        share = {s: left * w[s] / sum(w[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            full.add(s)


def test_mix_meets_targets(spark):
    data = [(i, s, 1 + (i * 37) % 90) for i, s in enumerate(["a"] * 700 + ["b"] * 90 + ["é"] * 400 + [None] * 300 + ["z"] * 5)]
    data += [(9000, "empty", 0), (9001, "a", 0)]
    df = spark.createDataFrame(data, "doc_id long, source string, size long")
    sizes = Counter()
    for _, s, n in data:
        sizes[s] += n
    want = water_fill(sizes, (3, 1, 2), 1.5, 2.0)
    got = mix(df, (3, 1, 2)).collect()
    taken, per_source = Counter(), {}
    for r in got:
        taken[r.source] += r.copies * r.size
        per_source[r.source] = r.target
        rate = r.target / r.source_size if r.source_size else 0
        assert math.floor(rate) <= r.copies <= math.ceil(rate) <= 2
    assert len(got) == len(data) and per_source == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 91 for s in want)
    again = mix(df.repartition(7), (3, 1, 2))
    assert sorted(map(tuple, again.select("doc_id", "copies").collect())) == sorted((r.doc_id, r.copies) for r in got)
    assert take_copies(again).count() == sum(r.copies for r in got)


def test_inputs_may_use_any_column_names(spark):
    names = ["_part", "_rate", "part", "rate", "record", "band", "one", "group", "before", "start", "_copy", "col"]
    data = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(3).cast("long").alias("size"), *[F.lit(n).alias(n) for n in names])
    for result in (assign_shards(data, "doc_id", [1.0, 1.0]), take_copies(mix(data, (1,)))):
        assert [tuple(r) for r in result.select(*names).distinct().collect()] == [tuple(names)]


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix(empty, (1,)).count() == 0
    blank = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "doc_id long, source string, size long")
    assert [r.copies for r in mix(blank, (1,)).collect()] == [0, 0]
    assert source_targets(blank, (1,), 1.5, 2.0).where("target <> 0").count() == 0
    assert COPY * 2.0 == int(COPY * 2.0)


def test_word_count(spark):
    texts = [None, "", " \t\n", "one", " a b  c\x0bd\x0c", "x\x1fy z"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(word_count(F.col("t"))).collect()
    assert [r[0] for r in got] == [0, 0, 0, 1, 3, 2]
