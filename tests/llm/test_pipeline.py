"""The corpus pipeline on made-up documents: what each stage drops, keeps and repeats."""

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages(spark, tmp_path):
    words = "of the and that with from this have which their were would there been more when who will no if out so said what".split()
    long = [" ".join(words[(i * j + j * j) % len(words)] + str(i) * (j % 7 == 0) for j in range(400)) for i in range(12)]
    texts = long + [long[0].upper(), long[1] + " end", None, "", "12 34", "short text"]
    rows = [(i, t, None if i == 5 else "en", "a" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append(Counter(r.doc_id for r in docs.collect()))
    assert set(seen[0]) == set(range(14)) | {17} and docs.where(F.col("lang").isNull()).count() == 0
    assert set(seen[1]) == set(range(13)) - {12} | {13, 17}
    assert set(seen[2]) == set(range(12)) | {17}
    assert set(seen[3]) <= set(seen[2]) and max(seen[3].values()) == 2
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert Counter(r.doc_id for r in result.collect()) == seen[3]
    assert result.where("decoded is null or octet_length(ids) = 0").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        assert result.count() == 0


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_missing_and_repeated_ids(spark):
    texts = [" ".join(f"{chr(97 + i)}{i * j * j % 97}" for j in range(200)) for i in range(8)]
    ids = [None, None, 7, 7, 7, 1, 2, 3]
    rows = [(i, t, "en", "a", len(t)) for i, t in zip(ids, texts)] + [(None, texts[5], "en", "a", 1), (7, texts[2], "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for stage in (corpus_pipeline.distinct_texts, corpus_pipeline.distinct_contents):
        left = stage(spark, docs, "").collect()
        assert sorted(r.text for r in left) == sorted(texts)
        assert Counter(r.doc_id for r in left) == Counter(ids)
    mixed = Counter(r.text for r in corpus_pipeline.weighted_sources(spark, spark.createDataFrame(rows[:8], SCHEMA), "").collect())
    assert set(mixed) == set(texts) and max(mixed.values()) <= 2


def test_language_is_the_recognised_one(spark):
    words = {"en": "the with from which their would there been".split(), "de": "nicht werden einer durch zwischen können über auch".split()}
    rows = [(i, " ".join(words[name][(i * j + j) % 8] for j in range(60)), name, "a", 1) for name in words for i in range(1, 40)]
    wrong = (100, " ".join(words["de"]), "en", "a", 1)  # a made-up wrong label
    found = corpus_pipeline.known_language(spark, spark.createDataFrame([*rows, wrong], SCHEMA), "")
    assert [r.lang for r in found.where("doc_id = 100").collect()] == ["de"]
