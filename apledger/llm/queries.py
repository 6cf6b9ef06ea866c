"""Ready-made jobs over the tables of a folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.bpe import encode_and_decode
from apledger.llm.decontamination import find_passages
from apledger.llm.embeddings import near_duplicate_embeddings
from apledger.llm.exact import exact_groups, fold_case
from apledger.llm.langid import predict_language, train_language_filters
from apledger.llm.mixing import mix, word_count
from apledger.llm.passages import remove_repeats
from apledger.llm.periodic import collapse_runs
from apledger.llm.search import build_index, search
from apledger.llm.secrets import RULES, scan_versions, span_text
from apledger.llm.sharding import assign_shards, rendezvous_shard
from apledger.llm.simhash import simhash_groups
from apledger.llm.tokencount import count_tokens, ranked_pieces
from apledger.session import run_dir, stored

SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text apart from the case of A to Z, and which of them stays."""
    return exact_groups(documents(spark, folder), "doc_id", fold_case(F.col("text")), largest=True)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents over equal shards by ``doc_id``, and show where they go once a shard is added."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (assign_shards(sized, "doc_id", [1.0] * SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                    rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with set weights per source."""
    sized = stored(documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return mix(sized, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Where the documents hold passwords, access keys and long hexadecimal strings.

    With the ``ledger`` folder of earlier runs only new contents are scanned.
    """
    found = scan_versions(documents(spark, folder), "doc_id", "text", ledger or run_dir(spark, "secret-ledger"))
    of_kind = lambda n: F.size(F.filter("spans", lambda s: s["rule"] == n)).cast("long")
    return found.select("doc_id", *[of_kind(n).alias(f"n_{r.kind}") for n, r in enumerate(RULES)],
                        F.sha2(span_text(F.col("spans")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def word_bpe_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the documents, with digests of their ids and of the text these decode to."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_and_decode(documents(spark, folder), "doc_id", "text", tokenizer)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    """The quarter of the documents from which no language is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of three quarters of them."""
    docs = documents(spark, folder)
    filters = train_language_filters(docs.where(~held_out()), "doc_id", "text", "lang")
    return (predict_language(docs.select("doc_id", "text"), "text", filters)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents: fingerprints of 3-word shingles that differ in 3 bits at most."""
    groups = simhash_groups(documents(spark, folder), "doc_id", "text", words=3, distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def unigram_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """How many unigram pieces each document has, for planning training budgets."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, folder), "doc_id", "text", ranked_pieces(model))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings, by cosine in double precision."""
    return near_duplicate_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", threshold=0.95)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the documents without strings of 400 bytes that occur more than once."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return (remove_repeats(documents(spark, folder), "doc_id", "text", length=400)
            .select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                    F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                    F.octet_length("kept").cast("long").alias("n_kept")))


def repetition_report(documents: DataFrame) -> DataFrame:
    """How often each document repeats itself word for word, its longest run, and a digest of what is left once per run.

    Expects ``doc_id`` and ``text``.  Of equally long runs the first one counts, then that of the smallest period.
    """
    found = collapse_runs(documents, "doc_id", "text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -longest["start"], longest["length"], -longest["period"]
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of 10 words, or short items as a whole, from the benchmark."""
    found = find_passages(documents(spark, folder), benchmark(spark, folder), "doc_id", "text", "item_id", "text")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["words"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "hits")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    return search(build_index(documents(spark, folder), "doc_id", "text"), benchmark(spark, folder), "item_id", "text")
