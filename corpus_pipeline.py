"""From raw documents to a tokenized training mix.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run``
writes every stage as Parquet in the shared folder, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.bpe import encode_and_decode
from apledger.llm.exact import exact_groups, fold_case
from apledger.llm.langid import UNDETERMINED, predict_language, train_language_filters
from apledger.llm.mixing import mix, take_copies, word_count
from apledger.llm.queries import SOURCE_WEIGHTS
from apledger.llm.simhash import simhash_groups
from apledger.operators.ordering import with_positions
from apledger.session import intermediates, remove_folder, run_dir, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def precedence() -> Column:
    """Of several equal documents the smallest ``doc_id`` stays, and one without only if all lack it."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add a key of each row, since a ``doc_id`` may be missing or repeated: its file's number and its place in that file.

    The key is the same however often the files are read, so documents just
    read from files are not written again.
    """
    just_read = docs.inputFiles() and docs._jdf.queryExecution().analyzed().children().isEmpty()
    if not just_read:
        docs = stored(docs.select(*COLUMNS), "keyed-documents")
    placed = docs.select(*COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = stored(with_positions(placed.select("file").distinct(), [F.col("file")]), "document-files")
    return placed.join(files, "file").select(*COLUMNS, (F.shiftleft("position", 40) + F.col("row")).alias("row_key"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language; those without any letter go.  ``lang`` becomes the recognised language."""
    filters = train_language_filters(docs, "doc_id", "text", "lang")
    return (predict_language(docs, "text", filters).where(F.col("lang_pred") != UNDETERMINED)
            .withColumn("lang", F.col("lang_pred")).select(*COLUMNS))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, whatever the case of its letters."""
    rows = with_row_keys(docs)
    groups = exact_groups(rows.withColumn("first", precedence()), "first", fold_case(F.col("text")))
    return rows.join(groups.where("kept").select("first.row_key"), "row_key", "left_semi").select(*COLUMNS)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = with_row_keys(docs)
    groups = simhash_groups(rows, "row_key", "text", words=3, distance=3)
    kept = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(precedence()).alias("first"))
    return rows.join(kept.select("first.row_key"), "row_key", "left_semi").select(*COLUMNS)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of the words."""
    rows = with_row_keys(docs)
    sized = stored(rows.select("row_key", "doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    copies = take_copies(mix(sized, SOURCE_WEIGHTS)).select("row_key")
    return rows.join(copies, "row_key").select(*COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers, and the text they stand for."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(docs, "doc_id", "text", tokenizer)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", distinct_contents),
    ("source mixing", weighted_sources),
    ("BPE encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Only the result stays; what a stage has written goes once the next one is done.
    """
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-").lower())
        with intermediates(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_folder(spark, before)
        before = path
    return docs
