"""Language identification with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apledger.llm.tables import bounded_batches, slices

N = 4
#: Slots of the filter, each with one bit per language, and slots per n-gram.
SLOTS = 1 << 20
HASHES = 2
#: An n-gram belongs to a language if this share of its documents has it, and at least a quarter of the highest share.
LEAST_SHARE = 0.01
OF_HIGHEST = 0.25
#: About so many documents per language, picked by a hash of their keys, are enough to fill the filters.
TRAINING_DOCUMENTS = 2000
UNDETERMINED = "und"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """``bits[slot]`` holds one bit per language, in the order of ``languages``."""

    languages: list[str]
    bits: np.ndarray
    false_positives: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank for anything but letters."""
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else _SPACE for c in map(chr, range(0x110000))), np.uint32)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all letter n-grams, the number of the text each is from, and which texts have letters.

    Everything but letters counts as one blank, and so do the ends of a text.
    """
    points = [np.frombuffer(f" {t or ''} ".encode("utf-32-le"), np.uint32) for t in texts]
    letters = _letters()[np.concatenate(points)]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in points])
    has_letters = np.bincount(owner[letters != _SPACE], minlength=len(texts)) > 0
    new = np.ones(len(letters), bool)
    new[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE) | (owner[1:] != owner[:-1])
    letters, owner = letters[new].astype(np.uint64), owner[new]
    count = max(0, len(letters) - N + 1)
    grams = np.zeros(count, np.uint64)
    for i in range(N):
        grams = grams * _MIX + letters[i:count + i]
    grams ^= grams >> np.uint64(32)
    inside = owner[:count] == owner[len(owner) - count:]
    return grams[inside], owner[:count][inside], has_letters


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams * np.uint64(2 * h + 1) * _MIX) >> np.uint64(44)).astype(np.int64) % SLOTS for h in range(HASHES)]


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, "text", 1 << 20)


def train_language_filters(labelled: DataFrame, key: str, text: str, language: str) -> LanguageFilters:
    """Fill the filters from labelled documents; rows without a label are left out.

    Document frequencies are summed by Spark.  Only set slots reach the
    driver, at most ``SLOTS`` per language.
    """
    spark = labelled.sparkSession
    bounded_batches(spark)
    known = labelled.where(F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    if not languages:
        return LanguageFilters([], np.zeros((SLOTS, 1), np.uint8), np.zeros(0))
    numbered = spark.createDataFrame([(name, i, min(1.0, TRAINING_DOCUMENTS / sizes[name])) for i, name in enumerate(languages)],
                                     "name string, number int, share double")
    sample = (known.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("name"))
              .join(F.broadcast(numbered), "name")
              .where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("number", "text"))

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            grams, owner, _ = ngrams(part.column("text").to_pylist())
            order = np.lexsort((grams, owner))
            grams, owner = grams[order], owner[order]
            first = np.ones(len(grams), bool)
            first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
            number = part.column("number").to_numpy()[owner[first]]
            for n in np.unique(number):
                gram, docs = np.unique(grams[first][number == n], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), n, np.int32)), pa.array(gram.view(np.int64)),
                                                  pa.array(docs)], ["number", "gram", "docs"])

    used = [0] * len(languages)
    for number, n in sample.groupBy("number").count().collect():
        used[number] = n
    share = F.col("docs") / F.element_at(F.array(*[F.lit(max(1, n)) for n in used]), F.col("number") + 1)
    typical = (sample.mapInArrow(frequencies, "number int, gram long, docs long")
               .groupBy("gram", "number").agg(F.sum("docs").alias("docs")).withColumn("share", share)
               .where(F.col("share") >= LEAST_SHARE)
               .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
               .where(F.col("share") >= OF_HIGHEST * F.col("highest")).select("number", "gram"))

    def filled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slot in _slots(batch.column("gram").to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays([batch.column("number"), pa.array(slot.astype(np.int32))], ["number", "slot"])

    bits = np.zeros((SLOTS, (len(languages) + 7) // 8), np.uint8)
    set_ = typical.mapInArrow(filled, "number int, slot int").distinct().toPandas()
    for number, slot in set_.groupby("number")["slot"]:
        bits[slot.to_numpy(), number // 8] |= np.uint8(1 << number % 8)
    fill = [np.count_nonzero(bits[:, i // 8] >> (i % 8) & 1) / SLOTS for i in range(len(languages))]
    return LanguageFilters(languages, bits, np.array(fill) ** HASHES)


def classify(texts: list[str | None], filters: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    grams, owner, has_letters = ngrams(texts)
    masks = np.bitwise_and.reduce([filters.bits[slot] for slot in _slots(grams)])
    total = np.maximum(1, np.bincount(owner, minlength=len(texts)))
    hits = np.stack([np.bincount(owner, masks[:, i // 8] >> (i % 8) & 1, len(texts)) for i in range(len(filters.languages))], 1)
    chance = filters.false_positives
    shares = np.clip((hits / total[:, None] - chance) / (1 - chance), 0, 1)
    best = shares.argmax(1)
    return (np.where(has_letters, np.array(filters.languages, object)[best], UNDETERMINED),
            np.where(has_letters, shares[np.arange(len(texts)), best], 0.0))


def predict_language(documents: DataFrame, text: str, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of these names are replaced.

    One filter lookup returns all languages that contain an n-gram.  The score
    is the share of a text's n-grams found for the language, less what the
    filter finds by chance; the highest score decides, and the more frequent
    language wins a tie.  Texts that are null or have no letter are ``und``
    with score 0, and so is everything if nothing was learned.
    """
    spark = documents.sparkSession
    kept = documents.select([c for c in documents.columns if c not in ("lang_pred", "score")])
    if not filters.languages:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    bounded_batches(spark)
    shared = spark.sparkContext.broadcast(filters)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                languages, scores = classify(part.column(text).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                                 [*part.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                                                  T.StructField("score", T.DoubleType())]))
