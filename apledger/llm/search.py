"""Ranked lexical search over an index whose documents are grouped by length."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apledger.llm.tables import bounded_batches, slices
from apledger.llm.words import split_words
from apledger.session import stored

#: Text of one index segment.
SEGMENT_BYTES = 4 << 20
#: Query text that is held in memory at once; more queries take several passes over the index.
BLOCK_BYTES = 1 << 20
#: Strata that are scored first for a query; each further step takes four times as many.
FIRST_VISIT = 8

STRATUM = ("array<struct<tf:int,postings:array<struct<term:binary,places:array<int>>>>>")


@dataclass
class LengthStratifiedIndex:
    """``strata`` has a row per segment and normaliser, ``terms`` the number of documents per term.

    A stratum holds the keys of its ``documents`` and, per term frequency,
    the terms and the places of the documents that hold them.
    ``documents`` counts all documents with a term.
    """

    strata: DataFrame
    terms: DataFrame
    documents: int


def _count_terms(rows: DataFrame) -> DataFrame:
    """Documents and occurrences per term; the row without a term counts the documents that have any."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SEGMENT_BYTES):
                documents, occurrences = Counter(), 0
                for data in part.column("text").cast(pa.binary()).to_pylist():
                    words = split_words(data)
                    documents.update(set(words))
                    documents[None] += bool(words)
                    occurrences += len(words)
                yield pa.RecordBatch.from_arrays([pa.array(documents.keys(), pa.binary()), pa.array(documents.values(), pa.int64()),
                                                  pa.array([0 if t is not None else occurrences for t in documents], pa.int64())],
                                                 ["term", "documents", "occurrences"])

    return (rows.select("text").mapInArrow(run, "term binary, documents long, occurrences long")
            .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")))


def _segment(keys: pa.Array, texts: list[bytes], documents: int, occurrences: int) -> pa.RecordBatch | None:
    """The strata of some documents, as rows of the index."""
    counted = [Counter(split_words(data)) for data in texts]
    filled = [i for i, c in enumerate(counted) if c]
    if not filled:
        return None
    norm = np.array([10 + 90 * sum(counted[i].values()) * documents // occurrences for i in filled], np.int64)
    by_norm = np.argsort(norm, kind="stable")
    filled, norm = [filled[i] for i in by_norm], norm[by_norm]
    starts = np.flatnonzero(np.diff(norm, prepend=-1))
    stratum = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(norm)))
    sizes = [len(counted[i]) for i in filled]
    terms = pa.array([t for i in filled for t in counted[i]], pa.binary()).dictionary_encode()
    tf = np.array([n for i in filled for n in counted[i].values()], np.int64)
    row = np.repeat(np.arange(len(filled)), sizes)
    term = terms.indices.to_numpy().astype(np.int64)
    order = np.lexsort((term, tf, stratum[row]))  # stable, so documents stay in order
    term, tf, row = term[order], tf[order], row[order]
    changed = lambda *columns: np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in columns], axis=0))
    posting, level = changed(stratum[row], tf, term), changed(stratum[row], tf)
    offsets = lambda inner, outer, end: pa.array(np.append(np.searchsorted(inner, outer), end), pa.int32())
    places = pa.ListArray.from_arrays(pa.array(np.append(posting, len(row)), pa.int32()), pa.array(row - starts[stratum[row]], pa.int32()))
    postings = pa.StructArray.from_arrays([terms.dictionary.take(pa.array(term[posting])), places], ["term", "places"])
    levels = pa.StructArray.from_arrays([pa.array(tf[level], pa.int32()),
                                         pa.ListArray.from_arrays(offsets(posting, level, len(posting)), postings)], ["tf", "postings"])
    return pa.RecordBatch.from_arrays(
        [pa.array(norm[starts]), pa.ListArray.from_arrays(pa.array(np.append(starts, len(norm)), pa.int32()), keys.take(pa.array(filled))),
         pa.ListArray.from_arrays(offsets(level, changed(stratum[row]), len(level)), levels)], ["norm", "documents", "levels"])


def build_index(documents: DataFrame, key: str, text: str) -> LengthStratifiedIndex:
    """Index the terms of all documents: runs of digits, letters and characters beyond ASCII, A to Z in lower case.

    A document of ``n`` terms has the normaliser ``10 + 90 * n / average``, a
    whole number.  Documents stay where they are read: each segment groups its own
    by equal normaliser, so building needs no shuffle beyond the counts per term.  Rows that
    repeat count each; texts that are null or without terms are left out.
    """
    bounded_batches(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    terms = stored(_count_terms(rows), "index-terms")
    whole = terms.where("term is null").first()
    total, occurrences = (whole["documents"], whole["occurrences"]) if whole else (0, 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SEGMENT_BYTES):
                found = _segment(part.column("key"), part.column("text").cast(pa.binary()).to_pylist(), total, occurrences)
                if found:
                    yield found

    strata = rows.mapInArrow(run, f"norm long, documents array<{rows.schema['key'].dataType.simpleString()}>, levels {STRATUM}")
    return LengthStratifiedIndex(stored(strata, "index-strata"), terms.where("term is not null").select("term", "documents"), total)


class _Queries:
    """The terms of some queries with their weights, and the best documents found for each so far."""

    def __init__(self, terms: list[list[bytes]], weights: dict[bytes, int], most: int) -> None:
        self.vocabulary = pa.array(weights, pa.binary())
        self.weights = np.array(list(weights.values()), np.int64)
        numbers = {t: i for i, t in enumerate(weights)}
        self.terms = [[numbers[t] for t in ts if t in numbers] for ts in terms]
        self.most = most

    def search(self, batches: Iterable[pa.RecordBatch]) -> list[list[tuple]]:
        """Per query, the best documents of these strata as sorted tuples of negative score, key presence and key."""
        best: list[list[tuple]] = [[] for _ in self.terms]
        for batch in batches:
            if batch.num_rows:
                self._score(batch, best)
        return best

    def _score(self, batch: pa.RecordBatch, best: list[list[tuple]]) -> None:
        norm, documents, levels = batch.column("norm").to_numpy(), batch.column("documents"), batch.column("levels")
        lengths = lambda lists: lists.value_lengths().to_numpy(zero_copy_only=False)
        sizes = lengths(documents)
        first = np.cumsum(sizes) - sizes
        stratum = np.repeat(np.arange(len(norm)), lengths(levels))
        tf, postings = levels.flatten().flatten()
        tf = tf.to_numpy().astype(np.int64)
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * norm[stratum])  # once for all terms and documents of a term frequency
        level = np.repeat(np.arange(len(tf)), lengths(postings))
        terms, places = postings.flatten().flatten()
        term = pc.fill_null(pc.index_in(terms, value_set=self.vocabulary), -1).to_numpy().astype(np.int64)
        asked = np.flatnonzero(term >= 0)
        asked = asked[np.argsort(term[asked], kind="stable")]
        places = places.take(pa.array(asked))
        term, level, count = term[asked], level[asked], lengths(places)
        score, stratum = (self.weights[term] * impact[level]).astype(np.float64), stratum[level]  # whole numbers below 2^53
        document = places.flatten().to_numpy() + np.repeat(first[stratum], count)
        # The highest score of each term in each stratum.  Impacts rise with tf, so it is that of the last level.
        top = np.flatnonzero((np.diff(term, append=-1) != 0) | (np.diff(stratum, append=-1) != 0))
        ends, numbers = np.append(0, np.cumsum(count)), np.arange(len(self.weights) + 1)
        of_top, of_document = np.searchsorted(term[top], numbers), ends[np.searchsorted(term, numbers)]
        top_stratum, top_score = stratum[top], score[top]
        each_stratum, each_score = np.repeat(stratum, count), np.repeat(score, count)
        keys = documents.flatten()
        rank = pc.rank(keys, null_placement="at_start").to_numpy().astype(np.int64)
        gather = lambda values, bounds, query: np.concatenate([values[bounds[t]:bounds[t + 1]] for t in query])
        for query, found in zip(self.terms, best):
            if not query:
                continue
            bound = np.bincount(gather(top_stratum, of_top, query), gather(top_score, of_top, query), len(norm))
            least = lambda: -found[-1][0] if len(found) == self.most else 1
            visits, width, at = np.argsort(-bound, kind="stable"), FIRST_VISIT, None
            visits = visits[bound[visits] >= least()]
            while len(visits):
                if at is None:
                    at, worth, home = (gather(v, of_document, query) for v in (document, each_score, each_stratum))
                visited = np.zeros(len(norm), bool)
                visited[visits[:width]] = True
                inside = visited[home]
                scores = np.bincount(at[inside], worth[inside], len(keys))
                good = np.flatnonzero(scores >= least())
                good = good[np.lexsort((rank[good], -scores[good]))[:self.most]]
                found += [(-int(s), k is not None, k) for s, k in zip(scores[good], keys.take(pa.array(good)).to_pylist())]
                found.sort(key=lambda f: f if f[1] else f[:2])
                del found[self.most:]
                visits = visits[width:]
                visits, width = visits[bound[visits] >= least()], 4 * width


def search(index: LengthStratifiedIndex, queries: DataFrame, key: str, text: str, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring documents for each query.

    A term that ``df`` of ``N`` documents hold weighs
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.  A document scores, summed over the
    query's distinct terms, this weight times ``10^9 * tf / (1000 * tf + 8 * normaliser)``, rounded
    down.  Every task visits its strata in order of the highest score that
    they allow, and stops where that cannot reach the documents it already has.  Only these
    leave the task.

    Returns ``key``, ``rank`` from 1, ``doc_id`` (the document's key) and
    ``score``.  Equal scores rank by key, a null key first.  Documents without
    a score are left out, so a null or blank query has no rows.  Queries that share a
    key are ranked each on their own.
    """
    spark = queries.sparkSession
    asked = stored(queries.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
                   .withColumn("query", F.monotonically_increasing_id()), "search-queries")
    blocks = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    document_type = index.strata.schema["documents"].dataType.elementType.simpleString()
    document_kind = index.strata.select("documents").limit(0).toArrow().schema.field("documents").type.value_type
    results = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").toArrow()
        terms = [sorted(set(split_words(t.encode()))) for t in rows.column("text").to_pylist()]
        wanted = spark.createDataFrame(pa.table({"term": pa.array(sorted({t for ts in terms for t in ts}), pa.binary())}))
        held = index.terms.join(wanted, "term").toArrow()
        weights = {t: math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1)))
                   for t, df in zip(held.column("term").to_pylist(), held.column("documents").to_pylist())}
        shared = spark.sparkContext.broadcast((rows.column("query").to_pylist(), _Queries(terms, weights, most)))

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            numbers, block = shared.value
            found = [(n, k, -s) for n, best in zip(numbers, block.search(batches)) for s, _, k in best]
            query, document, score = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(document, document_kind), pa.array(score, pa.int64())],
                                             ["query", "doc_id", "score"])

        results.append(index.strata.mapInArrow(run, f"query long, doc_id {document_type}, score long"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    return (found.withColumn("rank", rank).where(F.col("rank") <= most).join(asked.select("query", "key"), "query")
            .select(F.col("key").alias(key), "rank", "doc_id", "score"))
