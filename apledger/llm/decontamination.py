"""Benchmark passages in documents, found with one automaton over the words of the benchmark."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apledger.llm.tables import bounded_batches, slices
from apledger.llm.words import WORD_BYTES, split_words
from apledger.session import stored

#: Consecutive words of an item that count as a match.  Shorter items must occur as a whole.
WINDOW = 10
#: Benchmark text that one automaton holds.  A larger benchmark is dealt over several, used one after the other.
BLOCK_BYTES = 1 << 20


class PassageFinder:
    """An Aho-Corasick automaton whose letters are words and whose patterns are the windows of all items."""

    def __init__(self, texts: Iterable[str | None], window: int) -> None:
        self._numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in enumerate(texts):
            words = [self._numbers.setdefault(w, len(self._numbers) + 1) for w in split_words((text or "").encode())]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at:at + window]), set()).add(item)
        self._matches = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE) if owners else None
        for words, items in owners.items():
            self._matches.add_word(words, (len(words), sorted(items)))
        if self._matches:
            self._matches.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """First and last word (exclusive) of every match, and the numbers of all items that match."""
        if not self._matches or not words:
            return [], set()
        found = list(self._matches.iter(tuple(map(self._numbers.get, words, repeat(0)))))
        return [(end + 1 - size, end + 1) for end, (size, _) in found], {i for _, (_, items) in found for i in items}


def hit_runs(data: bytes, count: int, matches: Sequence[tuple[int, int]]) -> list[dict[str, int]]:
    """Maximal runs of matched words, with their place in the original text in code points."""
    depth = np.zeros(count + 1, np.int64)
    first, last = np.array(matches, np.int64).T
    np.add.at(depth, first, 1)
    np.add.at(depth, last, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate(([False], np.frombuffer(data.translate(WORD_BYTES), np.uint8) != 32, [False]))
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return [{"first": a, "words": b - a, "start": int(points[borders[2 * a]]), "end": int(points[borders[2 * b - 1]])}
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def find_passages(documents: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str,
                  window: int = WINDOW) -> DataFrame:
    """Find every passage of ``window`` consecutive words that a document shares with an item.

    Words are runs of digits, letters and characters beyond ASCII, A to Z in
    lower case; whatever separates them does not matter.  Each document is read once, whole, by
    an automaton over the windows of all items.  Only a benchmark of more than
    ``BLOCK_BYTES`` is dealt over several automata, so that none outgrows a worker.

    Returns one row per row: ``key``, ``n_words``, ``hits`` (maximal runs of
    matched words: ``first`` word, number of ``words``, ``start`` and ``end`` in
    code points of the original text) and ``items``, the sorted distinct keys
    of the items found.  A null text has no words; an item without words
    matches nothing, and one without a key marks words but is not listed.
    """
    spark = documents.sparkSession
    bounded_batches(spark)
    asked = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    volume = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-volume // BLOCK_BYTES)
    if blocks > 1:
        asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))), "benchmark-items")
    key_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((documents, key), (items, item_key)))
    found = f"n_words long, hits array<struct<first:long,words:long,start:long,end:long>>, items array<{item_type}>"
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"),
                            *[F.expr(f"cast(null as {c.split(' ', 1)[1]})").alias(c.split(" ", 1)[0]) for c in found.split(", ")])
    item_list = pa.list_(asked.select("item").limit(0).toArrow().schema.field("item").type)
    hit_list = pa.list_(pa.struct([(c, pa.int64()) for c in ("first", "words", "start", "end")]))

    for block in range(max(blocks, 1)):
        chosen = (asked.where(F.col("block") == block) if blocks > 1 else asked).select("item", "text").toArrow()
        shared = spark.sparkContext.broadcast((chosen.column("item").to_pylist(), PassageFinder(chosen.column("text").to_pylist(), window)))
        more = block + 1 < blocks

        def run(batches: Iterable[pa.RecordBatch], shared=shared, more=more) -> Iterator[pa.RecordBatch]:
            names, finder = shared.value
            for batch in batches:
                for part in slices(batch, "text"):
                    counts, hits, listed = [], [], []
                    for data, hit, known in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("hits").to_pylist(), part.column("items").to_pylist()):
                        words = split_words(data)
                        matches, numbers = finder.find(words)
                        counts.append(len(words))
                        if matches and hit:
                            matches += [(h["first"], h["first"] + h["words"]) for h in hit]
                        hits.append(hit_runs(data, len(words), matches) if matches else hit or [])
                        listed.append(sorted({names[n] for n in numbers if names[n] is not None} | set(known or [])))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key"), *([part.column("text")] if more else []), pa.array(counts, pa.int64()), pa.array(hits, hit_list), pa.array(listed, item_list)],
                        ["key", *(["text"] if more else []), "n_words", "hits", "items"])

        rows = rows.mapInArrow(run, f"key {key_type}, {'text string, ' if more else ''}{found}")
        if more:
            rows = stored(rows, "scanned-documents")
    return rows.withColumnRenamed("key", key)
