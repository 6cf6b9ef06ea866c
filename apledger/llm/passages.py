"""Removal of long passages that occur more than once, found by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from apledger.llm.tables import bounded_batches, slices
from apledger.session import stored

#: Positions handled at once, so that memory does not grow with a text.
CHUNK = 1 << 20

#: Neighbouring strings that are compared as one block: they differ in this many bytes less one at either end.
BLOCK = 8

_MIX = np.uint64(0x9E3779B97F4A7C15)


def leading_bytes(data: np.ndarray, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """The eight bytes from each position on, or from those given, as numbers that sort like them."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)[at]).view(">u8").ravel().astype(np.uint64)


def _first_lowest(leads: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` positions, the first one whose leading bytes have the lowest hash."""
    count = len(leads) - width + 1
    hashes = leads * _MIX
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    keys = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(leads), dtype=np.uint64)
    keys = np.concatenate((keys, np.full(-len(keys) % width, ~np.uint64(0)))).reshape(-1, width)
    before = np.minimum.accumulate(keys, 1).ravel()
    after = np.minimum.accumulate(keys[:, ::-1], 1)[:, ::-1].ravel()
    return (np.minimum(after[:count], before[width - 1:width - 1 + count]) & np.uint64((1 << 24) - 1)).astype(np.int64)


def sampled_suffixes(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Choose suffixes so that equal strings of ``length`` bytes choose the same one at the same place.

    Yields arrays of the chosen suffixes, their leading bytes, and the first
    and last start of the strings that chose them.  At least half of such a
    string follows the start of its suffix.
    """
    half = length // 2
    for at in range(0, len(data) - length + 1, CHUNK):
        leads = leading_bytes(np.frombuffer(data, np.uint8)[at:at + CHUNK + length - 1])
        chosen = _first_lowest(leads[:len(leads) + 8 - half], length - half + 1)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        yield chosen[first] + at, leads[chosen[first]], first + at, np.append(first[1:], len(chosen)) - 1 + at


def string_blocks(data: bytes, at: np.ndarray, most: np.ndarray, least: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Deal the strings that start ``least`` to ``most`` bytes before the suffixes ``at`` into blocks of neighbours.

    Blocks are counted from the suffix, so equal strings lie at the same place
    of their blocks.  Returns per block the leading bytes and digest of the
    core that all its strings contain, the bytes on its left and right that
    only some of them contain, where the core starts, and how many bytes
    before the core its first and last string start.
    """
    blocks = most // BLOCK - least // BLOCK + 1
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks - least // BLOCK, blocks)
    core = np.repeat(at, blocks) - BLOCK * number
    most = np.minimum(np.repeat(most, blocks) - BLOCK * number, BLOCK - 1)
    least = np.maximum(np.repeat(least, blocks) - BLOCK * number, 0)
    padded = np.frombuffer(bytes(8) + data + bytes(8), np.uint8)
    bits = lambda count: (8 * count).astype(np.uint64)
    one, byte = np.uint64(1), np.uint64(8)
    left = leading_bytes(padded, core) & ((one << bits(most)) - one)
    right = leading_bytes(padded, core + length + 9 - BLOCK) >> byte >> bits(least) << bits(least)
    return (leading_bytes(padded, core + 8), _digests(data, core, core + length + 1 - BLOCK),
            left << byte | most.astype(np.uint64), right << byte | least.astype(np.uint64), core, most, least)


def _digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))), np.uint64, len(starts))


def _batch(columns: list[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One batch of 64-bit columns from the pieces of many texts."""
    if columns:
        joined = [np.concatenate(c) for c in zip(*columns)]
        yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in joined], names)


def shared_suffixes(suffixes: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Which suffixes share their beginning with another one, and how much of it.

    Expects ``lead``, the nested ``keys`` (each stands for a longer
    beginning), ``ref`` and ``place``.  Spark samples splitters and
    range-partitions the suffixes by their leading bytes; every range is
    sorted, and each suffix is compared with its neighbours.  Places are part
    of the order, so a suffix that occurs very often is spread over several
    ranges; the outermost suffixes of each range are compared across the
    boundaries.  Returns ``ref`` and ``place`` of suffixes that are ``repeated``
    (share all keys with another) or ``parted`` (another shares the first key
    only, and this one is next to it or alone); a suffix may appear twice.
    Parted ones come with ``lead`` and their keys.
    """
    order = ["lead", *keys, "ref", "place"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: np.ndarray, before: np.ndarray, after: np.ndarray, edge: bool) -> pa.RecordBatch:
            """Rows with the number of keys they share with the suffixes before and after them."""
            shares = (before > 0) | (after > 0) | edge
            rows, before, after = rows[:, shares], before[shares], after[shares]
            parted = ((before > 0) & (before < len(keys))) | ((after > 0) & (after < len(keys)))
            if not edge:
                rows = np.concatenate((rows[:-2] * parted, rows[-2:]))  # the other keys have done their work
            return pa.RecordBatch.from_arrays([*[pa.array(c) for c in rows], pa.array(np.maximum(before, after) == len(keys)), pa.array(parted),
                                               pa.array(np.full(len(parted), edge))], [*order, "repeated", "parted", "edge"])

        last, before, none = None, np.zeros(1, int), np.zeros(1, int)
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in order])
            if not rows.shape[1]:
                continue
            if last is None:
                yield result(rows[:, :1], none, none, True)
            else:
                rows = np.concatenate((last, rows), 1)
            same = np.logical_and.accumulate(rows[:len(keys) + 1, 1:] == rows[:len(keys) + 1, :-1])[1:].sum(0)
            yield result(rows[:, :-1], np.concatenate((before, same))[:-1], same, False)
            last, before = rows[:, -1:], np.concatenate((before, same))[-1:]
        if last is not None:
            yield result(last, before, none, False)
            yield result(last, none, none, True)

    types = ", ".join(f"{c} long" for c in order)
    compared = stored(suffixes.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                      .mapInArrow(compare, f"{types}, repeated boolean, parted boolean, edge boolean").withColumn("range", F.spark_partition_id()), name)
    alike = lambda column, n: F.size(F.collect_set(column).over(Window.partitionBy("lead", *keys[:n]))) > 1
    edges = compared.where("edge").withColumns({"repeated": alike("range", len(keys)), "parted": alike(F.struct(*keys), 1)})
    return compared.where("not edge").union(edges).where("repeated or parted").select(*order, "repeated", "parted")


def remove_repeats(documents: DataFrame, key: str, text: str, length: int = 400) -> DataFrame:
    """Remove every byte that is covered by a string of ``length`` bytes with another start anywhere.

    Texts are taken as UTF-8, and strings do not cross texts.  Sorting all
    suffixes would move many times the corpus, so only sampled ones are sorted.
    Each stands for the strings that chose it; as equal strings choose the
    same suffix at the same place, nothing is missed.  Where the whole
    stretch of these strings occurs again, all of them are repeats.  Where
    stretches have only the beginning of the suffix in common, the strings of
    one of each kind are sorted in blocks of neighbours, and one by one only
    in blocks that share their core.

    Returns ``key``, ``spans`` (start and end of each removed run) and ``kept``
    (the remaining bytes, joined), one row per row.  A null text counts as empty.  Rows that repeat remove each other.
    """
    spark = documents.sparkSession
    bounded_batches(spark)
    half, steps = length // 2, 2 * length  # a place is a position and how far before it its first and last string start
    texts = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("ref", F.xxhash64("key", "text"))

    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for ref, text in zip(part.column("ref").to_pylist(), part.column("text").to_pylist()):
                    data = text.encode()
                    for at, lead, first, last in sampled_suffixes(data, length):
                        found.append((lead, _digests(data, at, at + half), _digests(data, first, last + length),
                                      np.full(len(at), ref), (at * steps + at - first) * steps + at - last))
                yield from _batch(found, ["lead", "start", "whole", "ref", "place"])

    long_texts = texts.where(F.octet_length("text") >= length).select("ref", "text")
    shared = shared_suffixes(long_texts.mapInArrow(chosen, "lead long, start long, whole long, ref long, place long"), ["start", "whole"], "suffixes")
    shared = stored(shared.groupBy("ref", "place").agg(F.max("repeated").alias("repeated"), F.max("parted").alias("parted")), "shared-suffixes")
    open_places = shared.where("parted").groupBy("ref").agg(F.collect_list("place").alias("places"))

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for ref, text, places in zip(part.column("ref").to_pylist(), part.column("text").to_pylist(), part.column("places")):
                    places = places.values.to_numpy()
                    *keys, core, most, least = string_blocks(text.encode(), places // steps ** 2, places // steps % steps, places % steps, length)
                    found.append((*keys, np.full(len(core), ref), (core * steps + most) * steps + least))
                yield from _batch(found, ["lead", "core", "left", "right", "ref", "place"])

    cores = shared_suffixes(long_texts.join(open_places.hint("shuffle_hash"), "ref")
                            .mapInArrow(blocks, "lead long, core long, left long, right long, ref long, place long"), ["core", "left", "right"], "blocks")
    # A string is its core and seven bytes around it, of which the last ``back`` ones of the left side precede the core.
    around = f"((left >>> 8) & ((1L << (8 * back)) - 1)) << (8 * ({BLOCK - 1} - back)) | (right >>> 8) >>> (8 * back)"
    strings = (cores.where("parted").groupBy("ref", "place").agg(*[F.first(c).alias(c) for c in ("core", "left", "right")])
               .withColumn("back", F.explode(F.expr(f"sequence(cast(place % {steps} as int), cast(place div {steps} % {steps} as int))")))
               .select(F.col("core").alias("lead"), F.expr(f"(({around}) << 8) | back").alias("around"), "ref",
                       F.expr(f"(place div {steps ** 2} - back) * {steps ** 2}").alias("place")))
    found = [shared, cores, shared_suffixes(strings, ["around"], "strings")]
    places = (reduce(DataFrame.union, [f.where("repeated").select("ref", "place") for f in found])
              .groupBy("ref").agg(F.collect_list("place").alias("places")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                spans, kept = [], []
                for text, places in zip(part.column("text").to_pylist(), part.column("places")):
                    data = text.encode()
                    found = covered(places.values.to_numpy(), steps, length) if places.is_valid else []
                    edges = [0, *(e for span in found for e in span), len(data)]
                    spans.append([{"start": s, "end": e} for s, e in found])
                    kept.append(b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                                  pa.array(kept, pa.binary())], ["key", "spans", "kept"])

    kind = texts.schema["key"].dataType.simpleString()
    return (texts.join(places.hint("shuffle_hash"), "ref", "left").select("key", "text", "places")
            .mapInArrow(cut, f"key {kind}, spans array<struct<start:long,end:long>>, kept binary").withColumnRenamed("key", key))


def covered(places: np.ndarray, steps: int, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes under the strings at these places, in order."""
    at = places // steps ** 2
    starts, ends = at - places // steps % steps, at - places % steps + length
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1])))
    return list(zip(starts[new].tolist(), ends[np.append(new[1:], len(starts)) - 1].tolist()))
