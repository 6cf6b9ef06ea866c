"""SimHash fingerprints and near-duplicates by ball hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from apledger.llm.components import connected_components
from apledger.llm.tables import bounded_batches, slices
from apledger.session import stored

#: For every byte, its bits spread over the eight bytes of an integer.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
SEED = 42


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of all runs of ``words`` words, A to Z in lower case, white space as single blanks."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    count = max(1, len(parts) - words + 1)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:count]
    joined = b" ".join(parts)
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends[-count:].tolist()))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each text, the bits that are set in more than half of its hashes."""
    sizes = np.array([len(h) for h in hashes])
    result = np.zeros(len(hashes), np.uint64)
    if not sizes.any():
        return result
    lanes = SPREAD[np.concatenate(hashes).view(np.uint8).reshape(-1, 8)]
    # A byte counts up to 255, so the hashes are first summed in groups of that many.
    groups = -(-sizes // 255)
    owner = np.repeat(np.arange(len(sizes)), groups)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(groups) - groups, groups)
    starts = np.repeat(np.cumsum(sizes) - sizes, groups) + 255 * inside
    counts = np.add.reduceat(lanes, starts, axis=0).view(np.uint8).reshape(-1, 64).astype(np.int64)
    filled = np.flatnonzero(sizes)
    totals = np.add.reduceat(counts, np.flatnonzero(inside == 0), axis=0)
    result[filled] = np.packbits(2 * totals > sizes[filled, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def fingerprints(documents: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed integer) of each document; 0 for one without words."""
    bounded_batches(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                bits = majority_bits([shingle_hashes(t, words) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(bits.view(np.int64))], ["key", "fingerprint"])

    return (rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")
            .withColumnRenamed("key", key))


def ball(distance: int) -> list[tuple[int, int]]:
    """Masks and flips that give all variants within half the distance.

    Two fingerprints within an even distance share a variant that is at most
    half of it from either.  With an odd distance one differing bit is left
    over.  It lies in one of three blocks, so each block is masked in turn and
    the flips are made outside it.  The mark of the masked block is part of
    the variant.
    """
    everything = (1 << 64) - 1
    blocks = [range(0, 21), range(21, 42), range(42, 64)] if distance % 2 else [range(0)]
    found = []
    for block in blocks:
        keep = everything ^ sum(1 << b for b in block)
        flips = {1 << block[0] if block else 0}
        for _ in range(distance // 2):
            flips |= {f ^ (1 << b) for f in flips for b in range(64) if b not in block}
        found += [(keep, f) for f in sorted(flips)]
    return [tuple(v - (1 << 64) if v >> 63 else v for v in pair) for pair in found]


def connecting_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within the distance that connect all members that any such links connect.

    Each member is compared with those that nothing has reached yet, so a
    group gives fewer links than it has members.
    """
    found, left = [], members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            member = reached.pop()
            near = np.bitwise_count(left ^ member) <= distance
            if near.any():
                found += [(member, other) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return found


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits, directly or over others.

    Expects distinct values of ``fingerprint``.  They emit their variants,
    meet by variant, and are then compared in full.
    """
    masks = F.array(*[F.struct(F.lit(keep).cast("long").alias("keep"), F.lit(flip).cast("long").alias("flip"))
                      for keep, flip in ball(distance)])
    variants = F.transform(masks, lambda m: F.col("fingerprint").bitwiseAND(m["keep"]).bitwiseXOR(m["flip"]))
    met = (distinct.select("fingerprint", F.explode(variants).alias("variant"))
           .repartition("variant").sortWithinPartitions("variant"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variant, member = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(variant: np.ndarray, member: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.diff(variant, prepend=~variant[:1]))
            sizes = np.diff(starts, append=len(variant))
            shared = sizes > 1
            pairs = [p for s, n in zip(starts[shared], sizes[shared]) for p in connecting_links(member[s:s + n], distance)]
            pairs = np.unique(np.array(pairs, np.uint64).reshape(-1, 2), axis=0).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            variant = np.concatenate((variant, batch.column("variant").to_numpy()))
            member = np.concatenate((member, batch.column("fingerprint").to_numpy().view(np.uint64)))
            if not len(variant):
                continue
            last = np.searchsorted(variant, variant[-1])  # this variant may go on in the next batch
            if last:
                yield links(variant[:last], member[:last])
                variant, member = variant[last:], member[last:]
        if len(variant):
            yield links(variant, member)

    return met.mapInArrow(run, "a long, b long").distinct()


def simhash_groups(documents: DataFrame, key: str, text: str, words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns ``key``, ``fingerprint`` and ``component_id``, the smallest key of
    the group, one row per row.  Texts without words have fingerprint 0 and
    are linked like others; a null text counts as empty.  Keys are integers;
    rows that share one keep their own fingerprints but form one group.
    """
    marked = stored(fingerprints(documents, key, text, words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    links = fingerprint_links(distinct, distance)
    first = lambda side: distinct.select(F.col("fingerprint").alias(side), F.col("first").alias(f"first_{side}"))
    groups = connected_components(links.join(first("a"), "a").join(first("b"), "b").select("first_a", "first_b"))
    of_fingerprint = (distinct.join(groups, F.col("first") == F.col("node"), "left")
                      .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return marked.join(of_fingerprint, "fingerprint").select(key, "fingerprint", "component_id")
