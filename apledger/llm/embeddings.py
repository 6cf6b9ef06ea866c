"""Near-duplicate embeddings by NN-descent."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apledger.llm.components import connected_components
from apledger.session import stored

#: Length of a neighbour list, and how many of its members a vector may gain from one meeting.  A vector has
#: one list for its own group and one for all others.
NEIGHBOURS = 10
GAINED = 3
#: Most vectors compared at once while searching; larger meetings are split.
MEETING = 64
#: The first neighbours come from so many random orders, in which similar vectors stand close together.
ORDERS = 8
PLANES = 24
ROUNDS = 3
#: Vectors of a group that are compared with each other in one piece when all links are counted.
BLOCK = 1000
#: So many groups and so many single vectors are checked against the whole table.
AUDITED = 1000
#: Searches use half precision; what comes this close to the threshold is checked in double precision.
MARGIN = 0.01


def unit_vector(embedding: Column, width: int) -> Column:
    """The vector at length 1 in double precision, filled up with zeros; null if it has no direction."""
    size = F.sqrt(F.aggregate(embedding, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    unit = F.concat(F.transform(embedding, lambda x: x.cast("double") / size), F.array_repeat(F.lit(0.0), F.lit(width) - F.size(embedding)))
    return F.when((size > 0) & (size < float("inf")), unit)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _joining_links(similar: np.ndarray, groups: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of a meeting that join all groups which any of its links join.

    The most similar pairs come first, and a pair whose groups are joined by
    then is not needed.  Pairs too close to the threshold for half precision
    may turn out to be no links, so they join nothing yet.
    """
    groups = groups.copy()
    a, b = np.nonzero(np.triu(similar >= threshold - MARGIN) & (groups[:, None] != groups))
    needed = []
    for i in np.argsort(-similar[a, b]):
        one, other = groups[a[i]], groups[b[i]]
        if one != other:
            needed.append(i)
            if similar[a[i], b[i]] >= threshold + MARGIN:
                groups[groups == one] = other
    return a[needed], b[needed]


def _pairs_of_meeting(nodes: np.ndarray, groups: np.ndarray, vectors: np.ndarray, worst: dict[bool, np.ndarray],
                      threshold: float) -> tuple[np.ndarray, ...]:
    """Links between groups and, for each vector, the few most similar ones that are better than the worst it knows."""
    similar = vectors @ vectors.T
    same = groups[:, None] == groups
    found = [_joining_links(similar, groups, threshold)]
    count = min(GAINED, len(nodes) - 1)
    for own in (False, True):
        eligible = np.where(same == own, similar, -2)
        np.fill_diagonal(eligible, -2)
        others = np.argpartition(-eligible, count - 1, axis=1)[:, :count]
        better = np.take_along_axis(eligible, others, 1) > np.maximum(worst[own][:, None], -1.5)
        found.append((np.repeat(np.arange(len(nodes)), better.sum(1)), others[better]))
    a, b = (np.concatenate(side).astype(np.int64) for side in zip(*found))
    return nodes[a], nodes[b], similar[a, b], same[a, b]


def _meet(placed: DataFrame, threshold: float) -> DataFrame:
    """Compare vectors that stand together: neighbouring rows with the same ``place``.

    Expects rows sorted by ``place`` with ``node``, ``component``, ``half``,
    ``worst_own`` and ``worst_other``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, node = batch.column("place").to_numpy(), batch.column("node").to_numpy()
            component = batch.column("component").to_numpy()
            worst = {True: batch.column("worst_own").to_numpy(), False: batch.column("worst_other").to_numpy()}
            vectors = np.frombuffer(b"".join(batch.column("half").to_pylist()), np.float16).reshape(len(node), -1).astype(np.float32)
            starts = np.flatnonzero(np.diff(place, prepend=place[:1] - 1))
            found = []
            for start, end in zip(starts, [*starts[1:], len(place)]):
                # Halves of a split meeting overlap, so that neighbours in the order always meet.
                for at in range(start, max(start + 1, end - MEETING // 2), MEETING // 2):
                    part = slice(at, min(end, at + MEETING))
                    if part.stop - at > 1:
                        found.append(_pairs_of_meeting(node[part], component[part], vectors[part], {own: w[part] for own, w in worst.items()}, threshold))
            if found:
                a, b, similar, own = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(similar.astype(np.float32)), pa.array(own)],
                                                 ["node", "other", "similar", "own"])

    return placed.mapInArrow(run, "node long, other long, similar float, own boolean")


def _nearest(candidates: DataFrame, threshold: float) -> DataFrame:
    """The best neighbours of each vector (``listed``), and every link between groups even if it enters no list."""
    rank = F.row_number().over(Window.partitionBy("node", "own").orderBy(F.desc("similar"), "other"))
    return (candidates.groupBy("node", "other", "own").agg(F.max("similar").alias("similar"))
            .withColumn("listed", rank <= NEIGHBOURS).where(F.col("listed") | _may_join(threshold)))


def _may_join(threshold: float) -> Column:
    return ~F.col("own") & (F.col("similar") >= threshold - MARGIN)


def _first_lists(vectors: DataFrame, width: int, threshold: float, seed: int) -> DataFrame:
    """Neighbours from random orders: vectors sorted by the sides of random planes on which they lie."""
    planes = np.random.default_rng(seed).standard_normal((ORDERS * PLANES, width)).astype(np.float32)
    powers = 1 << np.arange(PLANES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column("half")
            rows = np.frombuffer(b"".join(half.to_pylist()), np.float16).reshape(len(half), -1).astype(np.float32)
            sides = ((rows @ planes.T > 0).reshape(-1, ORDERS, PLANES) * powers).sum(2)
            for order in range(ORDERS):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(half), order)), pa.array(sides[:, order]), *batch.columns],
                                                 ["place", "side", *batch.schema.names])

    placed = vectors.select("node", "component", "half").mapInArrow(run, "place long, side long, node long, component long, half binary")
    no_list = F.lit(-2.0).cast("float")
    return _meet(placed.repartitionByRange("place", "side", "node").sortWithinPartitions("place", "side", "node")
                 .withColumns({"worst_own": no_list, "worst_other": no_list}), threshold)


def _neighbours_of_neighbours(lists: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Let all vectors meet that have a neighbour in common.

    A popular neighbour is met by many, so its meetings may lie in several partitions.
    """
    of = lambda own: F.when(F.col("own") == own, F.col("similar"))
    worst = lambda own: F.when(F.count(of(own)) == NEIGHBOURS, F.min(of(own))).otherwise(F.lit(-2.0)).cast("float")
    known = lists.groupBy("node").agg(worst(True).alias("worst_own"), worst(False).alias("worst_other"))
    pairs = lists.select(F.col("other").alias("place"), "node").union(lists.select(F.col("node").alias("place"), F.col("other").alias("node")))
    carried = vectors.select("node", "component", "half").join(known, "node", "left").fillna(-2.0, ["worst_own", "worst_other"])
    met = pairs.distinct().join(carried, "node").withColumn("turn", F.xxhash64("node"))
    return _meet(met.repartitionByRange("place", "turn").sortWithinPartitions("place", "turn"), threshold)


def search_links(vectors: DataFrame, width: int, threshold: float, seed: int) -> DataFrame:
    """Candidate links between groups from NN-descent: pairs close to the threshold or above it.

    Expects ``node``, ``component`` and ``half``.  Near-copies cannot crowd out
    other groups, since these have a list of their own.
    """
    found = [stored(_nearest(_first_lists(vectors, width, threshold, seed), threshold), "neighbours")]
    for _ in range(ROUNDS):
        lists = found[-1].where("listed").drop("listed")
        found.append(stored(_nearest(lists.union(_neighbours_of_neighbours(lists, vectors, threshold).select(lists.columns)), threshold), "neighbours"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links.where(_may_join(threshold)).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _exact(links: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    side = lambda name: vectors.select(F.col("node").alias(name), F.col("unit").alias(f"unit_{name}"))
    cosine = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return links.join(side("a"), "a").join(side("b"), "b").where(cosine >= threshold).select("a", "b")


def count_links(groups: DataFrame, threshold: float) -> DataFrame:
    """Count all links inside each group: the neighbour lists of its vectors, enlarged to the whole group.

    Expects ``node``, ``component``, ``copies`` and ``unit``.  A group is cut
    into blocks, every pair of blocks is compared on its own, and only counts
    leave the comparison.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (groups.join(sizes, "component").withColumn("block", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"),
                     "block", "node", "copies", "unit"))

    def run(keys: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors, copies = _rows(table.column("unit").chunk(0)), table.column("copies").to_numpy()
        linked = vectors @ vectors.T >= threshold
        np.fill_diagonal(linked, False)
        if keys[1].as_py() != keys[2].as_py():
            linked &= table.column("block").to_numpy()[:, None] != table.column("block").to_numpy()
        return pa.table({"node": table.column("node"), "links": linked @ copies})

    return (dealt.groupBy("component", "first", "second").applyInArrow(run, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def missed_links(vectors: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Links that lead out of a group, for some vectors that are compared with the whole table.

    Expects ``node``, ``component`` and ``unit``.  Every group is drawn as one
    vector, so large groups do not hide the others, and vectors without a link
    are drawn on their own.  Links inside a group are never missed.
    """
    turn = F.xxhash64("node", F.lit(seed))
    drawn = vectors.groupBy("component").agg(F.min_by("node", turn).alias("node"), (F.count(F.lit(1)) > 1).alias("linked"))
    some = lambda rows: rows.orderBy(turn).limit(AUDITED).select("node")
    chosen = vectors.join(some(drawn.where("linked")).union(some(drawn.where("not linked"))), "node").select("node", "component", "unit").toPandas()
    if chosen.empty:
        return vectors.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    nodes, groups, queries = chosen["node"].to_numpy(), chosen["component"].to_numpy(), np.stack(chosen["unit"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                missed = queries @ _rows(part.column("unit")).T >= threshold
                a, b = np.nonzero(missed & (groups[:, None] != part.column("component").to_numpy()))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(part.column("node").to_numpy()[b])], ["a", "b"])

    return vectors.select("node", "component", "unit").mapInArrow(run, "a long, b long")


def near_duplicate_embeddings(embeddings: DataFrame, key: str, embedding: str, threshold: float = 0.95) -> DataFrame:
    """Link embeddings whose cosine is at least ``threshold``.

    Equal vectors are first merged into one.  NN-descent then refines a
    neighbour graph, starting from random orders, by comparing neighbours of
    neighbours.  Linked vectors form groups, and the search is repeated with
    other orders for links between groups, until it finds none and an audit
    that compares some vectors with all others finds none either.  Every
    repetition joins groups, so this ends.  At last all links inside each group
    are counted in full.

    Returns ``key``, ``n_links``, ``component_id`` (the smallest linked key,
    directly or over others) and ``kept``, one row per row.  Vectors that are
    null, zero or hold null or non-finite numbers link with nothing.  Shorter
    vectors count as if they ended in zeros.  Rows that share a key count as
    vectors of their own.
    """
    width = embeddings.agg(F.max(F.size(embedding))).first()[0] or 0
    rows = stored(embeddings.select(F.col(key).alias("key"), unit_vector(F.col(embedding), max(width, 1)).alias("unit")), "units")
    usable = rows.where(F.col("unit").isNotNull())
    merged = usable.groupBy("unit").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("copies"))

    def halve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = [v.tobytes() for v in _rows(batch.column("unit")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(half, pa.binary())], [*batch.schema.names, "half"])

    vectors = stored(merged.mapInArrow(halve, "unit array<double>, node long, copies long, half binary"), "vectors")
    grouped = vectors.withColumn("component", F.col("node"))
    links = None
    for seed in count():
        more = stored(_exact(search_links(grouped, max(width, 1), threshold, seed), vectors, threshold), "links")
        if more.isEmpty():
            more = stored(missed_links(grouped, threshold, seed), "links")
        if more.isEmpty():
            break
        links = more if links is None else links.union(more)
        groups = stored(connected_components(links), "groups")
        grouped = stored(vectors.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped-vectors")
    counted = count_links(grouped.join(groups.select("node"), "node") if links is not None else grouped.limit(0), threshold)
    classes = (grouped.select("unit", "node", "copies", "component").join(counted, "node", "left")
               .select("unit", F.col("component").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(classes, "unit", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
