"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apledger.llm.prefix import prefix_sum
from apledger.operators.ordering import with_positions
from apledger.session import stored

#: Fixed-point units of one copy; all sums of expected copies are exact integers.
COPY = 1 << 24
#: Parts into which documents of similar size in one source are dealt.
PARTS = 256


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(documents: DataFrame, weights: Sequence[float], volume: float, most: float) -> DataFrame:
    """Target size per source.

    Expects ``source`` and ``size``.  Sources in code point order, null last,
    take the weights in turn and share ``volume`` times the total size.  No
    target passes ``most`` times the source's own size; what is left over is
    shared among the others by weight.  Returns ``source``, ``source_size``,
    ``weight`` and ``target``.  Only sums reach the driver.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = with_positions(sizes, [F.col("source").isNull(), F.col("source")])
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1
    sources = stored(placed.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight")), "mix-sources")
    cap, level = F.col("source_size") * float(most), 0.0
    while True:
        full = F.col("weight") * level >= cap
        left = sources.agg(F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not left[2]:
            break
        risen = (volume * (left[0] or 0) - (left[1] or 0.0)) / left[2]
        if risen <= level:
            break
        level = risen
    return sources.withColumn("target", F.least(F.col("weight") * level, cap))


def mix(documents: DataFrame, weights: Sequence[float], volume: float = 1.5, most: float = 2.0,
        seed: int = 0, key: str = "doc_id") -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Expects ``key``, ``source`` and ``size``; other columns pass through.
    Within a source, all documents expect the same number of copies.  Their
    expected copies are summed up in order of size, one random offset per
    source is added, and a document is taken once per whole number its share
    crosses.  Ordering by size spreads the copies evenly over short and long
    documents, so a source misses its target by about its largest document at
    most.  Adds ``source_size``, ``target`` and ``copies``; the same input and
    seed give the same result.  Documents of size 0 may be taken as well; a
    source without any words takes nothing.
    """
    targets = source_targets(documents, weights, volume, most)
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * COPY)).otherwise(0)
    targets = targets.select("source", "source_size", "target", rate.cast("long").alias("rate"))
    kept = [c for c in documents.columns if c not in ("source_size", "target", "copies")]
    records = documents.select(F.struct(*kept).alias("record"))  # its columns may have any names
    source, size, name = F.col("record.source"), F.col("record.size"), F.col("record")[key]
    dealt = (records.join(targets, source.eqNullSafe(targets["source"]))
             .withColumn("group", F.concat(F.when(source.isNull(), "-").otherwise("+"), F.coalesce(source, F.lit(""))))
             .withColumn("band", F.floor(F.log2(size + 1) * 8))
             .withColumn("part", F.pmod(F.xxhash64(name), F.lit(PARTS))))
    summed = prefix_sum(dealt, ["group"], ["band", "part"], [size, name], "rate", "before")
    start = F.col("before") + F.pmod(F.xxhash64("group", F.lit(seed)), F.lit(COPY))
    crossed = F.expr(f"(start + rate) div {COPY} - start div {COPY}")
    return (summed.withColumn("start", start).withColumn("copies", crossed)
            .select("record.*", "source_size", "target", "copies"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``copies`` says."""
    return (mixed.where(F.col("copies") > 0)
            .select(F.struct(*mixed.columns).alias("record"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("record.*"))
