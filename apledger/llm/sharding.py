"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apledger.llm.prefix import prefix_sum

#: Parts of a shard that are numbered separately; a part holds 1 / (shards * parts) of the rows.
PARTS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard a key belongs to: an integer from 0 to ``len(weights) - 1``.

    Every shard draws an exponential waiting time from the hash of key and
    shard number, divided by the shard's weight; the shortest one wins.  A
    new shard therefore only takes keys to itself, and a removed one only
    gives its own away.  A shard of weight 0 gets nothing.  A null key has a
    place like any other.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above zero")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0])
    uniform = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    draws = F.transform(shards, lambda s: F.struct((-F.log(uniform(s["shard"])) / s["weight"]).alias("wait"),
                                                   s["shard"].alias("shard")))
    return F.array_min(draws)["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within the shard, in an order fixed by the keys).

    Columns of these names are replaced.  Records with equal keys go to the
    same shard and get slots of their own.  An empty table stays empty.
    """
    others = [c for c in records.columns if c not in ("shard", "slot")]
    placed = records.select(F.struct(*others).alias("record"), rendezvous_shard(F.col(key), weights).alias("shard"),
                            F.pmod(F.xxhash64(key, F.lit("part")), F.lit(PARTS)).cast("int").alias("part"), F.lit(1).cast("long").alias("one"))
    return prefix_sum(placed, ["shard"], ["part"], ["record"], "one", "slot").select("record.*", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard, spread over as many tasks as a shard has parts in the shuffle."""
    assigned.repartition("shard", F.floor(F.col("slot") / 1_000_000)).write.partitionBy("shard").parquet(path)
