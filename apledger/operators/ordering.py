"""Consecutive 1-based positions in a global order, computed without one big task.

The rows are range-partitioned and sorted by the order key; each row's
position is its index inside its partition plus the row count of all
earlier partitions.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apledger.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a consecutive 1-based position following ``order`` (which must be total)."""
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    tagged = (df.repartitionByRange(int(n), *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_part", "_offset")
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_offset"))
