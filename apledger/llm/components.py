"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apledger.session import stored


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest among them and the node.

    With ``both_ways`` a node looks at all its neighbours and moves the larger
    ones, otherwise it looks at the smaller ones and moves these and itself.
    """
    if both_ways:
        around = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    else:
        around = links
    around = around.toDF("node", "other")
    # Stored, so that the join can split a node with very many neighbours over several tasks.
    smallest = stored(around.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node")), "smallest-neighbours")
    moved = around.join(smallest, "node")
    if both_ways:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = (moved.select(F.col("other").alias("high"), F.col("least").alias("low"))
                 .union(smallest.select("node", "least")))
    return moved.where(F.col("high") > F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node that has a link.

    Takes two columns of integer node ids; direction, repeats and links of a
    node to itself do not matter.  Each pass turns the neighbourhoods into
    stars around their smallest node, so long chains shrink quickly.  Returns
    ``node`` and ``component``.  Every pass is written to the shared folder;
    only a count and a checksum reach the driver.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    state = None
    while True:
        links = stored(links, "components")
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        links = _star(_star(links, True), False)
    return links.toDF("node", "component").union(links.select("low", "low").distinct())
