"""Prefix sums inside groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sum(df: DataFrame, group: list[str], bucket: list[str], order: list[str | Column], value: str,
               name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the group.

    Rows are ordered by the ``bucket`` columns, then by ``order``.  Each
    bucket is summed on its own, and the totals of earlier buckets are added
    as an offset, so the largest unit of work is one bucket.  Group and bucket
    columns must not be null.
    """
    keys = [*group, *bucket]
    earlier = Window.partitionBy(*group).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).agg(F.sum(value).alias("_bucket_total"))
               .withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)))
               .drop("_bucket_total"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, keys)
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_offset"))
