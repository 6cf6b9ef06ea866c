"""Exact duplicates by sorting whole normalised contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apledger.session import stored

#: Bytes of equal texts that are sorted as one run.  Larger groups are split into runs of about this size.
RUN_BYTES = 16 << 20
#: Leading characters by which splitters are sampled, so that samples stay small however long the texts.
LEAD = 24


def fold_case(text: Column) -> Column:
    """Lower-case A to Z only; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def exact_groups(records: DataFrame, key: str, content: Column, largest: bool = False) -> DataFrame:
    """Group records of identical content and name the one that stays.

    Rows are range-partitioned by their content: Spark samples the splitters
    and sorts each range externally, which puts equal contents side by side,
    and neighbours are compared in full.  The order starts with the first
    characters, then a hash, so the sampled keys are short and a common
    opening does not fill one range.  Equal contents of many bytes are cut
    into several runs; the runs' results are joined by SHA-256.

    Returns one row per record: ``key``, ``keep_id`` (the smallest key of the
    group, or the largest), ``group_size``, ``kept`` and ``text_sha256``.
    Records that share a key stay or go together.  A null content is a content
    like any other, and a null key stays only where the group has no other.
    """
    best = F.max if largest else F.min
    rows = records.select(F.col(key).alias("id"), content.alias("content")).withColumn("mark", F.xxhash64("content"))
    common = stored(rows.groupBy("mark").agg(F.sum(F.octet_length("content") + 8).alias("bytes"), F.count(F.lit(1)).alias("n"))
                    .where((F.col("bytes") > RUN_BYTES) & (F.col("n") > 1))
                    .select("mark", F.ceil(F.col("bytes") / RUN_BYTES).alias("runs")), "exact-common")
    run = F.coalesce(F.pmod(F.xxhash64("id"), F.col("runs")), F.lit(0)).alias("run")
    order = ["lead", "mark", "run"]
    ordered = Window.partitionBy(*order).orderBy("content")
    differs = ~F.col("content").eqNullSafe(F.lag("content").over(ordered))
    runs = stored(
        rows.join(common, "mark", "left")
        .select("id", "content", F.left("content", F.lit(LEAD)).alias("lead"), "mark", run, F.col("runs").isNotNull().alias("split"))
        .repartitionByRange(*order)
        .withColumn("differs", differs.cast("int"))
        .select("id", *order, "split", F.sha2("content", 256).alias("sha"), F.sum("differs").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("group"))
        .groupBy(*order, "group")
        .agg(best("id").alias("best"), F.count(F.lit(1)).alias("n"), F.collect_list(F.struct("id")).alias("ids"),
             F.first("split").alias("split"), F.first("sha").alias("sha"))
        .select("sha", "best", "n", "ids", "split"), "exact-runs")
    whole = runs.where("split").groupBy("sha").agg(best("best").alias("all_best"), F.sum("n").alias("all_n"))
    keep = F.when(F.col("split"), F.col("all_best")).otherwise(F.col("best"))
    return (runs.join(whole, "sha", "left")
            .select(F.explode("ids.id").alias(key), keep.alias("keep_id"),
                    F.coalesce("all_n", "n").alias("group_size"), "sha")
            .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("sha").alias("text_sha256")))
