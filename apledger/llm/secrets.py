"""Secret scans over historical versions with a ledger of what has been scanned."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apledger.session import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: all matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``hint`` is a cheaper pattern found in every text that has such a match.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
         r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24, r"[0-9a-f]{24}"),
)
#: Raise this whenever RULES change: every content is then scanned again.
RULES_VERSION = 1

LEDGER_SCHEMA = "blob string, rules_version int, spans array<struct<start:int,rule:int,end:int>>"


def content_address(text: Column) -> Column:
    """SHA-256 of the text; null counts as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger in a folder; empty where nothing has been scanned yet.

    Scans that overlap in time may both record a content.
    """
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _steps(text: Column, number: int, rule: Rule) -> Column:
    """Per match, the characters since the last one, its own length and that of the group that counts."""
    lengths = lambda strings: F.transform(strings, F.length)
    found = lambda group: lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)))
    steps = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"), found(0).alias("size"),
                         found(rule.group).alias("counted"))
    numbered = F.transform(steps, lambda s, i: F.struct(F.lit(number).alias("rule"), i.alias("i"), s["gap"].alias("gap"),
                                                        s["size"].alias("size"), s["counted"].alias("counted")))
    return F.when(text.rlike(rule.hint), numbered).otherwise(F.array().cast(
        "array<struct<rule:int,i:int,gap:int,size:int,counted:int>>"))


def find_spans(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of each content: ``blob`` and sorted ``spans`` (start, rule number, end).

    Expects ``blob`` and ``text``; rows that repeat count once.  Positions are code points, the
    end is exclusive.  A content without secrets gets an empty list.
    """
    text = F.coalesce("text", F.lit(""))
    steps = (contents.select("blob", F.explode_outer(F.concat(*[_steps(text, n, r) for n, r in enumerate(rules)])).alias("s"))
             .select("blob", "s.*").repartition("blob").dropDuplicates())
    so_far = Window.partitionBy("blob", "rule").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = F.element_at(F.array(*[F.lit(r.least) for r in rules]), F.col("rule") + 1)
    return (steps.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
            .withColumn("span", F.when(F.col("counted") >= least,
                                       F.struct((F.col("end") - F.col("size")).alias("start"), "rule", "end")))
            .groupBy("blob").agg(F.array_sort(F.collect_list("span")).alias("spans")))


def scan_versions(versions: DataFrame, key: str, text: str, ledger_path: str) -> DataFrame:
    """Scan contents the ledger lacks, record them, and return the secrets of every version.

    Every row of ``versions`` is one version of a path and is addressed by
    its content.  Only contents without a ledger row for the current rules are
    scanned, each once, however many paths and versions carry it.  The new
    ledger rows appear all at once when the write is committed, so a failed
    run leaves the ledger as it was and can simply be repeated.

    Returns ``key`` and ``spans`` for each row of ``versions``.  Rows that
    repeat get a result each, and a null text counts as empty.
    """
    spark = versions.sparkSession
    current = lambda: read_ledger(spark, ledger_path).where(F.col("rules_version") == RULES_VERSION)
    addressed = stored(versions.select(F.col(key).alias("key"), content_address(F.col(text)).alias("blob")), "secret-versions")
    carriers = (addressed.groupBy("blob").agg(F.min("key").alias("key"))
                .join(current().select("blob"), "blob", "left_anti"))
    # Only these keys are held in memory for the join; the texts stream past them unsorted.
    contents = (versions.select(F.col(key).alias("key"), F.col(text).alias("text"), content_address(F.col(text)).alias("blob"))
                .alias("v").join(carriers.hint("shuffle_hash").alias("c"),
                                 (F.col("v.blob") == F.col("c.blob")) & F.col("v.key").eqNullSafe(F.col("c.key")))
                .select("v.blob", "v.text"))
    (find_spans(contents).select("blob", F.lit(RULES_VERSION).alias("rules_version"), "spans")
     .write.mode("append").parquet(ledger_path))
    # Equal contents have equal spans, so of several ledger rows any one will do.
    secrets = current().where(F.size("spans") > 0).select("blob", "spans").dropDuplicates(["blob"])
    return (addressed.join(secrets, "blob", "left")
            .select(F.col("key").alias(key), F.coalesce("spans", F.array().cast(
                "array<struct<start:int,rule:int,end:int>>")).alias("spans")))


def span_text(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rule"] + 1), s["start"], s["end"])), ",")
