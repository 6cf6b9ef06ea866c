"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.maxPlanStringLength": "262144",
}


def build_session(master: str | None = None, app_name: str = "apledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs that write intermediate tables, stream checkpoints or exports put
    them under this folder.  It must be set on the session.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/apledger/{job}/{uuid.uuid4().hex}"


@contextmanager
def session_conf(spark: SparkSession, **settings: str):
    """Temporarily change SQL settings for the plans executed inside the block."""
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


#: Bytes of Parquet files that a task reads when it sorts whole rows of text, which take over ten times as much in memory.
SORTED_SCAN_BYTES = 16 << 20


@contextmanager
def small_scans(spark: SparkSession, most: int = SORTED_SCAN_BYTES):
    """Let tasks that sort what they scan read no more than fits in memory, so that they spill nothing."""
    name = "spark.sql.files.maxPartitionBytes"
    now = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
    with session_conf(spark, **{name: str(min(now, most))}):
        yield


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def intermediates(spark: SparkSession):
    """Remove what :func:`stored` writes inside the block once the block ends.

    DataFrames read their intermediates only when they are run, so results
    must be written or collected inside the block.
    """
    token = _written.set([])
    try:
        yield
    finally:
        written = _written.get()
        _written.reset(token)
        for path in written:
            remove_folder(spark, path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably in the shared folder and drop its lineage."""
    return stored(df, "lineage")


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet in the shared folder and read it back.

    With ``by`` there is a folder per value of that column, so readers that
    filter on it skip the others; the writing tasks are of even size.

    This cuts the lineage in files that outlive any executor.  Spark also
    knows the table's real size afterwards, so it picks a broadcast join by
    bytes, and only where the table is small.
    """
    path = run_dir(df.sparkSession, name)
    if (written := _written.get()) is not None:
        written.append(path)
    if by:
        df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_text_file(lines: DataFrame, folder: str, name: str) -> str:
    """Write the lines of a one-partition DataFrame as one file of this name in a new folder."""
    spark = lines.sparkSession
    lines.write.text(f"{folder}/parts")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = files.globStatus(path(f"{folder}/parts/part-*"))[0].getPath()
    files.rename(part, path(f"{folder}/{name}"))
    return f"{folder}/{name}"
