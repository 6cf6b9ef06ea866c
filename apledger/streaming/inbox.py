"""Inbox streams: change files, ERP extracts and mailbox snapshots.

Every stream reads its inbox with the file source and a checkpoint, and
handles each micro-batch in ``foreachBatch``.  What is kept per file goes to an
:class:`EpochLog`, which counts one attempt per micro-batch.  State is kept per
key in :class:`~apledger.plans.versions.VersionedTables`: a micro-batch reads and
replaces only the parts with its own keys.  The greatest file name decides, so any
arrival order and any replay give the result of the batch jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.config import DEFAULT_CONFIG, PipelineConfig
from apledger.operators import changes, ingest, sla
from apledger.plans.storage import InvoiceStore
from apledger.plans.versions import VersionedTables
from apledger.session import intermediates, session_conf, stored
from apledger.sources.tables import SourceTables

CHANGE_FILE_SCHEMA = "file_name string, folder string, modified_at timestamp, body string"
ERP_SCHEMA = ("file_path string, source_row bigint, document_type string, entry_date string, posting_date string, "
              "document_date string, user_id string, vendor_name string, supplier_number string, "
              "document_number string, company_code string, amount string, reference string, session_name string, "
              "payment_block string")
SNAPSHOT_SCHEMA = ("file_name string, file_modified_at timestamp, row_no bigint, "
                   "fields array<struct<name:string,value:string>>")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class EpochLog:
    """Append-only tables whose micro-batches count once, however often they are replayed.

    Every attempt at a micro-batch writes all its tables to folders of its
    own.  A commit row, written last, names the attempt that counts; what an
    attempt without such a row has left behind is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = f"{self.root}/commits"

    def commits(self) -> DataFrame:
        """``epoch`` and ``attempt`` of every finished micro-batch."""
        if not path_exists(self.spark, self._commits):
            return self.spark.createDataFrame([], "epoch long, attempt string")
        rows = self.spark.read.schema("epoch long, attempt string").parquet(self._commits)
        return rows.groupBy("epoch").agg(F.min("attempt").alias("attempt"))

    def append(self, epoch: int, tables: dict[str, DataFrame], by: str | None = None) -> None:
        """Add the rows of a micro-batch; with ``by`` there is a folder per value of that column."""
        if not self.commits().where(F.col("epoch") == epoch).isEmpty():
            return
        attempt = f"try-{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.partitionBy(*([by] if by else [])).parquet(f"{self.root}/{name}/epoch={epoch}/attempt={attempt}")
        self.spark.createDataFrame([(epoch, attempt)], "epoch long, attempt string").coalesce(1).write.mode("append").parquet(self._commits)

    def read(self, name: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.root}/{name}").withColumn("epoch", F.col("epoch").cast("long"))
        return rows.join(self.commits(), ["epoch", "attempt"], "left_semi").drop("epoch", "attempt")


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# Change files ---------------------------------------------------------------------

#: Parts into which the entries of each kind are dealt.  A micro-batch rewrites only the parts that hold its entries.
STATE_PARTS = 64
CALENDAR_EVENTS = "file_name string, folder string, is_add int, position int, member string, date date, type string, created_by string"
CREDIT_EVENTS = ("file_name string, folder string, created_by string, is_add int, position int, week_start date, date date, from_member string, "
                 "to_member string, count int, work_type string, country string, company_code string, document_type string, reference string, "
                 "reason string, override_id string")
#: Schema of the events and key of the entries, per kind.
STATE_OF = {"calendar_events": (CALENDAR_EVENTS, ["member", "date"]), "credit_events": (CREDIT_EVENTS, ["override_id"])}


def update_state(spark: SparkSession, state: str, name: str, events: DataFrame) -> None:
    """Let new events take part in deciding their entries.  An event that comes twice changes nothing."""
    schema, key = STATE_OF[name]
    tables = VersionedTables(spark, f"{state}/{name}", "part")
    new = events.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(STATE_PARTS)).cast("int"))
    touched = [r.part for r in new.select("part").distinct().collect()]
    if touched:
        known = tables.read("events", f"{schema}, part int", touched)
        tables.replace({"events": changes.deciding_events(known.unionByName(new), ["part", *key])}, touched)


def change_inbox(spark: SparkSession, inbox: str, state: str, team_roster: DataFrame, company_codes: DataFrame,
                 cfg: PipelineConfig = DEFAULT_CONFIG, files_per_trigger: int | None = None) -> None:
    """Process every change file that has arrived in ``inbox``; resumable through ``state``."""
    reader = spark.readStream.schema(CHANGE_FILE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(inbox)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.cache()
        cal_events, cal_status = changes.calendar_events(batch, team_roster, cfg)
        cr_events, cr_status = changes.credit_events(batch, team_roster, company_codes, cfg)
        ignored = batch.where(changes.change_kind(F.col("file_name"), cfg) == "ignored").select(
            "file_name", "folder", F.lit("ignored").alias("kind"), F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("string").alias("reason"))
        statuses = cal_status.select("file_name", "folder", "kind", "status", "reason").unionByName(
            cr_status.select("file_name", "folder", "kind", "status", "reason")).unionByName(ignored)
        update_state(spark, state, "calendar_events", cal_events)
        update_state(spark, state, "credit_events", cr_events)
        EpochLog(spark, f"{state}/log").append(epoch_id, {"files": statuses})
        batch.unpersist()

    _run(stream, handle, f"{state}/checkpoint")


def change_state(spark: SparkSession, state: str) -> dict[str, DataFrame]:
    """File statuses, quarantined files and the current absences and overrides with their tombstones."""
    files = EpochLog(spark, f"{state}/log").read("files")
    decided = {name: VersionedTables(spark, f"{state}/{name}", "part").read("events", f"{schema}, part int") for name, (schema, _) in STATE_OF.items()}
    live, tomb = changes.fold_calendar(decided["calendar_events"])
    olive, otomb = changes.fold_credit(decided["credit_events"])
    return {"files": files.select("file_name", "kind", "status").distinct(),
            "quarantine": files.where(F.col("status") == "rejected"),
            "absences": live, "absence_tombstones": tomb, "overrides": olive, "override_tombstones": otomb}


# ERP extracts -----------------------------------------------------------------------

def extract_inbox(spark: SparkSession, inbox: str, state: str, tables: SourceTables,
                  cfg: PipelineConfig = DEFAULT_CONFIG, files_per_trigger: int | None = None) -> InvoiceStore:
    """Each arriving extract re-imports its whole batch from the extracts of that batch landed so far."""
    store = InvoiceStore(spark, f"{state}/store")
    reader = spark.readStream.schema(ERP_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(inbox)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        log = EpochLog(spark, f"{state}/log")
        batch_of = ingest.parse_extract_path(F.col("file_path"), cfg)["extraction_date"]
        log.append(epoch_id, {"landed": batch.withColumn("extraction_date", batch_of)}, by="extraction_date")
        arrived = [r[0] for r in batch.select(batch_of).distinct().collect() if r[0]]
        if not arrived:
            return
        landed = log.read("landed").where(F.col("extraction_date").isin(arrived)).select(*batch.columns)
        parts = reimport_all(SourceTables(spark, tables.root, **{**tables.given, "erp_lines": landed}), cfg)
        store.replace_batches(parts["invoices"], parts["ledger"])

    _run(stream, handle, f"{state}/checkpoint")
    return store


def reimport_all(t: SourceTables, cfg: PipelineConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Re-import every batch of the given rows, incoming copies winning."""
    return ingest.import_files(t, ingest.batch_selection(ingest.extract_catalog(t.erp_lines, cfg)), cfg)


# Mailbox snapshots --------------------------------------------------------------------

def _replace_mailboxes(spark: SparkSession, state: str, name: str, rows: DataFrame) -> None:
    """Replace a list of the mailboxes for which a later-named valid file has arrived."""
    tables = VersionedTables(spark, f"{state}/{name}", "mailbox")
    newest = {r.mailbox: r.file_name for r in rows.groupBy("mailbox").agg(F.max("file_name").alias("file_name")).collect()}
    held = tables.read("rows", rows.schema, newest).groupBy("mailbox").agg(F.max("file_name").alias("file_name"))
    for r in held.collect():
        if r.file_name >= newest[r.mailbox]:
            del newest[r.mailbox]
    if newest or not tables.current()[0]:
        tables.replace({"rows": rows.where(F.col("file_name").isin(list(newest.values())))}, newest)


def snapshot_inbox(spark: SparkSession, inbox: str, state: str, files_per_trigger: int | None = None) -> None:
    """Normalise every arriving snapshot file once and replace the tables of its mailbox if it is the latest."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(inbox)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # The typed projection of a list is wider than one generated method may be.
        with intermediates(spark), session_conf(batch.sparkSession, spark__sql__codegen__wholeStage="false"):
            parts = sla.snapshot_files(batch)
            for name in sla.TABLE_OF_LIST.values():
                _replace_mailboxes(spark, state, name, stored(parts[name], name))
            EpochLog(spark, f"{state}/log").append(epoch_id, {"status": parts["status"]})

    _run(stream, handle, f"{state}/checkpoint")


def snapshot_state(spark: SparkSession, state: str) -> dict[str, DataFrame]:
    """The status of every snapshot file landed so far, and the current SLA tables."""
    found = {"status": sla.applied_status(EpochLog(spark, f"{state}/log").read("status"))}
    for name in sla.TABLE_OF_LIST.values():
        found[name] = VersionedTables(spark, f"{state}/{name}", "mailbox").read("rows").drop("file_name")
    return found
