"""Composed runs: the daily run, the productivity export, the SLA report, and store helpers."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apledger.config import DEFAULT_CONFIG, PipelineConfig
from apledger.operators import audit, ingest, layouts, productivity, sla, summaries
from apledger.plans.pipeline import Pipeline
from apledger.plans.storage import InvoiceStore
from apledger.plans.versions import VersionedTables, replace_tables
from apledger.session import stored
from apledger.sources.tables import SourceTables

STEP_SCHEMA = "step string, table_name string, rows bigint"


def _steps(spark: SparkSession, steps: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(steps, STEP_SCHEMA)


def _write(df: DataFrame, path: str) -> int:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _content(rows: DataFrame, by: str) -> DataFrame:
    """Number of rows per part, and a checksum that does not depend on their order."""
    plain = [F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, T.MapType) else F.col(f.name) for f in rows.schema.fields]
    checksum = F.sum(F.xxhash64(*plain).cast("decimal(38,0)")).cast("string")
    return rows.groupBy(F.col(by).alias("part")).agg(F.count(F.lit(1)).alias("rows"), checksum.alias("checksum"))


def export_changed_weeks(tables: dict[str, DataFrame], site: VersionedTables) -> dict[str, int]:
    """Bring the published tables up to date by writing only the weeks whose content differs.

    Weeks that no table holds any more go.  Readers see all changes at once.
    Only a checksum per table and week reaches the driver.  Returns the rows
    written per table.
    """
    spark, by = site.spark, site.by
    found = reduce(DataFrame.unionByName, [_content(rows, by).withColumn("name", F.lit(name)) for name, rows in tables.items()])
    new, old = defaultdict(dict), defaultdict(dict)
    for r in found.collect():
        new[r.part][r.name] = (r.rows, r.checksum)
    for r in site.read("contents", f"{by} date, name string, rows long, checksum string").collect():
        old[r[by]][r.name] = (r.rows, r.checksum)
    changed = sorted(week for week in {*new, *old} if new.get(week) != old.get(week))
    if changed:
        contents = [(week, name, *what) for week in changed for name, what in new.get(week, {}).items()]
        # Weeks that are gone stay listed as parts without rows.
        site.replace({name: rows.where(F.col(by).isin(changed)) for name, rows in tables.items()}
                     | {"contents": spark.createDataFrame(contents, f"{by} date, name string, rows long, checksum string").coalesce(1)}, changed)
    return {name: sum(new[week][name][0] for week in changed if name in new.get(week, {})) for name in tables}


def productivity_export(p: Pipeline, out: str) -> DataFrame:
    """Serving tables of the dashboard: credited buckets by week and day, detail and trend cube, with the tier of each week.

    ``out`` may hold an earlier export, of which unchanged weeks stay.
    """
    if p.invoices.isEmpty():
        raise ValueError("nothing to export: the invoice table is empty")
    weekly, daily, _ = p.credited
    tiers = productivity.week_tiers(p.week_index, p.cfg).select("extraction_date", "channel", "position", "tier")
    index = p.week_index.join(tiers, ["extraction_date", "channel"])
    written = export_changed_weeks({
        "week_index": index,
        "weekly_buckets": weekly.join(index.select("extraction_date", "channel", "tier", "week_start"), ["extraction_date", "channel"]),
        "daily_buckets": daily, "detail": summaries.invoice_detail(p.invoices),
        "trend_cube": productivity.trend_cube(weekly, p.week_index, p.cfg)}, VersionedTables(p.spark, f"{out}/weeks", "extraction_date"))
    replace_tables(p.spark, f"{out}/filters", {"filter_domains": productivity.filter_domains(weekly)})
    return _steps(p.spark, [("export", name, rows) for name, rows in written.items()])


def release_checks(p: Pipeline) -> DataFrame:
    """One row per stage of the dashboard data, with what it holds and whether that is fit to publish."""
    t, rows = p.tables, F.count(F.lit(1)).alias("items")
    detail = summaries.invoice_detail(p.invoices)
    found = audit.text_audit(t.erp_lines, t.change_files, t.sla_snapshot_rows)
    amount = F.round(F.coalesce(F.sum("amount"), F.lit(0)), 2)
    parts = [("load", t.erp_lines.agg(rows), F.col("items") > 0),
             ("etl_transform", p.imported.agg(rows), F.col("items") > 0),
             ("query", detail.agg(rows, amount.alias("amount")), F.col("items") > 0),
             ("filters", productivity.filter_domains(p.credited[0]).agg(rows, F.count_distinct("domain").alias("domains")),
              F.col("domains") == 2),
             ("quality_scan", found.agg(rows), F.col("items") == 0)]
    none = F.lit(None)
    stages = [df.select(F.lit(stage).alias("stage"), F.when(good, "GREEN").otherwise("RED").alias("status"), "items",
                        (F.col("amount") if "amount" in df.columns else none).cast("decimal(20,2)").alias("amount"))
              for stage, df, good in parts]
    each = stored(reduce(DataFrame.unionByName, stages), "release-stages")
    red = each.agg(F.count_if(F.col("status") == "RED").alias("items"))
    return each.unionByName(red.select(
        F.lit("overall").alias("stage"), F.when(F.col("items") == 0, "GREEN").otherwise("RED").alias("status"), "items",
        none.cast("decimal(20,2)").alias("amount")))


def publish_if_green(p: Pipeline, checks: DataFrame, site: str) -> bool:
    """Bring the published dashboard data up to date, unless a stage is RED."""
    if checks.where((F.col("stage") == "overall") & (F.col("status") == "GREEN")).isEmpty():
        return False
    productivity_export(p, site)
    return True


def import_due_batches(t: SourceTables, store: InvoiceStore, cfg: PipelineConfig = DEFAULT_CONFIG) -> tuple[int, int]:
    """Import the batches that have new extract files; returns how many, and their rows."""
    due = stored(ingest.due_batches(ingest.batch_selection(ingest.extract_catalog(t.erp_lines, cfg)), store.ledger()), "due-files")
    if due.isEmpty():
        return 0, 0
    batch = ingest.import_files(t, due, cfg)
    store.replace_batches(batch["invoices"], batch["ledger"])
    return tuple(batch["ledger"].agg(F.count(F.lit(1)), F.sum("total_rows")).first())


def daily_run(p: Pipeline, root: str) -> DataFrame:
    """Import new batches, reassign owners, fold corrections, export what changed and plan archiving.

    ``root`` keeps the tables from day to day: a run imports only batches
    with new extract files, and the first run only the latest batch.
    """
    spark = p.spark
    store = InvoiceStore(spark, f"{root}/store")
    batches, rows = import_due_batches(p.tables, store, p.cfg)
    p.imported = store.invoices(T.StructType.fromDDL(ingest.INVOICE_SCHEMA))
    p.ledger = stored(store.ledger(), "ledger")
    calendar_only = p.absences.where(F.col("source") == "calendar")
    replace_tables(spark, f"{root}/corrections", {
        "absences": calendar_only, "absence_tombstones": p.calendar["tombstones"],
        "overrides": p.credit["live"], "override_tombstones": p.credit["tombstones"]})
    rejected = p.quarantine(p.calendar["status"], p.credit["status"])
    incoming = p.catalog.where(F.col("location") == "incoming").join(p.ledger, "extraction_date", "left_semi")
    steps = [("import", "batches", batches), ("import", "invoices", rows),
             ("reassign", "changed_owners", p.invoices.where(F.col("original_team_member").isNotNull()).count()),
             ("purge_legacy_absences", "absences", calendar_only.count()),
             ("apply_calendar", "absence_tombstones", p.calendar["tombstones"].count()),
             ("apply_credit", "overrides", p.credit["live"].count()),
             ("apply_credit", "override_tombstones", p.credit["tombstones"].count()),
             ("quarantine", "rejected_files", rejected.count()), ("archive_plan", "files_to_archive", incoming.count())]
    return _steps(spark, steps).unionByName(productivity_export(p, f"{root}/export"))


def sla_dashboard(report: "sla.SlaReport", tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write every part of the SLA report and return one summary row."""
    parts = {
        "week": report.week, "kpis": report.kpis(), "owners": report.owner_summary(),
        "suppliers": report.supplier_summary(), "open_emails": report.open_emails(),
        "recent_actions": report.recent_actions(), "freshness": sla.freshness(tables),
        "weekly_owner_recent": sla.weekly_owner_recent(tables["sla_weekly_owner_table"], report.cfg.sla_weekly_cap),
        "daily_history_recent": sla.daily_history_recent(tables["sla_folder_daily_table"], report.cfg.sla_daily_cap),
    }
    counts = {name: _write(df, f"{out}/{name}") for name, df in parts.items()}
    spark = parts["kpis"].sparkSession
    latest = spark.read.parquet(f"{out}/freshness").where(F.col("table_name") == "all").first()
    basis = spark.read.parquet(f"{out}/week").first()
    return spark.read.parquet(f"{out}/kpis") \
        .withColumn("basis", F.lit(basis.basis)) \
        .withColumn("latest_source_updated_at", F.lit(latest.latest_source_updated_at).cast("timestamp")) \
        .withColumn("owners_listed", F.lit(counts["owners"]).cast("long")) \
        .withColumn("supplier_rows", F.lit(counts["suppliers"]).cast("long")) \
        .withColumn("open_listed", F.lit(counts["open_emails"]).cast("long")) \
        .withColumn("actions_listed", F.lit(counts["recent_actions"]).cast("long"))


def load_invoice_csv(files: DataFrame, store: InvoiceStore) -> None:
    """Store the invoices of CSV files as they are, with one ledger row per batch; files without any record are an error."""
    rows = stored(layouts.csv_invoices(files), "csv-invoices")
    ledger = rows.groupBy("extraction_date").agg(
        F.min("week_start").alias("week_start"), F.max("week_end").alias("week_end"),
        F.array_sort(F.collect_set("file_path")).alias("files_processed"),
        F.array_sort(F.collect_set("system")).alias("systems"), F.count(F.lit(1)).alias("total_rows"))
    if rows.isEmpty():
        raise ValueError("no invoice rows in the CSV files")
    store.replace_batches(rows, ledger)
