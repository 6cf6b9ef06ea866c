"""One function per job, each taking ``(spark, tables_folder)`` and returning a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apledger.operators import changes, ingest, productivity, reassign, sla, summaries
from apledger.operators import audit, detail, insight, layouts
from apledger.plans import orchestration, versions
from apledger.plans.pipeline import Pipeline
from apledger.plans.storage import InvoiceStore
from apledger.session import intermediates, run_dir, stored, write_text_file


def figures(spark: SparkSession, root: str, daily_rules: bool = False) -> Pipeline:
    """A run for jobs that count invoices and need no texts of them, such as vendor names and references."""
    return Pipeline(spark, root, daily_rules=daily_rules, columns=ingest.FIGURE_COLUMNS)


# Import -------------------------------------------------------------------

def extract_catalog(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).catalog


def extract_selection(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).selection


def missing_systems(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return ingest.missing_systems(p.catalog, p.cfg)


def classified_postings(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).classified


def import_window(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).window


def import_ledger(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).ledger


def import_summary(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return ingest.import_summary(p.classified, p.windowed)


def unknown_users(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return ingest.unknown_users(p.tables, p.selection, cfg=p.cfg)


def unknown_doc_types(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return ingest.unknown_doc_types(p.tables, p.selection, p.cfg)


def import_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return ingest.import_reconciliation(p.ledger, p.imported)


def uncounted_postings(spark: SparkSession, root: str) -> DataFrame:
    """Team postings that the import leaves out, with the reason."""
    p = Pipeline(spark, root)
    return ingest.uncounted_postings(p.classified, p.imported, p.window)


def all_weeks(spark: SparkSession, root: str) -> DataFrame:
    return summaries.all_weeks(Pipeline(spark, root).ledger)


# Reassignment ---------------------------------------------------------------

def validate_reassignment_rules(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).rules


def owner_reassignment(spark: SparkSession, root: str) -> DataFrame:
    """Write the invoice table with its new owners and the rules that were rejected."""
    p = Pipeline(spark, root)
    stored(p.rules.where(~F.col("valid")), "rejected-rules")
    inv = stored(p.invoices, "invoices", by="extraction_date")
    return inv.select("extraction_date", "week_start", "week_end", "file_path", "source_row", "system",
                      "document_type", "entry_date", "team_member", "original_team_member", "company_code",
                      "country", "supplier_number", "is_csv", "is_reversal", "amount")


def reassign_preview(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return reassign.reassign_preview(p.imported, p.rules, p.cfg)


# Reports over the invoice table --------------------------------------------

def latest_week(spark: SparkSession, root: str) -> DataFrame:
    return summaries.latest_week(Pipeline(spark, root).invoices)


def invoice_detail(spark: SparkSession, root: str) -> DataFrame:
    return summaries.invoice_detail(Pipeline(spark, root).invoices)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.daily_summary(figures(spark, root).invoices)


def weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.weekly_summary(figures(spark, root).invoices)


def country_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.country_summary(figures(spark, root).invoices)


def doc_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.doc_type_summary(figures(spark, root).invoices)


def system_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.system_summary(figures(spark, root).invoices)


def kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    return summaries.kpi_overview(figures(spark, root).invoices)


def member_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    return summaries.member_daily_performance(figures(spark, root).invoices)


def member_weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    return summaries.member_weekly_totals(figures(spark, root).invoices)


def country_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return summaries.country_breakdown(figures(spark, root).invoices)


def doc_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return summaries.doc_type_breakdown(figures(spark, root).invoices)


def trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    return summaries.trend_weekly(figures(spark, root).invoices)


def quality_rates(spark: SparkSession, root: str) -> DataFrame:
    p = figures(spark, root)
    return summaries.quality_rates(p.invoices, p.cfg)


def member_roster(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).roster


# Corrections ----------------------------------------------------------------

def validate_absence_rows(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).absence_rows


def legacy_absence_import(spark: SparkSession, root: str, absences: DataFrame | None = None) -> DataFrame:
    """Upsert sheet absences into the absence table, if one is given, and write it and the skipped rows."""
    p = Pipeline(spark, root)
    stored(p.absence_rows.where(~F.col("valid")), "skipped-absence-rows")
    sheet = p.legacy_absences
    merged = stored(changes.merge_absences(absences, sheet) if absences else sheet, "absences")
    return merged.where(F.col("source") == changes.SHEET_SOURCE)


def stored_absence_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the sheet absences into the stores' absence table; writes it and the skipped sheet rows."""
    p = Pipeline(spark, root)
    stored(p.absence_rows.where(~F.col("valid")), "skipped-absence-rows")
    return stored(layouts.merge_stored_absences(p.tables.table("stored_table_rows"), p.legacy_absences), "absences")


def absence_calendar_apply(spark: SparkSession, root: str) -> DataFrame:
    """Write live absences, tombstones and rejected calendar files."""
    p = Pipeline(spark, root)
    p.quarantine(p.calendar["status"])
    return p.calendar["live"]


def credit_override_apply(spark: SparkSession, root: str) -> DataFrame:
    """Write live overrides, tombstones and rejected credit files."""
    p = Pipeline(spark, root)
    p.quarantine(p.credit["status"])
    return p.credit["live"].select(*changes.OVERRIDE_COLUMNS)


def correction_state(spark: SparkSession, root: str) -> DataFrame:
    """State of every absence and override that a change file ever touched; the state tables are written too."""
    p = Pipeline(spark, root)
    p.quarantine(p.calendar["status"], p.credit["status"])
    return changes.correction_state(p.calendar["events"], p.credit["events"])


def absence_migration(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Move sheet absences into the calendar by a change file of their own; returns the live absences.

    The result replaces the absence table, so rows that came from sheets
    directly are gone from it.
    """
    p = Pipeline(spark, root)
    stored(p.absence_rows.where(~F.col("valid")), "skipped-absence-rows")
    seed = stored(changes.seed_events(p.absence_rows), "seed-events")
    name = changes.seed_file_name(day)
    write_text_file(changes.change_file_lines(seed, p.cfg), run_dir(spark, "seed-file"), name)
    return stored(changes.migrate_absences(p.calendar["events"], seed, name), "absences")


def active_credit_overrides(spark: SparkSession, root: str) -> DataFrame:
    return changes.active_credit_overrides(Pipeline(spark, root).credit["live"])


def calendar_absences(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).absences


def absences_by_week(spark: SparkSession, root: str) -> DataFrame:
    return changes.absences_by_week(Pipeline(spark, root).absences)


def absence_seed_events(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Sheet absences as events of a calendar change file, which is written too."""
    p = Pipeline(spark, root)
    seed = stored(changes.seed_events(p.absence_rows), "seed-events")
    write_text_file(changes.change_file_lines(seed, p.cfg), run_dir(spark, "seed-file"), changes.seed_file_name(day))
    return seed


def unapplied_change_files(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    cal, cred = p.calendar, p.credit
    cal_dec = cal["live"].select("member", "date", "file_name").unionByName(
        cal["tombstones"].select("member", "date", "file_name"))
    cred_dec = cred["live"].select("override_id", "file_name").unionByName(
        cred["tombstones"].select("override_id", "file_name"))
    return changes.unapplied_change_files(cal["status"], cal["events"], cal_dec, ["member", "date"], "calendar") \
        .unionByName(changes.unapplied_change_files(cred["status"], cred["events"], cred_dec, ["override_id"], "credit"))


def change_run_summary(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    cal, cred = p.calendar, p.credit
    return changes.change_run_summary(cal["status"], cred["status"], (cal["live"], cal["tombstones"]),
                                      (cred["live"], cred["tombstones"]), p.tables.change_files, p.cfg)


# Productivity -----------------------------------------------------------------

def member_day_buckets(spark: SparkSession, root: str) -> DataFrame:
    return figures(spark, root).day_buckets


def member_week_buckets(spark: SparkSession, root: str) -> DataFrame:
    return figures(spark, root).week_buckets


def week_index(spark: SparkSession, root: str) -> DataFrame:
    return figures(spark, root).week_index


def member_working_days(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).working_days


def credit_transfer(spark: SparkSession, root: str) -> DataFrame:
    return figures(spark, root).credited[0]


def credited_day_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Daily buckets per member after credit transfers."""
    return figures(spark, root).credited[1]


def work_handover(spark: SparkSession, root: str) -> DataFrame:
    """Who took over whose work, by rules of the weekly and daily workbooks and by credit overrides."""
    p = figures(spark, root, daily_rules=True)
    return productivity.work_handover(p.invoices, p.credited[2], p.cfg)


def pending_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """Credited invoices and working days that the pending change files will change; writes those that would be rejected."""
    after = figures(spark, root)
    files = after.tables.change_files
    before = after.with_change_files(files.where(F.col("folder") == "processed"))
    rejected = after.quarantine(after.calendar["status"], after.credit["status"]).where(F.col("folder") == "pending")
    stored(rejected, "pending-rejected")
    return insight.correction_effect((before.credited[0], before.working_days), (after.credited[0], after.working_days))


def team_workload(spark: SparkSession, root: str) -> DataFrame:
    """Invoice and mailbox work per batch and member, in total and per working day."""
    p = figures(spark, root)
    return insight.team_workload(p.ledger, p.roster, p.credited[0], p.sla["sla_action_table"], p.working_days.drop("absence_days"))


def trend_cube(spark: SparkSession, root: str) -> DataFrame:
    p = figures(spark, root)
    return productivity.trend_cube(p.credited[0], p.week_index, p.cfg)


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return productivity.filter_domains(figures(spark, root).credited[0])


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return productivity.control_totals(p.week_index, p.credited[0], summaries.invoice_detail(p.invoices), p.cfg)


def week_tiers(spark: SparkSession, root: str) -> DataFrame:
    p = figures(spark, root)
    return productivity.week_tiers(p.week_index, p.cfg)


def member_rank(spark: SparkSession, root: str) -> DataFrame:
    return productivity.member_rank(summaries.weekly_summary(figures(spark, root).invoices))


def week_over_week(spark: SparkSession, root: str) -> DataFrame:
    return productivity.week_over_week(summaries.weekly_summary(figures(spark, root).invoices))


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    p = figures(spark, root)
    return productivity.target_attainment(p.credited[0], p.roster, p.working_days)


# Mailbox SLA --------------------------------------------------------------------

def sla_snapshot_import(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla["status"].select("file_name", "mailbox", "list_name", "status", "rows")


def sla_backlog_flow(spark: SparkSession, root: str) -> DataFrame:
    """Open mail per mailbox from snapshot to snapshot."""
    return sla.backlog_flow(Pipeline(spark, root).tables.sla_snapshot_rows)


def sla_source_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Which store each site's SLA report reads."""
    return sla.source_fallback(Pipeline(spark, root).tables.table("sla_store_rows"))


def sla_email_table(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla["sla_email_table"]


def sla_action_table(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla["sla_action_table"]


def sla_weekly_owner_table(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla["sla_weekly_owner_table"]


def sla_folder_daily_table(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla["sla_folder_daily_table"]


def sla_folder_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla["sla_folder_summary_table"]


def sla_folder_audit_table(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla["sla_folder_audit_table"]


def sla_supplier_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Pipeline(spark, root).sla
    return sla.supplier_keys(t["sla_email_table"], t["sla_action_table"])


def sla_current_week(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla_report().week


def sla_received_emails(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla_report().received()


def sla_resolution(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla_report().resolution()


def sla_kpis(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla_report().kpis()


def sla_owner_summary(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla_report().owner_summary()


def sla_supplier_summary(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla_report().supplier_summary()


def sla_freshness(spark: SparkSession, root: str) -> DataFrame:
    return sla.freshness(Pipeline(spark, root).sla)


def sla_open_emails(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla_report().open_emails()


def sla_recent_actions(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).sla_report().recent_actions()


def sla_weekly_owner_recent(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return sla.weekly_owner_recent(p.sla["sla_weekly_owner_table"], p.cfg.sla_weekly_cap)


def sla_daily_history_recent(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return sla.daily_history_recent(p.sla["sla_folder_daily_table"], p.cfg.sla_daily_cap)


# Stored tables ----------------------------------------------------------------

def invoice_import(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild: write every batch and its ledger row, then read the current table back."""
    p = Pipeline(spark, root)
    store = InvoiceStore(spark, run_dir(spark, "invoice_import"))
    store.replace_batches(p.imported.hint("rebalance", "extraction_date"), p.ledger)
    return store.invoices(p.imported.schema).select(*ingest.INVOICE_COLUMNS)


def invoice_batch_reimport(spark: SparkSession, root: str, extraction_date=None, store: InvoiceStore | None = None) -> DataFrame:
    """Re-import one batch (latest by default) with incoming copies winning, replacing only that batch.

    Without a store, a new one is first filled with every batch.
    """
    p = Pipeline(spark, root)
    if store is None:
        store = InvoiceStore(spark, run_dir(spark, "invoice_batch_reimport"))
        store.replace_batches(p.imported.hint("rebalance", "extraction_date"), p.ledger)
    batch = ingest.batch_reimport(p.tables, extraction_date, p.cfg)
    store.replace_batches(batch["invoices"], batch["ledger"])
    return batch["invoices"]


def reimport_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stored invoices that would appear, vanish or change if every batch were imported again from its latest files."""
    p = Pipeline(spark, root)
    newest = stored(ingest.batch_selection(p.catalog), "newest-files")
    due = stored(insight.out_of_date_batches(p.selection, newest), "out-of-date")
    sides = []
    for files in (p.selection, newest):
        side = Pipeline(spark, root)
        side.selection = stored(files.join(due, "extraction_date", "left_semi"), "compared-files")
        sides.append(ingest.dedup_postings(side.windowed.select("file_path", "source_row", *insight.INVOICE_KEY, *insight.COMPARED)))
    return insight.invoice_differences(*sides)


def invoice_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Load CSV files of normalised invoices into a new store and read it back."""
    store = InvoiceStore(spark, run_dir(spark, "invoice_csv_load"))
    orchestration.load_invoice_csv(Pipeline(spark, root).tables.table("invoice_csv_files"), store)
    return store.invoices(T.StructType.fromDDL(ingest.INVOICE_SCHEMA))


def schema_align(spark: SparkSession, root: str) -> DataFrame:
    """The invoices of all stores in the current layout; their other tables are written beside them."""
    rows = Pipeline(spark, root).tables.table("stored_table_rows")
    versions.replace_tables(spark, run_dir(spark, "schema_align"), {name: layouts.stored_table(rows, name) for name in layouts.LAYOUTS if name != "invoices"})
    return layouts.stored_table(rows, "invoices")


def archive_plan(spark: SparkSession, root: str, extraction_date=None) -> DataFrame:
    """Incoming extract files whose batch is imported, with their archive destination; moves nothing."""
    p = Pipeline(spark, root)
    cat = p.catalog
    incoming = cat.where(F.col("location") == "incoming").join(
        p.ledger.select("extraction_date"), "extraction_date", "left_semi")
    if extraction_date is not None:
        incoming = incoming.where(F.col("extraction_date") == F.lit(extraction_date).cast("date"))
    dest = F.concat(F.lit("/ap/"), F.col("drop_folder"), F.lit("/archive/"), F.date_format("extraction_date", "yyyy"),
                    F.lit("/"), F.date_format("extraction_date", "MM"), F.lit("/"),
                    F.regexp_extract(F.col("file_path"), r"[^/]*$", 0))
    plan = incoming.select("file_path", "extraction_date", dest.alias("destination"))
    existing = cat.select(F.col("file_path").alias("destination"), F.lit(True).alias("already_archived"))
    return plan.join(existing, "destination", "left").select(
        "file_path", "extraction_date", "destination",
        F.coalesce(F.col("already_archived"), F.lit(False)).alias("already_archived"))


# Detail, audit ----------------------------------------------------------------

def dashboard_filter(spark: SparkSession, root: str) -> DataFrame:
    return detail.dashboard_filter(summaries.invoice_detail(Pipeline(spark, root).invoices))


def detail_page(spark: SparkSession, root: str) -> DataFrame:
    return detail.detail_page(detail.ordered_detail(Pipeline(spark, root).invoices))


def detail_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the filtered detail as CSV with a header and return the rows read back from it."""
    rows = detail.dashboard_filter(summaries.invoice_detail(Pipeline(spark, root).invoices))
    path = run_dir(spark, "detail_csv_export")
    detail.write_csv(rows, path)
    return detail.read_csv(spark, path, rows.schema).orderBy(*detail.detail_order())


def text_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Pipeline(spark, root).tables
    return audit.text_audit(t.erp_lines, t.change_files, t.sla_snapshot_rows)


def canonical_records(spark: SparkSession, root: str) -> DataFrame:
    """The invoice detail export mapped to the canonical record layout."""
    return audit.canonical_records(summaries.invoice_detail(Pipeline(spark, root).invoices))


# Composed runs ------------------------------------------------------------------

def daily_run(spark: SparkSession, root: str, site: str | None = None) -> DataFrame:
    """Import of new batches, reassignment, correction folds, export and archive plan; one row per step.

    ``site`` is the folder that keeps the tables from day to day; without one, a new site is begun.
    """
    site = site or run_dir(spark, "daily_run")
    with intermediates(spark):
        return orchestration.daily_run(Pipeline(spark, root), site)


def productivity_export(spark: SparkSession, root: str, site: str | None = None) -> DataFrame:
    """Serving tables of the productivity dashboard; one row per table, with the rows written.

    Of an earlier export in ``site`` only changed weeks are written again.
    """
    site = site or run_dir(spark, "productivity_export")
    with intermediates(spark):
        return orchestration.productivity_export(Pipeline(spark, root), site)


def release_gate(spark: SparkSession, root: str, site: str | None = None) -> DataFrame:
    """Check every stage of the dashboard data, and publish it to ``site`` only if all are GREEN."""
    p = Pipeline(spark, root)
    checks = stored(orchestration.release_checks(p), "release-gate")
    orchestration.publish_if_green(p, checks, site or run_dir(spark, "site"))
    return checks


def sla_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The whole SLA report written as tables; returns the headline row."""
    p = Pipeline(spark, root)
    return orchestration.sla_dashboard(p.sla_report(), p.sla, run_dir(spark, "sla_dashboard"))
