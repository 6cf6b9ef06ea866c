"""Shared intermediate tables of one run over a tables folder.

Building a ``Pipeline`` is free; each property declares its plan once and
later properties reuse it, so a job that needs the invoice table and the
ledger plans the import only once.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.config import DEFAULT_CONFIG, PipelineConfig
from apledger.operators import changes, ingest, productivity, reassign, sla, summaries
from apledger.session import cut_lineage, session_conf, stored
from apledger.sources.tables import SourceTables


class Pipeline:
    """``daily_rules`` adds the rules of the daily workbooks to those of the weekly ones.

    The invoice table has only these ``columns``.
    """

    def __init__(self, spark: SparkSession, root: str, cfg: PipelineConfig = DEFAULT_CONFIG, daily_rules: bool = False,
                 columns: tuple[str, ...] = ingest.INVOICE_COLUMNS):
        self.spark = spark
        self.cfg = cfg
        self.daily_rules = daily_rules
        self.columns = columns
        self.tables = SourceTables(spark, root)

    def with_change_files(self, change_files: DataFrame) -> Pipeline:
        """The same run under other corrections; what does not depend on them is shared."""
        other = Pipeline(self.spark, self.tables.root, self.cfg, self.daily_rules, self.columns)
        other.tables = SourceTables(self.spark, self.tables.root, **{**self.tables.given, "change_files": change_files})
        for name in ("ledger", "invoices", "roster", "legacy_absences", "day_buckets", "week_buckets", "week_index"):
            setattr(other, name, getattr(self, name))
        return other

    @cached_property
    def catalog(self) -> DataFrame:
        return ingest.extract_catalog(self.tables.erp_lines, self.cfg)

    @cached_property
    def selection(self) -> DataFrame:
        return stored(ingest.extract_selection(self.catalog), "selection")

    @cached_property
    def classified(self) -> DataFrame:
        return ingest.classified_postings(self.tables, self.selection, self.cfg)

    @cached_property
    def window(self) -> DataFrame:
        return stored(ingest.import_window(ingest.team_entry_dates(self.tables, self.selection, self.cfg), self.selection), "import-window")

    @cached_property
    def windowed(self) -> DataFrame:
        return ingest.in_window(self.classified, self.window)

    @cached_property
    def imported(self) -> DataFrame:
        """Invoice table as imported, before reassignment."""
        return ingest.stored_invoices(self.windowed, "imported", self.columns)

    @cached_property
    def ledger(self) -> DataFrame:
        return stored(ingest.import_ledger(self.selection, self.window, self.imported), "ledger")

    @cached_property
    def rules(self) -> DataFrame:
        t = self.tables
        sheets = t.sheet_rows.unionByName(t.daily_rule_rows) if self.daily_rules else t.sheet_rows
        return reassign.validate_reassignment_rules(sheets, t.team_roster, t.company_codes, self.cfg)

    @cached_property
    def invoices(self) -> DataFrame:
        """Invoice table after owner reassignment: the input of every report, which reads only the columns it needs."""
        return reassign.owner_reassignment(self.imported, self.rules, self.cfg)

    @cached_property
    def roster(self) -> DataFrame:
        return summaries.member_roster(self.tables.user_map, self.tables.team_roster, self.cfg)

    # Corrections --------------------------------------------------------------

    @cached_property
    def calendar(self) -> dict[str, DataFrame]:
        t = self.tables
        events, status = changes.calendar_events(t.change_files, t.team_roster, self.cfg)
        live, tomb = changes.fold_calendar(events)
        live, tomb = stored(live, "absences"), stored(tomb, "absence-tombstones")
        return {"events": events, "status": status, "live": live, "tombstones": tomb}

    @cached_property
    def credit(self) -> dict[str, DataFrame]:
        t = self.tables
        events, status = changes.credit_events(t.change_files, t.team_roster, t.company_codes, self.cfg)
        live, tomb = changes.fold_credit(events)
        live, tomb = stored(live, "overrides"), stored(tomb, "override-tombstones")
        return {"events": events, "status": status, "live": live, "tombstones": tomb}

    def quarantine(self, *status: DataFrame) -> DataFrame:
        """Write rejected change files with their reason and text, apart from the state."""
        rejected = reduce(DataFrame.unionByName, status).where(F.col("status") == "rejected")
        bodies = self.tables.change_files.select("file_name", "folder", "body")
        return stored(rejected.join(bodies, ["file_name", "folder"]), "quarantine")

    @cached_property
    def absence_rows(self) -> DataFrame:
        return changes.validate_absence_rows(self.tables.sheet_rows, self.tables.team_roster, self.cfg)

    @cached_property
    def legacy_absences(self) -> DataFrame:
        return changes.legacy_absence_import(self.absence_rows)

    @cached_property
    def absences(self) -> DataFrame:
        return changes.calendar_absences(self.calendar["live"], self.calendar["tombstones"], self.legacy_absences)

    # Productivity -------------------------------------------------------------

    @cached_property
    def slice_rows(self) -> DataFrame:
        return productivity.slice_rows(self.invoices, self.ledger, self.cfg)

    @cached_property
    def day_buckets(self) -> DataFrame:
        return cut_lineage(productivity.member_day_buckets(self.slice_rows, self.roster))

    @cached_property
    def week_buckets(self) -> DataFrame:
        return cut_lineage(productivity.member_week_buckets(self.slice_rows, self.roster))

    @cached_property
    def week_index(self) -> DataFrame:
        return cut_lineage(productivity.week_index(self.slice_rows))

    @cached_property
    def working_days(self) -> DataFrame:
        return productivity.member_working_days(self.ledger, self.absences, self.roster, self.cfg)

    @cached_property
    def credited(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """(weekly, daily) buckets after credit transfers, and the credits per pair of members."""
        weekly, daily, pairs = productivity.credit_transfer(self.day_buckets, self.week_buckets, self.week_index,
                                                            self.credit["live"], self.roster, self.cfg)
        return cut_lineage(weekly), daily, pairs

    # Mailbox SLA ----------------------------------------------------------------

    @cached_property
    def sla(self) -> dict[str, DataFrame]:
        """Snapshot file statuses and the six SLA tables, materialised once."""
        # The typed projection of a list is wider than one generated method may be;
        # interpreting it avoids compiling it again and again only to fall back.
        with session_conf(self.spark, spark__sql__codegen__wholeStage="false"):
            return {name: stored(df, name) for name, df in sla.snapshot_import(self.tables.sla_snapshot_rows).items()}

    def sla_report(self, as_of=None) -> "sla.SlaReport":
        return sla.SlaReport(self.sla, as_of or self.cfg.sla_as_of, self.cfg)
