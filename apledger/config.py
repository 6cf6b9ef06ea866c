"""Fixed business constants of the pipeline.

Values that must be exact for right results (system names, document-type
groups, absence and work types) are stated once here, in natural order.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime


@dataclass(frozen=True)
class PipelineConfig:
    # ERP systems that deliver weekly extract workbooks.
    systems: tuple[str, ...] = ("SYS-A", "SYS-B", "SYS-C", "SYS-D", "UK")
    # Systems whose layout has no entry-date column; posting date stands in.
    systems_without_entry_date: tuple[str, ...] = ("SYS-A", "UK")
    # Document types that count as a reversal when the amount is positive.
    reversal_types: tuple[str, ...] = ("KR", "RE", "RB", "1H", "1H-CSV")
    # Document types that are credit notes.
    credit_note_types: tuple[str, ...] = ("KG", "ST", "1R")
    # Portal-upload document type, and its name once classified as a file upload.
    portal_type: str = "1H"
    file_upload_type: str = "1H-CSV"
    # Channel codes (is_csv) and their names.
    channels: tuple[tuple[int, str], ...] = ((0, "manual"), (1, "csv"), (2, "envoy"))
    # Absence types, and the day weight of each in working-day figures.
    absence_types: tuple[str, ...] = ("Holiday", "Sickness", "Other", "Half Day")
    half_day_type: str = "Half Day"
    # Work types of credit overrides.
    work_types: tuple[str, ...] = ("manual", "csv", "envoy")
    # Weekday names accepted in reassignment rules, Monday to Friday.
    rule_weekdays: tuple[str, ...] = ("Mon", "Tue", "Wed", "Thu", "Fri")
    # Value of the envelope "app" and "feature" fields written by the workbench.
    app_name: str = "ap-workbench"
    credit_feature: str = "production-credit-overrides"
    # Change-file name patterns.
    calendar_file_pattern: str = r"^invoice_calendar_.*\.json$"
    credit_file_pattern: str = r"^invoice_production_overrides_.*\.json$"
    # Defaults.
    default_daily_target: int = 100
    unknown_user_threshold: int = 10
    workweek_days: int = 5
    aged_after_days: int = 5
    # First rule row of the Overrides sheet and first data row of the Absences sheet.
    overrides_first_row: int = 9
    absences_first_row: int = 2
    # Number of most recent slices per channel kept in the core tier.
    core_weeks: int = 2
    # Caps of the SLA lists; the figures themselves use every row.
    sla_open_cap: int = 500
    sla_actions_cap: int = 500
    sla_weekly_cap: int = 120
    sla_daily_cap: int = 500
    # Reporting time of the SLA report when none is given.
    sla_as_of: datetime = datetime(2026, 12, 31, 12, 0, 0)
    # Words the text audit flags; callers supply their own list.
    deny_words: tuple[str, ...] = ("confidential", "password")

    def channel_name_of(self) -> dict[int, str]:
        return dict(self.channels)


DEFAULT_CONFIG = PipelineConfig()
