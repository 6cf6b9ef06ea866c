"""Reporting views over the invoice table: per day, week, country, type and system.

Each is one grouped aggregate; Spark splits it into a map-side partial and
a final phase, so only one row per group and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apledger.config import DEFAULT_CONFIG, PipelineConfig


def split_counts() -> list[Column]:
    """total plus the manual, csv and envoy channel counts."""
    return [F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("is_csv") == 0).alias("manual"),
            F.count_if(F.col("is_csv") == 1).alias("csv"),
            F.count_if(F.col("is_csv") == 2).alias("envoy")]


def amount_sum() -> Column:
    return F.sum("amount").cast("decimal(28,4)").alias("total_amount")


def latest_week(invoices: DataFrame) -> DataFrame:
    latest = invoices.select(F.max("extraction_date")).scalar()
    return invoices.where(F.col("extraction_date") == latest).select(
        "extraction_date", "file_path", "source_row", "team_member", "entry_date", "document_type",
        "is_csv", "amount")


def invoice_detail(invoices: DataFrame) -> DataFrame:
    """Dashboard detail listing, newest entry date first."""
    return invoices.select(
        "extraction_date", "week_start", "week_end", "system", "document_type", "entry_date",
        "posting_date", "document_date", "team_member", "document_number", "vendor_name",
        "company_code", "country", "amount", "reference", "is_csv", "supplier_number",
        F.coalesce(F.col("payment_block"), F.lit("")).alias("payment_block"), "file_path", "source_row",
    ).orderBy(F.col("entry_date").desc_nulls_last(), F.col("team_member").asc_nulls_first(),
              "file_path", "source_row")


def daily_summary(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("extraction_date", "week_start", "week_end", "entry_date", "team_member").agg(
        *split_counts(), amount_sum()).select(
        "extraction_date", "week_start", "week_end", "entry_date", "team_member",
        "total", "manual", "csv", "envoy", "total_amount")


def weekly_summary(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("extraction_date", "week_start", "week_end", "team_member").agg(
        *split_counts(), amount_sum(), F.count_distinct("country").alias("countries_served")).select(
        "extraction_date", "week_start", "week_end", "team_member", "total", "manual", "csv", "envoy",
        "total_amount", "countries_served")


def country_summary(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("extraction_date", "week_start", "week_end", "country").agg(
        *split_counts(), amount_sum(), F.count_distinct("team_member").alias("members_active")).select(
        "extraction_date", "week_start", "week_end", "country", "total", "manual", "csv", "envoy",
        "total_amount", "members_active")


def doc_type_summary(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("extraction_date", "week_start", "week_end", "document_type").agg(
        *split_counts(), amount_sum()).select(
        "extraction_date", "week_start", "week_end", "document_type", "total", "manual", "csv", "envoy",
        "total_amount")


def system_summary(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("extraction_date", "week_start", "week_end", "system").agg(
        *split_counts(), amount_sum(), F.count_distinct("team_member").alias("members_active")).select(
        "extraction_date", "week_start", "week_end", "system", "total", "manual", "csv", "envoy",
        "total_amount", "members_active")


def kpi_overview(invoices: DataFrame) -> DataFrame:
    g = invoices.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.count_distinct("team_member").alias("active_members"),
        F.count_distinct("entry_date").alias("working_days"),
        F.count_if(F.col("is_csv") == 0).alias("manual_total"),
        F.count_if(F.col("is_csv") == 1).alias("csv_total"),
        F.count_if(F.col("is_csv") == 2).alias("envoy_total"))
    avg = F.when(F.col("working_days") > 0, F.round(
        F.col("total_invoices").cast("decimal(20,0)") / F.col("working_days").cast("decimal(20,0)"), 1))
    return g.select("extraction_date", "total_invoices", "active_members", "working_days",
                    avg.cast("decimal(20,1)").alias("daily_avg"), "manual_total", "csv_total", "envoy_total")


def member_daily_performance(invoices: DataFrame) -> DataFrame:
    return (invoices.groupBy("extraction_date", "team_member", "entry_date").agg(*split_counts())
            .orderBy("extraction_date", "team_member", "entry_date"))


def member_weekly_totals(invoices: DataFrame) -> DataFrame:
    return (invoices.groupBy("extraction_date", "week_start", "week_end", "team_member").agg(*split_counts())
        .select("extraction_date", "week_start", "week_end", "team_member", "total", "manual", "csv", "envoy")
        .orderBy("extraction_date", "team_member"))


def _breakdown(invoices: DataFrame, dim: str) -> DataFrame:
    g = invoices.groupBy("extraction_date", dim).agg(F.count(F.lit(1)).alias("total"), amount_sum())
    w = Window.partitionBy("extraction_date").orderBy(F.col("total").desc(), F.col(dim).asc_nulls_last())
    return (g.withColumn("rank_in_batch", F.row_number().over(w))
            .orderBy("extraction_date", "rank_in_batch"))


def country_breakdown(invoices: DataFrame) -> DataFrame:
    return _breakdown(invoices, "country")


def doc_type_breakdown(invoices: DataFrame) -> DataFrame:
    return _breakdown(invoices, "document_type")


def trend_weekly(invoices: DataFrame) -> DataFrame:
    return (invoices.groupBy("extraction_date", "week_start", "week_end").agg(*split_counts(), amount_sum())
        .select("extraction_date", "week_start", "week_end", "total", "manual", "csv", "envoy", "total_amount")
        .orderBy("extraction_date"))


def all_weeks(ledger: DataFrame) -> DataFrame:
    return (ledger.select("extraction_date", "week_start", "week_end").distinct()
            .orderBy(F.col("extraction_date").desc()))


def quality_rates(invoices: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    g = invoices.groupBy("extraction_date", "team_member").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("is_reversal").cast("long").alias("reversals"),
        F.count_if(F.col("document_type").isin(list(cfg.credit_note_types))).alias("credit_notes"))
    return g.select("extraction_date", "team_member", "total", "reversals", "credit_notes",
                    (F.col("reversals") / F.col("total")).alias("reversal_rate"),
                    (F.col("credit_notes") / F.col("total")).alias("credit_note_rate"))


def member_roster(user_map: DataFrame, team_roster: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every member that can own postings, with active flag and daily target."""
    members = user_map.select(F.col("team_member").alias("member")).distinct()
    roster = team_roster.select("member", "is_former", "daily_target").dropDuplicates(["member"])
    j = members.join(roster, "member", "left")
    is_former = F.coalesce(F.col("is_former"), F.lit(False))
    return j.select("member", is_former.alias("is_former"), (~is_former).alias("is_active"),
                    F.coalesce(F.col("daily_target"), F.lit(cfg.default_daily_target)).cast("int").alias("daily_target"))
