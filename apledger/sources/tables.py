"""Input tables of the pipeline, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` path under a root folder.  Reading is
lazy: Catalyst prunes columns and pushes filters into the scan of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "erp_lines", "user_map", "team_roster", "company_codes", "doc_type_labels",
    "upload_rules", "sheet_rows", "daily_rule_rows", "change_files", "sla_snapshot_rows", "sla_store_rows",
    "invoice_csv_files", "stored_table_rows",
)


class SourceTables:
    """Lazy handle on the input tables under one root folder; tables given by name replace those there."""

    def __init__(self, spark: SparkSession, root: str, **given: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.given = given

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def erp_lines(self) -> DataFrame:
        return self.table("erp_lines")

    @property
    def user_map(self) -> DataFrame:
        return self.table("user_map")

    @property
    def team_roster(self) -> DataFrame:
        return self.table("team_roster")

    @property
    def company_codes(self) -> DataFrame:
        return self.table("company_codes")

    @property
    def doc_type_labels(self) -> DataFrame:
        return self.table("doc_type_labels")

    @property
    def upload_rules(self) -> DataFrame:
        return self.table("upload_rules")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    @property
    def daily_rule_rows(self) -> DataFrame:
        return self.table("daily_rule_rows")

    @property
    def change_files(self) -> DataFrame:
        # Times are instants; the session zone is UTC.
        return self.table("change_files").withColumn("modified_at", F.col("modified_at").cast("timestamp"))

    @property
    def sla_snapshot_rows(self) -> DataFrame:
        return self.table("sla_snapshot_rows").withColumn("file_modified_at", F.col("file_modified_at").cast("timestamp"))
