"""The stored invoice table and its import ledger, replaced batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apledger.plans.versions import VersionedTables

LEDGER_SCHEMA = ("extraction_date date, week_start date, week_end date, files_processed array<string>, "
                 "systems array<string>, total_rows bigint, imported_at timestamp")


class InvoiceStore:
    """Every import, streamed or by hand, is a new version; a batch is read from the last import that held it."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = VersionedTables(spark, root, "extraction_date")

    def replace_batches(self, invoices: DataFrame, ledger: DataFrame) -> None:
        """Make ``invoices`` the content of every batch listed in ``ledger``, even if there are none."""
        batches = [r[0] for r in ledger.select("extraction_date").distinct().collect()]
        rows = ledger.select("extraction_date", "week_start", "week_end", "files_processed", "systems", "total_rows",
                             F.current_timestamp().alias("imported_at"))
        self.tables.replace({"invoices": invoices, "ledger": rows.coalesce(1)}, batches)

    def ledger(self) -> DataFrame:
        return self.tables.read("ledger", LEDGER_SCHEMA)

    def invoices(self, schema: T.StructType) -> DataFrame:
        return self.tables.read("invoices", schema)
