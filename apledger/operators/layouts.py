"""Invoice files and stored tables in older layouts, brought to the current one.

Both arrive as rows of named text values (``fields``), since files and stores
differ in their columns and in the order of these.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apledger.operators.changes import SHEET_SOURCE
from apledger.operators.ingest import INVOICE_SCHEMA

#: Columns of each stored table with their types, and the value of a column that an older table lacks, if not null.
LAYOUTS = {
    "invoices": (INVOICE_SCHEMA, {"is_csv": 0, "is_reversal": 0}),
    "team_absences": ("week_start date, member string, date date, type string, source string", {"source": SHEET_SOURCE}),
    "team_absence_deletions": ("member string, date date, source string, deleted_at string, created_by string", {"source": "calendar"}),
    "sla_folder_daily_history": ("snapshot_date date, folder_path string, owner string, open_count bigint, unread_count bigint, net_change bigint",
                                 {"owner": "", "unread_count": 0, "net_change": 0}),
    "sla_weekly_owner_summary": (
        "week_start date, week_end date, owner string, open_count bigint, folder_count bigint, start_count bigint, net_change bigint, "
        "start_unread_count bigint, unread_count bigint, net_unread_change bigint, last_snapshot_at string, weekly_status string",
        {"last_snapshot_at": "", "weekly_status": ""} | dict.fromkeys(
            ("folder_count", "start_count", "net_change", "start_unread_count", "unread_count", "net_unread_change"), 0)),
}


def _typed(text: Column, kind: str) -> Column:
    """Text as this type, or null; dates must be written yyyy-MM-dd."""
    if kind == "date":
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return text if kind == "string" else F.trim(text).try_cast(kind)


def _named(name: str) -> Column:
    """The row's columns of this name."""
    return F.filter("fields", lambda f: f["name"] == name)


def aligned(rows: DataFrame, table: str, *keep: str) -> DataFrame:
    """Rows of a stored table in the current layout, after the columns to ``keep``.

    A column that the row's table lacks gets its default, a value that is null
    stays null.  Without rows the result is empty and has all columns.
    """
    schema, defaults = LAYOUTS[table]
    columns = []
    for name, kind in (c.rsplit(" ", 1) for c in schema.split(", ")):
        held = _named(name)
        value = _typed(F.get(held, F.lit(0))["value"], kind)
        columns.append(F.when(F.size(held) > 0, value).otherwise(F.lit(defaults.get(name)).cast(kind)).alias(name))
    return rows.select(*keep, *columns)


def stored_table(stored_rows: DataFrame, table: str) -> DataFrame:
    """One table of all stores in the current layout, with ``store`` and ``row_no``; a store without it adds nothing."""
    return aligned(stored_rows.where((F.col("table_name") == table) & (F.col("row_no") > 0)), table, "store", "row_no")


_FIELDS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for name, body in zip(*(c.to_pylist() for c in batch.columns)):
            records = [[{"name": k, "value": v or None} for k, v in r.items() if k] for r in csv.DictReader(io.StringIO(body or "", newline=""))]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(records), pa.string()), pa.array(range(1, len(records) + 1), pa.int64()),
                                              pa.array(records, _FIELDS)], ["file_name", "record_no", "fields"])


def csv_invoices(files: DataFrame) -> DataFrame:
    """Invoices of CSV files given as ``file_name`` and ``body``; a blank value is null.

    Each file has its own header.  ``file_path`` and ``source_row`` name the
    file and the record.  Records that repeat stay, since they are not classified again.
    """
    rows = files.select("file_name", "body").mapInArrow(
        _records, "file_name string, record_no long, fields array<struct<name:string,value:string>>")
    return aligned(rows, "invoices", "file_name", "record_no").withColumns({"file_path": F.col("file_name"), "source_row": F.col("record_no")}) \
        .drop("file_name", "record_no")


def merge_stored_absences(stored_rows: DataFrame, sheet: DataFrame) -> DataFrame:
    """Merge sheet absences into the absence table of all stores.

    Where stores differ, the greatest store and row counts.  Sheet rows replace
    equal keys, and what any store has deleted goes, from either side.
    """
    key = ["week_start", "member", "date"]
    table = stored_table(stored_rows, "team_absences").where("member is not null and date is not null")
    kept = table.groupBy(*key).agg(F.max_by(F.struct("type", "source"), F.struct("store", "row_no")).alias("old"))
    new = sheet.select(*key, F.struct("type", "source").alias("new"))
    deleted = stored_table(stored_rows, "team_absence_deletions").select("member", "date")
    change = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "added").otherwise("replaced")
    return (kept.join(new, key, "full").join(deleted, ["member", "date"], "left_anti")
            .select(*key, F.coalesce("new", "old")["type"].alias("type"), F.coalesce("new", "old")["source"].alias("source"), change.alias("change")))
