"""Older layouts, CSV invoices, merged absences, and what a re-import or pending corrections change.

All members, invoices, mails and files below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from apledger.operators import insight, layouts
from apledger.plans import orchestration
from apledger.plans.storage import InvoiceStore

DAY = dt.date(2026, 8, 14)
ROWS = "store string, table_name string, row_no long, fields array<struct<name:string,value:string>>"


def stored_rows(spark, *rows):
    return spark.createDataFrame([(store, table, no, list(fields.items())) for store, table, no, fields in rows], ROWS)


def test_missing_columns_get_defaults_and_nulls_stay(spark):
    rows = stored_rows(spark, ("a", "invoices", 0, {"is_csv": None}), ("a", "invoices", 1, {"amount": " 12.5", "extraction_date": "2026-08-14"}),
                       ("b", "invoices", 1, {"is_csv": None, "is_reversal": "1", "entry_date": "2026-8-1", "later_column": "x"}))
    got = {r.store: (r.amount, r.extraction_date, r.is_csv, r.is_reversal, r.entry_date) for r in layouts.stored_table(rows, "invoices").collect()}
    assert got == {"a": (Decimal("12.5"), DAY, 0, 0, None), "b": (None, None, None, 1, None)}
    assert layouts.stored_table(rows, "sla_weekly_owner_summary").count() == 0


def test_csv_files_with_their_own_headers(spark, tmp_path):
    files = spark.createDataFrame([
        ("one.csv", "extraction_date,vendor_name,amount,is_reversal\r\n2026-08-14,\"A \"\"big\"\", one\r\nLtd\",,0\r\n2026-08-14,B,-1.5,1\r\n2026-08-14,B,-1.5,1\r\n"),
        ("two.csv", "amount,extraction_date\n7,2026-08-21\n"), ("head.csv", "amount,extraction_date\n"), ("empty.csv", "")], "file_name string, body string")
    store = InvoiceStore(spark, str(tmp_path))
    orchestration.load_invoice_csv(files, store)
    got = sorted((r.file_path, r.source_row, r.vendor_name, r.amount, r.is_csv, r.is_reversal) for r in store.invoices(layouts.csv_invoices(files).schema).collect())
    assert got == [("one.csv", 1, 'A "big", one\r\nLtd', None, 0, 0), ("one.csv", 2, "B", Decimal("-1.5"), 0, 1),
                   ("one.csv", 3, "B", Decimal("-1.5"), 0, 1), ("two.csv", 1, None, Decimal("7"), 0, 0)]
    assert {(r.extraction_date, r.total_rows) for r in store.ledger().collect()} == {(DAY, 3), (DAY + dt.timedelta(7), 1)}
    with pytest.raises(ValueError):
        orchestration.load_invoice_csv(files.where("file_name in ('head.csv', 'empty.csv')"), store)


def test_absences_of_stores_and_sheets(spark):
    absence = lambda store, no, member, date, **more: (store, "team_absences", no, {"week_start": "2026-08-07", "member": member, "date": date} | more)
    rows = stored_rows(spark, absence("s1", 9, "A", "2026-08-10", type="Other"), absence("s2", 1, "A", "2026-08-10", type="Holiday", source="calendar"),
                       absence("s1", 1, "B", "2026-08-10", type="Other"), absence("s1", 2, None, "2026-08-10"), absence("s1", 3, "C", "10/08/2026"),
                       absence("s1", 4, "D", "2026-08-11", type="Other"), absence("s1", 5, "E", "2026-08-11", type="Other"),
                       ("s2", "team_absence_deletions", 1, {"member": "D", "date": "2026-08-11"}), ("s2", "team_absence_deletions", 2, {"member": "F", "date": "2026-08-12"}))
    sheet = spark.createDataFrame([(dt.date(2026, 8, 7), m, dt.date(2026, 8, d), "Sickness", "weekly_overrides") for m, d in [("B", 10), ("F", 12), ("G", 12)]],
                                  "week_start date, member string, date date, type string, source string")
    merged = layouts.merge_stored_absences(rows, sheet)
    got = {r.member: (r.type, r.source, r.change) for r in merged.collect()}
    assert got == {"A": ("Holiday", "calendar", "kept"), "B": ("Sickness", "weekly_overrides", "replaced"),
                   "E": ("Other", "weekly_overrides", "kept"), "G": ("Sickness", "weekly_overrides", "added")}


INVOICE = ("extraction_date date, system string, document_number string, supplier_number string, posting_date date, document_type string, entry_date date, "
           "team_member string, company_code string, amount decimal(18,4), is_csv int, is_reversal int, source_row long")


def test_differences_of_a_reimport(spark):
    invoice = lambda number, member="A", amount=1, company=None, row=1: (DAY, "S", number, None, None, "KR", DAY, member, company, Decimal(amount), 0, 0, row)
    old = spark.createDataFrame([invoice("same"), invoice("gone"), invoice("other", "A", 1, "C"), invoice(None)], INVOICE)
    new = spark.createDataFrame([invoice("same", row=7), invoice("new"), invoice("other", "B", 2), invoice(None)], INVOICE)
    got = {r.document_number: (r.change, r.changed_columns, r.old_team_member, r.new_team_member, r.new_amount) for r in insight.invoice_differences(old, new).collect()}
    assert got == {"gone": ("removed", [], "A", None, None), "new": ("added", [], None, "A", 1),
                   "other": ("changed", ["amount", "company_code", "team_member"], "A", "B", 2)}
    files = lambda *paths: spark.createDataFrame([(DAY + dt.timedelta(d), p) for d, p in paths], "extraction_date date, file_path string")
    assert [r[0] for r in insight.out_of_date_batches(files((0, "a"), (7, "b")), files((0, "a"), (7, "c"))).collect()] == [DAY + dt.timedelta(7)]


def test_only_changed_figures_are_reported(spark):
    credited = lambda *totals: spark.createDataFrame([(DAY, "csv", m, n) for m, n in totals], "extraction_date date, channel string, member string, total long")
    days = lambda *counts: spark.createDataFrame([(DAY, m, Decimal(n)) for m, n in counts], "extraction_date date, member string, working_days decimal(5,1)")
    got = insight.correction_effect((credited(("A", 5), ("B", 1), ("C", 2)), days(("A", 5), ("B", 5), ("C", 5))),
                                    (credited(("A", 3), ("B", 1), ("C", 4)), days(("A", 5), ("B", 4), ("C", 5))))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [("A", 5, 3, 5, 5), ("B", 1, 1, 5, 4), ("C", 2, 4, 5, 5)]


def test_invoices_and_emails_side_by_side(spark):
    week = lambda n: DAY + dt.timedelta(7 * n)
    ledger = spark.createDataFrame([(week(n), week(n) - dt.timedelta(7), week(n) - dt.timedelta(1)) for n in range(3)], "extraction_date date, week_start date, week_end date")
    roster = spark.createDataFrame([("A",), ("B",)], "member string")
    credited = spark.createDataFrame([(week(1), "csv", "A", 7), (week(1), "manual", "A", 3)], "extraction_date date, channel string, member string, total long")
    at = lambda day, hour=0: dt.datetime.combine(day, dt.time(hour, 59), dt.timezone.utc)
    actions = spark.createDataFrame([("m", "1", "A", at(week(1) - dt.timedelta(7))), ("m", "1", "A", at(week(1) - dt.timedelta(1), 23)), ("n", "1", "A", at(week(0))),
                                     ("m", "1", "B", at(week(1))), ("m", "2", "", at(week(1))), ("m", "2", "a", at(week(1)))],
                                    "mailbox string, email_key string, owner string, actioned_at timestamp")
    days = ledger.select("extraction_date", F.explode(F.array(F.lit("A"), F.lit("B"))).alias("member"), F.lit(Decimal("4.5")).alias("working_days"))
    got = {((r.extraction_date - DAY).days // 7, r.member): tuple(r)[2:] for r in insight.team_workload(ledger, roster, credited, actions, days).collect()}
    half = Decimal("4.5")
    assert got == {(0, "A"): (0, None, half, 0, None), (0, "B"): (0, None, half, 0, None), (1, "A"): (10, 2, half, Decimal("2.22"), Decimal("0.44")),
                   (1, "B"): (0, 0, half, 0, 0), (2, "A"): (0, 0, half, 0, 0), (2, "B"): (0, 1, half, 0, Decimal("0.22"))}
    assert all(r.emails is None for r in insight.team_workload(ledger, roster, credited, actions.limit(0), days).collect())
