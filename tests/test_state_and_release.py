"""Correction state, absence migration, open-mail flow, left-out postings, handovers, paging and releases.

All rows, members, mails and change files below are made up for the tests.
"""
import datetime as dt
import json

from pyspark.sql import functions as F

from apledger.operators import detail, ingest, productivity, sla
from apledger.plans import orchestration

DAY = dt.date(2026, 8, 10)
FILES = "file_name string, folder string, modified_at timestamp, body string"
ROSTER = "member string, is_former boolean, daily_target int"


def _files(spark, bodies):
    return spark.createDataFrame([(n, "processed", dt.datetime(2026, 8, 20), b) for n, b in bodies.items()], FILES)


def _entry(day, kind=None, member="A"):
    return {"member": member, "date": f"2026-08-{day}"} | ({"type": kind} if kind else {})


def test_open_mail_from_snapshot_to_snapshot(spark):
    mails = {"m/SLA_Email_Tracker_1.json": "ab", "m/SLA_Email_Tracker_2.json": "bc", "m/SLA_Email_Tracker_3.json": "!",
             "m/SLA_Email_Tracker_4.json": "acc", "n/SLA_Email_Tracker_1.json": "a", "m/SLA_Action_Log_1.json": "z"}
    rows = [(f, dt.datetime(2026, 8, 20), i, [("Email_Key", key), ("Received_At", "bad" if key == "!" else "2026-08-10")])
            for f, keys in mails.items() for i, key in enumerate(keys)]
    snapshots = spark.createDataFrame(rows, "file_name string, file_modified_at timestamp, row_no long, fields array<struct<name:string,value:string>>")
    got = {(r.mailbox, r.file_name[-6]): (r.previous_file and r.previous_file[-6], r.open, r.arrived, r.returned, r.carried, r.cleared)
           for r in sla.backlog_flow(snapshots).collect()}
    assert got == {("m", "1"): (None, 2, 2, 0, 0, 0), ("m", "2"): ("1", 2, 1, 0, 1, 1), ("m", "4"): ("2", 2, 1, 1, 1, 1),
                   ("n", "1"): (None, 1, 1, 0, 0, 0)}


def test_left_out_postings_and_where_they_count(spark):
    early, late = dt.date(2026, 8, 7), dt.date(2026, 8, 14)
    day = lambda n: dt.date(2026, 8, n)
    rows = [(early, 1, day(3), "d1"), (early, 2, day(3), "d1"), (early, 3, None, None), (late, 4, day(4), "d1"), (late, 5, day(30), "d9"),
            (late, 6, day(10), None)]
    classified = spark.createDataFrame([("/f", n, b, "S", "A", e, d, None, None, None) for b, n, e, d in rows],
                                       "file_path string, source_row long, extraction_date date, system string, team_member string, entry_date date, "
                                       "document_number string, supplier_number string, posting_date date, amount decimal(18,4)")
    imported = classified.where("source_row in (1, 6)")
    window = spark.createDataFrame([(early, day(1), day(6)), (late, day(8), day(13))], "extraction_date date, week_start date, week_end date")
    got = {r.source_row: (r.reason, r.counted_in, r.week_imported) for r in ingest.uncounted_postings(classified, imported, window).collect()}
    assert got == {2: ("duplicate", early, True), 3: ("no_date", late, False), 4: ("outside_window", early, True), 5: ("outside_window", None, False)}


def test_handover_joins_rules_and_credits(spark):
    invoices = spark.createDataFrame([(DAY, 2, "B", "A"), (DAY, 2, "B", "A"), (DAY, 2, "A", "A"), (DAY, 0, "B", None)],
                                     "extraction_date date, is_csv int, team_member string, original_team_member string")
    credits = spark.createDataFrame([(DAY, "envoy", "A", "B", 5), (DAY, "csv", "B", "A", 1)],
                                    "extraction_date date, channel string, from_member string, to_member string, credited long")
    got = {(r.channel, r.from_member, r.to_member): (r.reassigned, r.credited) for r in productivity.work_handover(invoices, credits).collect()}
    assert got == {("envoy", "A", "B"): (2, 5), ("csv", "B", "A"): (0, 1)}


def test_pages_follow_the_detail_order(spark):
    rows = spark.range(95).select(F.lit("/f").alias("file_path"), F.col("id").alias("source_row"), F.lit(DAY).alias("entry_date"), F.lit("A").alias("team_member"),
                                  F.when(F.col("id") < 90, "Acme GmbH").alias("vendor_name"), F.lit(None).cast("string").alias("reference"), F.lit("1").alias("document_number"))
    ordered = detail.ordered_detail(rows)
    got = detail.detail_page(ordered, page=5, page_size=20).collect()
    assert [(r.position, r.source_row, r.total_matches) for r in got] == [(n + 1, n, 90) for n in range(80, 90)]
    assert detail.detail_page(ordered, page=6, page_size=20).isEmpty()
    both = detail.detail_page(ordered, search=" ", page=1, page_size=95).collect()
    assert [(r.position, r.source_row) for r in both] == [(n + 1, n) for n in range(95)]


def test_a_red_stage_keeps_the_published_data(spark, tmp_path):
    checks = spark.createDataFrame([("load", "RED"), ("overall", "RED")], "stage string, status string")
    assert not orchestration.publish_if_green(None, checks, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_a_mirror_serves_only_where_the_primary_lacks_tables(spark):
    email, action, weekly = "sla_email_table", "sla_action_table", "sla_weekly_owner_table"
    tables = [("both", "primary", email, 0), ("both", "primary", action, 0), ("both", "mirror", email, 2), ("both", "mirror", action, 1),
              ("half", "primary", email, 3), ("half", "mirror", email, 0), ("half", "mirror", action, 0), ("half", "mirror", weekly, 2),
              ("bare", "mirror", email, 0), ("bare", "mirror", action, 0), ("odd", "mirror", weekly, 4)]
    rows = [(site, store, t, n) for site, store, t, count in tables for n in range(count + 1)]
    got = {r.site: tuple(r)[1:] for r in sla.source_fallback(spark.createDataFrame(rows, "site string, store string, table_name string, row_no long")).collect()}
    assert got == {"both": ("primary", 0, 0, 0, 0), "half": ("mirror", 0, 0, 2, 0), "bare": ("none", 0, 0, 0, 0), "odd": ("none", 0, 0, 0, 0)}


def test_green_stages_update_the_published_data(spark, tmp_path, monkeypatch):
    exports = []
    monkeypatch.setattr(orchestration, "productivity_export", lambda p, out: exports.append(out))
    checks = spark.createDataFrame([("load", "GREEN"), ("overall", "GREEN")], "stage string, status string")
    assert orchestration.publish_if_green(None, checks, str(tmp_path)) and exports == [str(tmp_path)]
