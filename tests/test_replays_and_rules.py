"""Replayed micro-batches, stored batches, large rule sets and odd cells.

All rows below are made up for the tests; some cells are deliberately broken.
"""
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from apledger.operators import detail, ingest, reassign, sla
from apledger.plans.pipeline import Pipeline
from apledger.plans.storage import InvoiceStore
from apledger.streaming.inbox import EpochLog

DAY = dt.date(2026, 8, 14)


def test_replayed_micro_batch_counts_once(spark, tmp_path, monkeypatch):
    log, rows = EpochLog(spark, str(tmp_path)), spark.range(5)
    with pytest.raises(ZeroDivisionError):
        monkeypatch.setattr(EpochLog, "commits", lambda self: (_ for _ in ()).throw(ZeroDivisionError()))
        log.append(0, {"a": rows})
    monkeypatch.undo()
    rows.write.parquet(str(tmp_path / "a/epoch=0/attempt=try-lost"))  # written, but never committed
    log.append(0, {"a": rows, "b": rows})
    log.append(0, {"a": rows, "b": rows})
    log.append(1, {"a": rows.limit(0), "b": rows})
    assert (log.read("a").count(), log.read("b").count()) == (5, 10)


def test_a_batch_is_replaced_beside_others_and_by_nothing(spark, tmp_path):
    store = InvoiceStore(spark, str(tmp_path))
    schema = spark.createDataFrame([], "extraction_date date, file_path string").schema
    rows = lambda *r: spark.createDataFrame(r, schema)
    ledger = lambda *days: spark.createDataFrame([(d, d, d, ["f"], ["s"], 1) for d in days],
                                                 "extraction_date date, week_start date, week_end date, files_processed array<string>, systems array<string>, total_rows long")
    other = DAY - dt.timedelta(7)
    store.replace_batches(rows((DAY, "old"), (other, "other")), ledger(DAY, other))
    store.replace_batches(rows((DAY, "lost attempt")), ledger(DAY).limit(0))
    store.replace_batches(rows((DAY, "new")), ledger(DAY))
    assert sorted(r.file_path for r in store.invoices(schema).collect()) == ["new", "other"]
    store.replace_batches(rows(), ledger(DAY))
    assert [r.file_path for r in store.invoices(schema).collect()] == ["other"]


def test_any_number_of_upload_rules(spark):
    many = spark.range(60_000).select(F.col("id").cast("int").alias("rule_no"), F.lit("supplier_prefix").alias("rule_kind"), F.lit(None).cast("string").alias("session_name"),
                                      F.lit(None).cast("string").alias("vendor_pattern"), F.lit("C1").alias("company_code"), F.col("id").cast("string").alias("supplier_number"),
                                      F.lit("INV").alias("reference_prefix"))
    schema = "rule_no int, rule_kind string, session_name string, vendor_pattern string, company_code string, supplier_number string, reference_prefix string"
    few = spark.createDataFrame([(-1, "session", " S ", None, None, None, None), (-2, "vendor_pattern", None, "acme|^x", None, None, None),
                                 (-3, "supplier", None, None, "C2", "7", None)], schema)
    rows = spark.createDataFrame([(1, "S", None, "C9", "1", None), (2, None, "The ACME", None, None, None), (3, None, "y", "C2", "7", None),
                                  (4, None, "y", "C1", "59999", " INV1"), (5, None, "y", "C1", "59999", "XINV"), (6, None, None, None, None, None)],
                                 "id int, session_name string, vendor_name string, company_code string, supplier_number string, reference string")
    got = {r.id: r._upload for r in ingest.with_upload_flag(rows, many.union(few)).collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: False, 6: False}


def test_one_dominant_company_gets_the_same_owners(spark):
    rows = [(DAY, DAY, "C1", 2, DAY, "/x", i, "A", None, "S") for i in range(300)]
    invoices = spark.createDataFrame(rows, "extraction_date date, week_start date, company_code string, is_csv int, entry_date date, file_path string, "
                                           "source_row long, team_member string, original_team_member string, supplier_number string")
    rules = spark.createDataFrame([("w", 9, DAY, "C1", "ALL", "", "A", "B", None, 250), ("w", 10, DAY, "C1", "ALL", "", "B", "C", None, 100), ("w", 11, DAY, "C1", "ALL", "", "A", "D", None, None)],
                                  "workbook string, row_no long, week_start date, company_code string, scope string, supplier_number string, from_member string, "
                                  "to_member string, weekdays array<int>, invoice_count int").withColumn("valid", F.lit(True))
    got = [r.team_member for r in reassign.owner_reassignment(invoices, rules).orderBy("source_row").collect()]
    assert got == ["C"] * 100 + ["B"] * 150 + ["D"] * 50


def test_a_count_is_reached_within_a_day(spark):
    days = [None, None, *[DAY] * 3, *[DAY + dt.timedelta(1)] * 4, DAY + dt.timedelta(2)]
    rows = [(DAY, DAY, c, 2, d, "/" + c, i, "A", None, "S") for c in ("C1", "C2", "C3") for i, d in enumerate(days)]
    invoices = spark.createDataFrame(rows, "extraction_date date, week_start date, company_code string, is_csv int, entry_date date, file_path string, "
                                           "source_row long, team_member string, original_team_member string, supplier_number string")
    counts = {"C1": 7, "C2": 5, "C3": 1}
    rules = spark.createDataFrame([("w", 9, DAY, c, "ALL", "", "A", "B", None, n) for c, n in counts.items()],
                                  "workbook string, row_no long, week_start date, company_code string, scope string, supplier_number string, from_member string, "
                                  "to_member string, weekdays array<int>, invoice_count int").withColumn("valid", F.lit(True))
    changed = reassign.owner_reassignment(invoices, rules).where("team_member = 'B'").orderBy("company_code", "source_row").collect()
    assert [(r.company_code, r.source_row) for r in changed] == [(c, i) for c, n in counts.items() for i in range(n)]


def test_exact_ceiling_and_csv_blanks(spark, tmp_path):
    big = 2_500_000
    data = spark.createDataFrame([(5 * big, big), (5 * big + 1, big), (1, big)], "part long, size long")
    assert [r[0] for r in data.select(sla._ceiling(F.col("part"), F.col("size"))).collect()] == [5, 6, 1]
    rows = spark.createDataFrame([(1, " pad "), (2, 'a,"b"\nc')], "n int, t string")
    detail.write_csv(rows, str(tmp_path / "csv"))
    assert sorted(map(tuple, detail.read_csv(spark, str(tmp_path / "csv"), rows.schema).collect())) == sorted(map(tuple, rows.collect()))


def test_long_chains_of_rules_equal_one_rule_after_the_other(spark):
    pick = random.Random(5)
    members, suppliers = ["A", "B", "C"], ["S1", "S2", "S3"]
    days = [None, *[DAY + dt.timedelta(i) for i in range(5)]]
    rows = [[DAY, DAY, pick.choice(["C1", "C2"]), 2, pick.choice(days), "/x", i, pick.choice(members), None, pick.choice(suppliers)] for i in range(600)]
    rules = [("w", n, DAY, pick.choice(["C1", "C2"]), pick.choice(["ALL", "SUPPLIER"]), pick.choice(suppliers[:2]), pick.choice(["", "A", "B", "C"]),
              pick.choice("ABC"), pick.choice([None, [1, 5], [2, 3, 4]]), pick.choice([None, 0, 1, 3, 4])) for n in range(60)]
    invoices = spark.createDataFrame(rows, "extraction_date date, week_start date, company_code string, is_csv int, entry_date date, file_path string, "
                                           "source_row long, team_member string, original_team_member string, supplier_number string")
    ruled = spark.createDataFrame(rules, "workbook string, row_no long, week_start date, company_code string, scope string, supplier_number string, from_member string, "
                                         "to_member string, weekdays array<int>, invoice_count int").withColumn("valid", F.lit(True))
    before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    got = {r.source_row: (r.team_member, r.original_team_member) for r in reassign.owner_reassignment(invoices, ruled).collect()}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - len(before)
    for _, _, _, company, scope, supplier, giver, taker, weekdays, count in rules:
        hit = [r for r in sorted(rows, key=lambda r: (r[4] or dt.date.min, r[6])) if r[2] == company and (scope == "ALL" or r[9] == supplier)
               and giver in ("", r[7]) and (weekdays is None or r[4] and r[4].isoweekday() % 7 in weekdays)]
        for r in hit[:count or None]:
            r[7], r[8] = taker, r[8] or r[7]
    assert got == {r[6]: (r[7], r[8]) for r in rows}
    assert jobs < 60


def test_reports_read_imported_invoices_without_another_copy(spark, tmp_path):
    spark.createDataFrame([(DAY, DAY, "C1", 2, DAY, "/x", 1, "A", None, "S")], "extraction_date date, week_start date, company_code string, is_csv int, entry_date date, "
                          "file_path string, source_row long, team_member string, original_team_member string, supplier_number string").write.parquet(f"{tmp_path}/imported")
    run = Pipeline(spark, str(tmp_path))
    run.imported = spark.read.parquet(f"{tmp_path}/imported")
    run.rules = spark.createDataFrame([("w", 9, DAY, "C1", "ALL", "", "A", "B", None, None)], "workbook string, row_no long, week_start date, company_code string, scope string, "
                                      "supplier_number string, from_member string, to_member string, weekdays array<int>, invoice_count int").withColumn("valid", F.lit(True))
    assert [(r.team_member, r.original_team_member) for r in run.invoices.collect()] == [("B", "A")]
    assert any(f"{tmp_path}/imported" in f for f in run.invoices.inputFiles())
